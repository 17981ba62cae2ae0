"""Projections: current rows, histories and aggregates rebuilt from the event log.

"Change order" of a row's events is (source_timestamp, then log id). The last
change per row is taken with ``max_by`` in a grouped aggregation, which combines
partially before the shuffle, so a row with millions of changes costs one value
per task, not one task for all its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.images import canonical_image, image_field, row_key
from tidelog.operators.ordered import ordered_position, range_chunks, with_neighbor

CHANGE_ORDER = ["source_timestamp", "id"]


def _change_order() -> Column:
    return F.struct(*[F.col(c) for c in CHANGE_ORDER])


def last_changes(log: DataFrame, as_of=None) -> DataFrame:
    """The last change of every (table_name, row_key) in change order, up to
    ``as_of`` inclusive when given. Columns: table_name, row_key, operation,
    after_data, source_timestamp, id, event_id."""
    rows = log
    if as_of is not None:
        rows = rows.where(F.col("source_timestamp") <= F.lit(as_of).cast("timestamp"))
    rows = rows.withColumn("row_key", row_key())
    last = (rows.groupBy("table_name", "row_key")
            .agg(F.max_by(F.struct("operation", "after_data", "source_timestamp", "id", "event_id"),
                          _change_order()).alias("_l")))
    return last.select("table_name", "row_key", "_l.*")


def is_live(op: Column | None = None, after: Column | None = None) -> Column:
    """A change that leaves its row present: not a delete, with an after image."""
    op = F.col("operation") if op is None else op
    after = F.col("after_data") if after is None else after
    return (op != "DELETE") & after.isNotNull()


def rebuild_projection(log: DataFrame, as_of=None) -> DataFrame:
    """Each table's current rows as of a time: the after image of every row's last
    change, rows whose last change deletes them left out."""
    last = last_changes(log, as_of)
    return last.where(is_live()).select(
        "table_name", "row_key", F.col("after_data").alias("image"),
        F.col("source_timestamp").alias("last_source_timestamp"), F.col("event_id").alias("last_event_id"))


def merge_mirror(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upserts a batch of log rows into a mirror (table_name, row_key, image,
    last_source_timestamp): per row, the batch's last change wins when it is later
    than the mirror's row or the row is absent; a winning delete removes the row.
    Merging the same batch again changes nothing (an equal time keeps the mirror)."""
    latest = last_changes(batch).select(
        "table_name", "row_key", "operation", F.col("after_data").alias("image"),
        F.col("source_timestamp").alias("last_source_timestamp"), "id", F.lit(0).alias("_rank"))
    current = target.select(
        "table_name", "row_key", F.lit("UPSERT").alias("operation"), "image", "last_source_timestamp",
        F.lit(None).cast("bigint").alias("id"), F.lit(1).alias("_rank"))
    both = latest.unionByName(current)
    win = (both.groupBy("table_name", "row_key")
           .agg(F.max_by(F.struct("operation", "image", "last_source_timestamp"),
                         F.struct("last_source_timestamp", "_rank", "id")).alias("_w")))
    return (win.select("table_name", "row_key", "_w.*")
            .where(is_live(F.col("operation"), F.col("image")))
            .drop("operation"))


def materialize_aggregate(log: DataFrame, table: str = "shop_orders", by: str = "status",
                          measure: str = "amount") -> DataFrame:
    """Count, sum and average of ``measure`` per ``by`` over the live rows of
    ``table`` rebuilt from the log. The group value is kept exactly as stored (NULL
    or missing is its own group); a JSON number or a numeric string both count."""
    live = rebuild_projection(log.where(F.col("table_name") == table))
    return aggregate_images(live.select("image"), by, measure)


def image_measures(image: Column, by: str, measure: str) -> list[Column]:
    """The group value (text as stored) and the measure (a JSON number or numeric
    string, as a decimal) of an image."""
    return [image_field(image, by).alias(by),
            image_field(image, measure).try_cast("decimal(38,2)").alias("_m")]


def aggregate_images(images: DataFrame, by: str, measure: str, weight: Column | None = None) -> DataFrame:
    """Aggregates images (``image`` column), optionally signed by ``weight`` (+1 for a
    new version, -1 for the one it replaces), per ``by``."""
    w = weight if weight is not None else F.lit(1)
    rows = images.select(*image_measures(F.col("image"), by, measure), w.alias("_w"))
    agg = rows.groupBy(by).agg(
        F.sum("_w").alias("n_rows"),
        F.sum(F.when(F.col("_m").isNotNull(), F.col("_w")).otherwise(0)).alias("n_amount"),
        F.sum(F.col("_m") * F.col("_w")).cast("decimal(38,2)").alias("total_amount"))
    return finish_aggregate(agg, by)


def finish_aggregate(agg: DataFrame, by: str) -> DataFrame:
    """Final columns of a count / sum / average aggregate; empty groups dropped."""
    agg = agg.where(F.col("n_rows") > 0)
    return agg.select(
        by, F.col("n_rows").cast("bigint"), F.col("n_amount").cast("bigint"),
        F.when(F.col("n_amount") > 0, F.coalesce("total_amount", F.lit(0)))
        .otherwise(F.lit(None)).cast("decimal(38,2)").alias("total_amount"),
        F.when(F.col("n_amount") > 0, F.col("total_amount").cast("double") / F.col("n_amount"))
        .alias("avg_amount"))


def versioned_history(log: DataFrame) -> DataFrame:
    """Validity intervals of every row: one version per change that leaves the row
    live, from its change time until the row's next change (a delete closes a
    version without opening one). Exact repeats of the previous change (same time,
    operation and image) are dropped first."""
    rows = log.select("table_name", "id", "event_id", "operation", "after_data", "source_timestamp",
                      row_key().alias("row_key"),
                      F.sha2(F.coalesce(canonical_image("after_data"), F.lit("\u0000")), 256).alias("_img"))
    key = ["table_name", "row_key"]
    rows = range_chunks(rows, key + CHANGE_ORDER)
    with_prev = with_neighbor(rows, key, CHANGE_ORDER, ["source_timestamp", "operation", "_img"])
    repeat = (F.coalesce(F.col("prev_source_timestamp") == F.col("source_timestamp"), F.lit(False))
              & F.coalesce(F.col("prev_operation") == F.col("operation"), F.lit(False))
              & F.coalesce(F.col("prev__img") == F.col("_img"), F.lit(False)))
    kept = with_prev.where(~repeat).drop("prev_source_timestamp", "prev_operation", "prev__img")
    with_next = with_neighbor(kept, key, CHANGE_ORDER, ["source_timestamp"], prefix="next_", following=True)
    opened = with_next.where(is_live())
    numbered = ordered_position(opened, key, CHANGE_ORDER, out="version_no")
    return numbered.select(
        "table_name", "row_key", F.col("version_no").cast("int"),
        F.col("source_timestamp").alias("valid_from"), F.col("next_source_timestamp").alias("valid_to"),
        F.col("after_data").alias("image"), F.col("next_source_timestamp").isNull().alias("is_current"),
        "event_id")


def source_projection_diff(source: DataFrame, log: DataFrame, table: str,
                           fields=("display_name", "email", "is_deleted", "tier"), key: str = "id") -> DataFrame:
    """Reconciles a source table with its mirror rebuilt from the log: rows only in
    the source (missing_in_log), only in the mirror (missing_in_source), and rows
    whose listed fields differ exactly (NULL equals NULL; a missing field is NULL)."""
    mirror = rebuild_projection(log.where(F.col("table_name") == table))
    return compare_rows(source_fields(source, fields, key), mirror_fields(mirror, fields)).withColumn(
        "differing", F.coalesce("differing", F.array().cast("array<string>")))


def source_fields(source: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """id and the listed fields of a source table as text, written and read as in an image."""
    def text(name: str) -> Column:
        value = F.col(name) if name in source.columns else F.lit(None)
        return F.get_json_object(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}), "$.v")

    return source.select(F.col(key).alias("id"), *(text(f).alias(f) for f in sorted(fields)))


def mirror_fields(mirror: DataFrame, fields: Sequence[str]) -> DataFrame:
    """id and the listed fields of a mirror's images as text."""
    return mirror.select(F.col("row_key").alias("id"), *(image_field("image", f).alias(f) for f in sorted(fields)))


def compare_rows(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """The state of every id of two tables with the same columns, and the differing ones (NULL unless it differs)."""
    fields = [c for c in source.columns if c != "id"]
    packed = F.struct(*fields)
    both = source.select("id", packed.alias("_s")).join(mirror.select("id", packed.alias("_m")), "id", "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col("_s")[f].eqNullSafe(F.col("_m")[f]), F.lit(f)) for f in fields)))
    state = (F.when(F.col("_m").isNull(), "missing_in_log").when(F.col("_s").isNull(), "missing_in_source")
             .when(F.size(differing) > 0, "differs").otherwise("in_sync"))
    return both.select("id", state.alias("state"), F.when(state == "differs", differing).alias("differing"))
