"""Events that bring the log back in line with a source table.

Source and mirror are first compared by a digest for each of many buckets of ids, which are summed
where the rows lie. Only the rows of buckets that differ are then brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.ids import event_id
from tidelog.functions.images import row_image
from tidelog.operators.capture import SourceMeta
from tidelog.operators.projection import compare_rows, is_live, mirror_fields, source_fields


def differing_buckets(source: DataFrame, mirror: DataFrame, buckets: int) -> DataFrame:
    """The buckets of ids in which two tables with the same columns differ; at most ``buckets`` rows."""
    def digests(rows: DataFrame, name: str) -> DataFrame:
        values = [F.coalesce(c, F.lit("\u0000")) for c in rows.columns if c != "id"]
        return rows.groupBy(_bucket(buckets)).agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64("id", *values))).alias(name))

    both = digests(source, "_s").join(digests(mirror, "_m"), "bucket", "full_outer")
    return both.where(~F.col("_s").eqNullSafe(F.col("_m"))).select("bucket")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")


def repair_events(source: DataFrame, last: DataFrame, at: str, meta: SourceMeta, fields: Sequence[str], buckets: int = 4096, now=None) -> DataFrame:
    """One event for each id on which the source table and its mirror disagree.

    ``last`` has the last logged change of every row, deletes included. A row that only the source
    has gives an INSERT, one that only the mirror has a DELETE, and one whose ``fields`` differ an
    UPDATE. The events take the time ``at``, or that of the row's last logged change if it is later,
    so that they come last in change order.
    """
    mirror = last.where(is_live()).withColumn("image", F.col("after_data"))
    sides = source_fields(source, fields, meta.key), mirror_fields(mirror, fields)
    differing = F.broadcast(differing_buckets(*sides, buckets))
    near = [side.withColumn("bucket", _bucket(buckets)).join(differing, "bucket", "left_semi").drop("bucket") for side in sides]
    wrong = compare_rows(*near).where("state != 'in_sync'").select("id", "state")
    images = source.select(F.col(meta.key).alias("id"), row_image(source).alias("after_data"))
    known = last.select(F.col("row_key").alias("id"), F.when(is_live(), F.col("after_data")).alias("before_data"), F.col("source_timestamp").alias("_last"))
    operation = F.when(F.col("state") == "missing_in_log", "INSERT").when(F.col("state") == "missing_in_source", "DELETE").otherwise("UPDATE")
    events = (wrong.join(images, "id", "left").join(known, "id", "left").withColumn("operation", operation)
              .withColumn("source_timestamp", F.greatest(F.lit(at).cast("timestamp"), "_last")))
    key = F.col("id").cast("string")
    captured = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    identity = event_id(F.lit(meta.connector), F.lit(meta.database), F.lit(meta.schema), F.lit(meta.table), key,
                        F.unix_micros("source_timestamp"), F.col("operation"), F.sha2(F.coalesce("after_data", F.lit("")), 256))
    return events.select(
        identity.alias("event_id"), F.lit(meta.connector).alias("connector"), F.lit(meta.database).alias("database_name"),
        F.lit(meta.schema).alias("schema_name"), F.lit(meta.table).alias("table_name"), "operation", "before_data", "after_data",
        F.lit(1).alias("schema_version"), "source_timestamp", captured.alias("ingest_timestamp"), key.alias("row_key"))
