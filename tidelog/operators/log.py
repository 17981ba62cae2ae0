"""Event-log operators: idempotent append, arrival sequence, pending events, acks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.images import normalize_image, row_key
from tidelog.functions.time import instant
from tidelog.operators.ordered import ordered_position

KAFKA_DESTINATION = "kafka:cdc-events"

# Arrival order of new events: capture time, then change time, then id.
ARRIVAL_ORDER = ["ingest_timestamp", "source_timestamp", "event_id"]


def normalize_images(log: DataFrame, columns=("before_data", "after_data")) -> DataFrame:
    """Absent images become NULL: NULL, the empty text and exactly ``null``.
    ``{}`` and every other text are kept byte for byte."""
    for c in columns:
        log = log.withColumn(c, normalize_image(c))
    return log


def idempotent_new_rows(existing: DataFrame, batch: DataFrame, time_pruned: bool = True,
                        time_range: tuple | None = None) -> DataFrame:
    """The rows of ``batch`` to append: one per event id, none whose id ``existing``
    already holds. The first write of an id wins, so a conflicting later payload
    never replaces it. ``time_range`` is the batch's (least, greatest)
    source_timestamp in epoch microseconds when already known.

    With ``time_pruned`` only existing rows inside the batch's range of
    ``source_timestamp`` are read; that is exact when an event id fixes its change
    time, as deterministic ids do, and lets Parquet statistics skip the rest.
    """
    first = batch.dropDuplicates(["event_id"])
    known = existing
    if time_pruned:
        if time_range is None:
            time_range = tuple(first.agg(*(F.unix_micros(f("source_timestamp")) for f in (F.min, F.max))).first())
        lo, hi = time_range
        if lo is None:
            known = known.where(F.lit(False))
        else:
            lo, hi = instant(lo), instant(hi)
            known = known.where(F.col("source_timestamp").between(lo, hi))
            if "event_date" in known.columns:
                lo_day, hi_day = (F.to_date(F.to_utc_timestamp(t, F.current_timezone())) for t in (lo, hi))
                known = known.where(F.col("event_date").between(lo_day, hi_day))
    return first.join(known.select("event_id"), "event_id", "left_anti")


def log_sequence(events: DataFrame, start: int = 0, seq_col: str = "seq",
                 order=ARRIVAL_ORDER) -> DataFrame:
    """Numbers events ``start + 1 .. start + n`` in arrival order (capture time, then
    change time, then event id), each number once. Runs on balanced range chunks, so
    no single task sees all rows."""
    return ordered_position(events, None, list(order), out=seq_col, start=start)


def pending(log: DataFrame, acks: DataFrame, destination: str = KAFKA_DESTINATION) -> DataFrame:
    """Log rows not yet delivered to ``destination``: unpublished and without a mark.

    The marks are first narrowed to the unpublished candidates with a semi-join,
    whose small side (the backlog) adaptive execution can broadcast, so the acks
    table, which grows with every delivery, is scanned but not shuffled."""
    candidates = log.where(~F.col("published"))
    marks = acks.where(F.col("destination") == destination).select("event_id")
    delivered = marks.join(candidates.select("event_id"), "event_id", "left_semi")
    return candidates.join(delivered, "event_id", "left_anti")


def pending_events(log: DataFrame, acks: DataFrame, limit: int = 50,
                   destination: str = KAFKA_DESTINATION) -> DataFrame:
    """The oldest ``limit`` pending events in relay (log id) order."""
    return (pending(log, acks, destination)
            .select("id", "event_id", "table_name", "operation", "source_timestamp")
            .orderBy("id").limit(limit))


def mark_published(log: DataFrame, acks: DataFrame, destination: str = KAFKA_DESTINATION) -> DataFrame:
    """The log with its delivery marks applied: a row is published when it already
    was or any mark names it; ``published_at`` is the latest of its own time and its
    marks. Marks of unknown ids and of other destinations change nothing."""
    marks = (acks.where(F.col("destination") == destination)
             .groupBy("event_id").agg(F.max("published_at").alias("_mark")))
    return (log.join(marks, "event_id", "left")
            .withColumn("published", F.col("published") | F.col("_mark").isNotNull())
            .withColumn("published_at", F.greatest("published_at", "_mark"))
            .drop("_mark"))


def kept_for(log: DataFrame, waiting: DataFrame, cutoff) -> DataFrame:
    """The log with ``kept_for``: the first reason to keep an event when older ones are archived, or
    NULL. ``recent``: logged at or after ``cutoff``; ``pending``: its id is in ``waiting``;
    ``current``: the last change of its row, deletes included; ``no_key``: it names no row."""
    keyed = log.select("id", "table_name", "source_timestamp", row_key().alias("_key")).where("_key is not null")
    last = keyed.groupBy("table_name", "_key").agg(F.max(F.struct("source_timestamp", "id")).alias("_last"))
    needed = (waiting.select("id", F.lit(0).alias("_need")).union(last.select("_last.id", F.lit(1)))
              .groupBy("id").agg(F.min("_need").alias("_need")))
    reason = (F.when(F.col("created_at") >= F.lit(cutoff).cast("timestamp"), "recent").when(F.col("_need") == 0, "pending")
              .when(F.col("_need") == 1, "current").when(row_key().isNull(), "no_key"))
    return log.join(needed, "id", "left").withColumn("kept_for", reason).drop("_need")


def log_compaction(log: DataFrame) -> DataFrame:
    """The last change of every row in change order (source_timestamp, then id); a
    final DELETE stays as the row's tombstone. Runs as a partial aggregation, so a
    hot row collapses before the shuffle."""
    cols = [c for c in log.columns if c not in ("row_key",)]
    keyed = log.withColumn("row_key", row_key())
    last = (keyed.groupBy("table_name", "row_key")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != "table_name"]),
                          F.struct("source_timestamp", "id")).alias("_last")))
    return last.select("table_name", "row_key", "_last.*")
