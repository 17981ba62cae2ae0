"""Replay: re-emit logged events of a time range for recovery and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.delivery import topic_records
from tidelog.operators.ordered import ordered_position

REPLAY_COLUMNS = ["id", "event_id", "table_name", "operation", "before_data", "after_data", "source_timestamp"]


def replay_events(log: DataFrame, start, end, tables) -> DataFrame:
    """Events of ``tables`` with change time in ``[start, end)``, published or not,
    with their original ids and images, numbered in change order (change time, then
    log id). Only the log is read: neither sources nor acks."""
    rows = log.where(F.col("source_timestamp") >= F.lit(start).cast("timestamp"))
    rows = rows.where(F.col("source_timestamp") < F.lit(end).cast("timestamp"))
    rows = rows.where(F.col("table_name").isin(*tables)).select(*REPLAY_COLUMNS)
    return ordered_position(rows, None, ["source_timestamp", "id"], out="replay_order")


def replay_to_sink(log: DataFrame, start, end, tables, path: str, topic: str = "cdc-events-replay") -> DataFrame:
    """Writes the replayed events as topic records to a replay destination folder,
    leaving acks and offsets untouched. Returns the replayed rows."""
    rows = replay_events(log, start, end, tables)
    log_rows = log.join(rows.select("id"), "id", "left_semi")
    topic_records(log_rows, topic).write.parquet(path)
    return rows
