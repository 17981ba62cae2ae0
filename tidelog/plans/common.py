"""Helpers shared by jobs: fresh state folders, written tables, reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidelog.sources.state import CaptureState, work_dir
from tidelog.sources.tables import TableFolder

log = logging.getLogger("tidelog")

REPORT_SCHEMA = StructType([
    StructField("subject", StringType()),
    StructField("problem", StringType()),
    StructField("detail", StringType()),
])


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Writes ``df`` as a Parquet table at ``path``, which must not exist yet (nothing
    is ever replaced), and reads it back, which also cuts the lineage of whatever
    computed it."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def write_reports(spark: SparkSession, root: str, reports: list[tuple[str, str, str]]) -> None:
    """Records problems found while planning a job (bad config entries, flagged
    offsets) beside its state, and logs them."""
    for subject, problem, detail in reports:
        log.warning("%s: %s (%s)", subject, problem, detail)
    if reports:
        spark.createDataFrame(reports, REPORT_SCHEMA).write.mode("append").parquet(f"{root}/reports")


def seeded_state(spark: SparkSession, tables: TableFolder, root: str | None, name: str,
                 log_table: str | None = "cdc_log", acks_table: str | None = "delivery_acks",
                 offsets_table: str | None = "offset_commits") -> CaptureState:
    """State for a job over a table folder: existing log, acks and offsets (when the
    folder has them) are read as the seed; new rows go under ``root`` (a fresh folder
    below spark.checkpoint.dir by default)."""
    root = root or work_dir(spark, name)

    def opt(n):
        return (lambda: tables.read(n)) if n and tables.has(n) else None

    return CaptureState(spark, root, seed_log=opt(log_table), seed_acks=opt(acks_table),
                        seed_offsets=opt(offsets_table))
