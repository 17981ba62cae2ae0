"""Session settings the library relies on.

Times are compared and written as UTC instants; images format them with an
explicit zone, but windows by hour or day follow the session zone, so sessions
should run in UTC. Adaptive execution re-plans joins and splits skewed partitions
at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: broadcast decisions from measured sizes, skewed join
    # partitions split, small shuffle partitions merged.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (windows, sessions, live rows, seen ids) in RocksDB, so it
    # can exceed executor memory; changelog checkpoints keep commits small.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Applies the recommended settings to a session builder; ``checkpoint_dir`` must
    be a folder every executor can reach (it holds job state and checkpoints)."""
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
