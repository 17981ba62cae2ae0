"""Reading source tables.

A source table is any DataFrame with a key column and a watermark column. Files
(Parquet exports) and JDBC are supported; the schema is taken at read time, so a
column added to the source appears in the images without a code change.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidelog.sources.batches import hadoop_fs as _fs
from tidelog.sources.batches import path_exists

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def is_identifier(name: str | None) -> bool:
    """True for a plain SQL identifier: letters, digits, underscore, not starting with a digit."""
    return bool(name) and IDENTIFIER.match(name) is not None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a file table; filters and projections reach the scan."""
    return spark.read.format(fmt).load(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Batch read of a database table over JDBC, split into ranges of
    ``partition_column`` when given so that the read runs in parallel. Filters on the
    result (such as the watermark predicate) are pushed into the database query."""
    if not is_identifier(table):
        raise ValueError(f"not a plain table name: {table!r}")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as it is; a single file streams through a one-file glob
    (the file source wants a folder or a pattern)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    head, tail = path.rstrip("/").rsplit("/", 1)
    return f"{head}/[{tail[0]}]{tail[1:]}"


def stream_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a file table: every new file is a new increment."""
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_stream_path(spark, path))


class TableFolder:
    """A folder of Parquet tables, one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return is_identifier(name) and path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def stream(self, name: str, **kw) -> DataFrame:
        return stream_table(self.spark, self.path(name), **kw)


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 options: dict | None = None) -> DataFrame:
    """Topic records as a stream (needs Spark's Kafka connector on the classpath):
    (topic, partition, offset, key, value, timestamp), the columns the consumer
    jobs read; a file folder of records with these columns streams the same way."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")
