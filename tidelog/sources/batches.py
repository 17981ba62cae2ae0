"""Append-only batch folders that tolerate retries without deleting anything.

A batch is written to ``<folder>/batch_id=N/attempt=<time>-<id>/``, a path that
never existed before, so no write replaces or removes earlier data. Spark's commit
protocol leaves a ``_SUCCESS`` marker only when a write completes. Readers take,
per batch, the latest committed attempt: a batch retried after a lost executor or
a restarted driver is read once, from its last complete attempt, and a failed
attempt is simply never read.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object (any scheme: file, hdfs, s3a)."""
    return _fs(spark, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path`` (and its parents) if missing, e.g. before a stream watches it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def new_batch() -> int:
    """A batch number that no other writer takes; later ones are greater."""
    return time.time_ns() // 1000 * 1000 + uuid.uuid4().int % 1000


def batch_of(writer: str, number: int | str) -> int:
    """The batch number of a stream's micro-batch: the same when it is retried, another
    for each stream, which ``writer`` (its checkpoint folder) names."""
    digest = hashlib.blake2b(f"{writer.rstrip('/')}#{number}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 2


def new_attempt(folder: str, batch_id: int) -> str:
    """A fresh attempt path of a batch; names sort by creation time."""
    return f"{folder}/batch_id={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by=()) -> str:
    """Writes ``df`` as a new attempt of batch ``batch_id``; returns its path."""
    path = new_attempt(folder, batch_id)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch number -> path of its latest committed attempt, from one glob over the
    attempts' commit markers."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/attempt=*/_SUCCESS")) or []
    out: dict[int, str] = {}
    for st in found:
        attempt = st.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        path = attempt.toString()
        if batch not in out or path > out[batch]:
            out[batch] = path
    return dict(sorted(out.items()))


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Committed batch numbers under ``folder``, ascending."""
    return list(committed_batches(spark, folder))


def with_batch_columns(schema: StructType, partition_fields=()) -> StructType:
    """``schema`` plus the path columns of a batch folder (batch_id, attempt and any
    partition columns the batches were written with)."""
    fields = list(schema.fields) + list(partition_fields)
    names = {f.name for f in fields}
    if "batch_id" not in names:
        fields.append(StructField("batch_id", LongType()))
    fields.append(StructField("attempt", StringType()))
    return StructType(fields)


def read_batches(spark: SparkSession, folder: str, schema: StructType, partition_fields=(),
                 keep=lambda b: True) -> DataFrame | None:
    """Rows of the latest committed attempt of every batch for which ``keep(batch)``
    holds, with ``batch_id``; None when there is none."""
    paths = [p for b, p in committed_batches(spark, folder).items() if keep(b)]
    if not paths:
        return None
    df = (spark.read.schema(with_batch_columns(schema, partition_fields))
          .option("basePath", folder).parquet(*paths))
    return df.drop("attempt")


def read_attempt(spark: SparkSession, path: str, schema: StructType, partition_fields=()) -> DataFrame:
    """The rows of one written attempt."""
    return spark.read.schema(StructType(list(schema.fields) + list(partition_fields))).parquet(path)
