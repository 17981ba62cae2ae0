"""Micro-batch sinks that survive retries and restarts.

Every micro-batch writes a new attempt of ``<sink>/batch_id=N`` (see
``tidelog.sources.batches``): if the batch is retried after a failure (same id, same
input, per the checkpoint's offset log) readers see only its latest complete
attempt. Reading the sink back takes, per key, the row of the latest batch, which
is the current value of an update-mode aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources import batches
from tidelog.sources.generations import Generation, current_generation, write_generation


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Writes one micro-batch's output as a new attempt of the batch."""
    batches.write_batch(df, sink, batch_id)


def read_batches(spark: SparkSession, sink: str, among: Collection[int] | None = None) -> DataFrame | None:
    """The latest committed attempt of every batch of a sink (only batches ``among`` those
    given, if any are), with ``batch_id``; None when there is none."""
    paths = [p for b, p in batches.committed_batches(spark, sink).items() if among is None or b in among]
    if not paths:
        return None
    try:
        df = spark.read.option("basePath", sink).parquet(*paths)
    except AnalysisException:
        return None
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


def read_merged(spark: SparkSession, sink: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """All that a sink holds, merged by ``merge``, from its compacted table and the batches since; None
    when there is no batch. ``merge`` returns the columns it takes, and merging twice changes nothing."""
    return _merged(spark, sink, merge, current_generation(spark, sink), batches.batch_ids(spark, sink))


def _merged(spark: SparkSession, sink: str, merge: Callable[[DataFrame], DataFrame], compacted: Generation | None,
            written: Collection[int]) -> DataFrame | None:
    fresh = read_batches(spark, sink, among=set(written) - (compacted.replaced if compacted else set()))
    parts = [spark.read.parquet(compacted.current)] if compacted else []
    parts += [fresh.drop("batch_id")] if fresh is not None else []
    return merge(reduce(DataFrame.unionByName, parts)) if parts else None


def compact(spark: SparkSession, sink: str, merge: Callable[[DataFrame], DataFrame]) -> bool:
    """Writes the merged rows of a sink as one table in place of its batch folders.

    The sink can be read and written meanwhile: batches that arrive later are merged when it is
    read. Returns whether there was a new batch; without one nothing is written.
    """
    compacted, written = current_generation(spark, sink), batches.batch_ids(spark, sink)
    rows = _merged(spark, sink, merge, compacted, written)
    if rows is None or compacted and compacted.replaced.issuperset(written):
        return False
    write_generation(rows, sink, written, compacted)
    return True


def read_latest(spark: SparkSession, sink: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Per key, the row written by the latest batch (an update-mode result)."""
    df = read_batches(spark, sink)
    if df is None:
        if schema is None:
            raise ValueError(f"sink {sink} has no committed batch")
        return spark.createDataFrame([], schema)
    values = [c for c in df.columns if c not in (*keys, "batch_id")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


def run_stream(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               output_mode: str = "update", available_now: bool = True, processing_time: str | None = None,
               wait: bool = True):
    """Runs a streaming DataFrame into ``handler(batch, batch_id)``. With
    ``available_now`` it processes everything available and stops (a scheduled
    run), which this call waits for unless ``wait`` is false; otherwise it keeps
    running on ``processing_time`` triggers."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now and wait:
        q.awaitTermination()
    return q
