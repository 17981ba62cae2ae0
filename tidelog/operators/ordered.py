"""Order-dependent scans that stay parallel under skew.

Per-key sequential logic (the previous version of a row, a position in change
order, a running maximum) is usually written as a window partitioned by the key.
When one key holds a large share of all rows that window runs in a single task.

These helpers range-partition the rows on ``(keys, order)`` into balanced chunks
instead, so a hot key spreads over many chunks. Each chunk is scanned with an
ordinary window, and the few values that cross a chunk boundary (one summary row
per chunk and key) are carried over with a second, small window. The chunked rows
are checkpointed so that both passes see the same chunk assignment.

Several scans over the same keys and order can share the chunks: pass the result of
``range_chunks`` to each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.sources.state import checkpoint_root

CHUNK = "_chunk"


def _with_carried(rows: DataFrame, carried: DataFrame, on: Sequence[str]) -> DataFrame:
    """Adds what earlier (later) chunks hand on to a chunk. Only the first (last) key of a chunk
    can have rows in another one, so there are no more of these than chunks. NULL matches NULL."""
    renamed = carried.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in carried.columns])
    match = F.lit(True)
    for c in on:
        match = match & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return rows.join(F.broadcast(renamed), match, "left").drop(*[f"_r_{c}" for c in on])


def _names(cols: Sequence[str] | str | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _order_exprs(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]


def range_chunks(df: DataFrame, order: Sequence[str], num_chunks: int | None = None) -> DataFrame:
    """Rows split into balanced chunks of consecutive ``order`` values, numbered in
    ``_chunk``: every row of chunk k sorts before every row of chunk k+1."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_order_exprs(order)).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _chunked(df: DataFrame, order: Sequence[str], num_chunks: int | None) -> tuple[DataFrame, list[str]]:
    """The rows in chunks, and the chunk column if the caller does not expect it."""
    if CHUNK in df.columns:
        return df, []
    return range_chunks(df, order, num_chunks), [CHUNK]


def ordered_position(df: DataFrame, group: Sequence[str] | str | None, order: Sequence[str],
                     out: str = "position", start: int | Column = 0, num_chunks: int | None = None) -> DataFrame:
    """Adds ``out``: the row's place, counted from ``start + 1``, within its group in
    ``order``. ``order`` must make rows unique within a group."""
    g, order = _names(group), list(order)
    ch, extra = _chunked(df, g + order, num_chunks)
    counts = ch.groupBy(CHUNK, *g).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*g).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.sum("_n").over(earlier)).where(F.col("_before").isNotNull()).drop("_n")
    inner = Window.partitionBy(CHUNK, *g).orderBy(*_order_exprs(order))
    numbered = ch.withColumn("_rn", F.row_number().over(inner))
    place = (start if isinstance(start, Column) else F.lit(start)) + F.coalesce("_before", F.lit(0)) + F.col("_rn")
    return _with_carried(numbered, before, [CHUNK, *g]).withColumn(out, place.cast("bigint")).drop("_rn", "_before", *extra)


def with_neighbor(df: DataFrame, key: Sequence[str] | str | None, order: Sequence[str],
                  values: Sequence[str], prefix: str = "prev_", following: bool = False,
                  num_chunks: int | None = None) -> DataFrame:
    """Adds ``prefix + v`` for each value column: its value on the previous row of the
    same key in ``order`` (the next row when ``following``), NULL on the key's first
    (last) row."""
    k, order, values = _names(key), list(order), list(values)
    shift = F.lead if following else F.lag
    ch, extra = _chunked(df, k + order, num_chunks)
    inner = Window.partitionBy(CHUNK, *k).orderBy(*_order_exprs(order))
    packed = F.struct(*[F.col(v) for v in values])
    # The value carried into a chunk: the key's last (first) row of the nearest
    # earlier (later) chunk that holds the key.
    pick = F.min_by if following else F.max_by
    edges = ch.groupBy(CHUNK, *k).agg(pick(packed, F.struct(*[F.col(c) for c in order])).alias("_end"))
    across = Window.partitionBy(*k).orderBy(CHUNK)
    carried = edges.withColumn("_carry", shift("_end").over(across)).where(F.col("_carry").isNotNull()).drop("_end")
    near = ch.withColumn("_nb", shift(packed).over(inner))
    joined = _with_carried(near, carried, [CHUNK, *k]).withColumn("_nb", F.coalesce("_nb", "_carry"))
    for v in values:
        joined = joined.withColumn(prefix + v, F.col("_nb")[v])
    return joined.drop("_nb", "_carry", *extra)


def running_max_before(df: DataFrame, group: Sequence[str] | str | None, order: Sequence[str],
                       value: str, out: str, num_chunks: int | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among earlier rows of the same group in
    ``order`` (NULL for the group's first row)."""
    g, order = _names(group), list(order)
    ch, extra = _chunked(df, g + order, num_chunks)
    inner = (Window.partitionBy(CHUNK, *g).orderBy(*_order_exprs(order))
             .rowsBetween(Window.unboundedPreceding, -1))
    maxima = ch.groupBy(CHUNK, *g).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(*g).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.withColumn("_prior", F.max("_m").over(earlier)).where(F.col("_prior").isNotNull()).drop("_m")
    within = ch.withColumn("_in", F.max(value).over(inner))
    return _with_carried(within, prior, [CHUNK, *g]).withColumn(out, F.greatest("_in", "_prior")).drop("_in", "_prior", *extra)
