"""Shards of nearly equal size that never part equal texts.

The groups of equal texts stand in order of their hash and are cut into contiguous shards.
The smallest capacity for which a greedy walk needs no more than the wanted shards is found
by binary search. The walk runs on sums over ranges of hashes, of which there are a fixed
number; only ranges that hold a very large group or may hold a cut are looked at group by
group, so the cuts are exact and the driver never sees all groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import columns_of, written

RANGE_BITS = 14
ROWS_A_PART = 100_000
PARTS = 64


class Sizes:
    """Sizes in order, by (range, group); whole ranges stand for groups not looked at yet."""

    def __init__(self, ranges: dict[int, int], groups: dict[int, list[tuple[int, int]]]):
        entries = sorted((r, key, size) for r in ranges for key, size in groups.get(r, [(None, ranges[r])]))
        self.starts = [(r, key) for r, key, _ in entries]
        self.coarse = [key is None for _, key, _ in entries]
        self.ends = list(accumulate((size for *_, size in entries), initial=0))

    def reach(self, at: int, capacity: int, divisible: bool) -> int:
        """How far a shard that starts after ``at`` gets; ``divisible`` lets it end within a range not looked at."""
        i = bisect_right(self.ends, at + capacity) - 1
        inside = divisible and i < len(self.coarse) and self.coarse[i]
        return at + capacity if inside else self.ends[i]

    def cuts(self, shards: int, capacity: int, divisible: bool, at: int = 0) -> list[int]:
        out = []
        for _ in range(shards):
            at = self.reach(at, capacity, divisible)
            out.append(at)
        return out

    def capacity(self, shards: int, least: int, divisible: bool) -> int:
        """The smallest capacity with which the shards take everything."""
        low, high = least, max(self.ends[-1], least)
        while low < high:
            middle = (low + high) // 2
            if self.cuts(shards, middle, divisible)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        """Cuts within the capacity, each as near to an even share of the rest as what follows allows."""
        out, at = [], 0
        for left in range(shards - 1, 0, -1):
            share = at + (self.ends[-1] - at) / (left + 1)
            i = bisect_right(self.ends, share)
            near = sorted((e for e in self.ends[max(i - 1, 0):i + 1] if at <= e <= at + capacity), key=lambda e: abs(e - share))
            at = next((e for e in near if self.cuts(left, capacity, False, e)[-1] >= self.ends[-1]), self.reach(at, capacity, False))
            out.append(at)
        return out


def _groups_of(groups: DataFrame, ranges: list[int]) -> dict[int, list[tuple[int, int]]]:
    found: dict[int, list[tuple[int, int]]] = {r: [] for r in ranges}
    if ranges:
        for r in groups.where(F.col("range").isin(ranges)).collect():
            found[r.range].append((r.key, r.total))
    return found


def shard_starts(groups: DataFrame, shards: int) -> list[tuple[int, int | None]]:
    """Where shards 1 and up begin, as (range, key); a key of None is the range's start.

    ``groups`` has range, key and total, the size of each group.
    """
    summary = groups.groupBy("range").agg(F.sum("total").alias("total"), F.max("total").alias("most")).collect()
    if not summary:
        return []
    ranges, most = {r.range: r.total for r in summary}, max(r.most for r in summary)
    usual = sum(ranges.values()) / 2 ** RANGE_BITS
    known = _groups_of(groups, [r.range for r in summary if r.most > 8 * usual])
    sizes = Sizes(ranges, known)
    while True:
        low, high = sizes.capacity(shards, most, True), sizes.capacity(shards, most, False)
        if low == high:
            break
        # For any capacity between the two, a cut lies between these ends.
        spans = zip(sizes.cuts(shards, low, False), sizes.cuts(shards, high, True))
        near = {sizes.starts[i][0] for a, b in spans
                for i in range(max(bisect_right(sizes.ends, a) - 1, 0), min(bisect_right(sizes.ends, b), len(sizes.coarse))) if sizes.coarse[i]}
        if not near:
            break
        known |= _groups_of(groups, sorted(near))
        sizes = Sizes(ranges, known)
    places = [bisect_right(sizes.ends, cut) - 1 for cut in sizes.even_cuts(shards, high)]
    return [sizes.starts[i] if i < len(sizes.starts) else (2 ** RANGE_BITS, None) for i in places]


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deals every row to a shard by the size of its text in UTF-8 bytes plus 1.

    Returns doc_id, size, text_crc32, shard (from 0) and slot, the row's place in its shard
    (from 0, without gaps). Equal texts share a shard; a null text counts as empty. No
    shard is larger than the smallest possible largest shard for texts in order of their
    hash. An empty table gives no rows.
    """
    own = columns_of(docs, doc_id=id_column, text=text_column).withColumn("text", F.coalesce("text", F.lit("")))
    key = F.xxhash64("text")
    rows = written(own.select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
                              F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), key.alias("key")), "sized")
    rows = rows.withColumn("range", (F.shiftright("key", 64 - RANGE_BITS) + 2 ** (RANGE_BITS - 1)).cast("int"))
    groups = written(rows.groupBy("range", "key").agg(F.sum("size").alias("total"), F.count("*").alias("n")), "groups")
    shard = F.lit(0)
    for start, first in shard_starts(groups, shards):
        after = F.col("range") >= start if first is None else (F.col("range") > start) | ((F.col("range") == start) & (F.col("key") >= first))
        shard = shard + after.cast("int")
    count = groups.agg(F.sum("n")).first()[0] or 0
    parts = max(PARTS, count // ROWS_A_PART)
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))
