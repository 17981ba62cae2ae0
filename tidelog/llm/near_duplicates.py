"""Near-duplicate documents by MinHash.

Each text becomes its set of distinct word shingles. One hash per shingle fills all
signature places at once (one-permutation hashing); empty places borrow from full ones
by a fixed random order (optimal densification). Places are grouped into bands, and
texts that agree in a whole band share a bucket. In each bucket every text is compared
with two centres only, so pairs grow with the number of texts, not with its square. The
first is the text whose buckets are fullest, which in a group of copies is the one the
others were made from. The second is drawn by hash, anew in each band, for texts that are
not in its group by then. Pairs whose set sizes allow the similarity are
confirmed on the full shingle sets, and confirmed links form the groups. Where
members of a bucket are then still in different groups, all their pairs across groups are
compared as well, so no two texts that share a bucket stay apart without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.tables import columns_of, written
from tidelog.llm.words import mix, pair, small_batches, word_hashes

PLACES, BANDS = 128, 32
#: Shingles on each side of one comparison of many texts with many.
BLOCK = 400_000
_U = np.uint64
_STARTS = np.arange(PLACES, dtype=_U) << _U(57)
_BORROW = np.random.RandomState(11).randint(0, PLACES, (64, PLACES))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words than ``width`` is one shingle."""
    words, begins = word_hashes(column)
    grams = words
    for k in range(1, width):
        grams = pair(grams[:-1], words[k:]) if len(grams) > 1 else grams[:0]
    for a, b in zip(begins[:-1], begins[1:]):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        elif b > a:
            whole = words[a:a + 1]
            for k in range(a + 1, b):
                whole = pair(whole, words[k:k + 1])
            yield mix(whole + _U(b - a))
        else:
            yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of PLACES equal ranges; an empty range takes that of a full one."""
    at = np.searchsorted(shingles, _STARTS)
    full = np.diff(at, append=len(shingles)) > 0
    out = np.where(full, shingles[np.minimum(at, len(shingles) - 1)], _U(0))
    empty = np.flatnonzero(~full)
    for order in _BORROW:
        if not len(empty):
            return out
        lender = order[empty]
        lends = full[lender]
        out[empty[lends]] = out[lender[lends]] + _U(1)
        empty = empty[~lends]
    out[empty] = shingles[0] + _U(2)
    return out


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, PLACES + 1, dtype=_U)) | _U(1)
        for batch in small_batches(batches, "text"):
            sizes, sums, others, signatures = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                sums.append(s.sum(dtype=_U))
                others.append(mix(s + _U(5)).sum(dtype=_U))
                signatures.append(signature(s) if len(s) else np.zeros(PLACES, _U))
            bands = mix((mix(np.array(signatures)) * weights).reshape(-1, BANDS, PLACES // BANDS).sum(axis=2, dtype=_U))
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(sums, _U).view(np.int64)),
                 pa.array(np.array(others, _U).view(np.int64)), lists], ["id", "n_shingles", "f1", "f2", "bands"])
    return sketch


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre_id, centre = None, None
        for batch in small_batches(small_batches(batches, "a_text"), "b_text"):
            ids, texts = batch.column("b").to_pylist(), batch.column("b_text")
            keep = []
            for i, s in enumerate(shingle_sets(batch.column("a_text"), width)):
                if centre_id != ids[i]:
                    centre_id, centre = ids[i], next(shingle_sets(texts.slice(i, 1), width))
                at = np.searchsorted(centre, s)
                common = int((centre[np.minimum(at, len(centre) - 1)] == s).sum()) if len(centre) else 0
                keep.append(100 * common >= percent * (len(s) + len(centre) - common) and common > 0)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))
    return confirm


def bucket_members(sketches: DataFrame) -> DataFrame:
    """(band, bucket, id, n_shingles, drawn, hub) of every text in a bucket with others; the last two are the
    bucket's centres, each with its id and n_shingles."""
    rows = written(sketches.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket")), "buckets")
    counts = rows.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.min_by(F.struct("id", "n_shingles"), F.xxhash64("id", "band")).alias("drawn"))
    shared = written(counts.where("n > 1"), "shared")
    members = written(rows.join(shared, ["band", "bucket"]), "members")
    standing = members.groupBy("id").agg(F.sum("n").alias("standing"))
    ranked = written(members.join(standing, "id"), "ranked")
    hubs = written(ranked.groupBy("band", "bucket").agg(F.max_by(F.struct("id", "n_shingles"), F.struct("standing", "id")).alias("hub")), "hubs")
    return members.join(hubs, ["band", "bucket"]).drop("n")


def candidate_links(members: DataFrame, centre: str, percent: int, groups: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) to compare: every text of a bucket with its ``centre``, but for those in one group already
    and those whose set sizes rule out the similarity."""
    other, sizes = F.col(f"{centre}.id"), (F.col("n_shingles"), F.col(f"{centre}.n_shingles"))
    able = members.where((F.col("id") != other) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
    pairs = able.select(F.least("id", other).alias("a"), F.greatest("id", other).alias("b")).distinct()
    if groups is None:
        return pairs
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    # Both joins read the same columns by the same key, so that Spark shuffles the texts once for the two.
    halves = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
    both = halves.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
    return both.mapInArrow(_confirm(width, percent), "a long, b long").distinct()


def _compare_all(width: int, percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        """One link at least between any two groups of the cell that similar texts join."""
        cell = cell.combine_chunks()
        ids, groups, asks = (cell.column(c).to_numpy() for c in ("id", "component", "asks"))
        sets = [s for chunk in cell.column("text").chunks for s in shingle_sets(chunk, width)]
        sizes = np.array([len(s) for s in sets])
        held = np.flatnonzero(~asks)
        found: list[tuple[int, int]] = []
        if len(held):
            shingles, owners = np.concatenate([sets[i] for i in held]), np.repeat(np.arange(len(held)), sizes[held])
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], owners[order]
            for i in np.flatnonzero(asks):
                low, high = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], "right")
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owners[at], minlength=len(held))
                alike = (100 * common >= percent * (sizes[i] + sizes[held] - common)) & (common > 0) & (groups[held] != groups[i])
                near = held[alike]
                found.extend((ids[i], ids[j]) for j in near[np.unique(groups[near], return_index=True)[1]])
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return compare


def remaining_links(members: DataFrame, groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between texts of one bucket that the comparison with its centres left in different groups.

    In each bucket the texts outside its largest group ask all others. Both sides are dealt
    into blocks, and each pair of blocks is one cell of work, so a large bucket spreads over many tasks.
    """
    bucket = ["band", "bucket"]
    rest = members.where("id != drawn.id and id != hub.id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    rest = written(rest.select(*bucket, "id", "n_shingles", F.coalesce("component", "id").alias("component")), "rest")
    sizes = rest.groupBy(*bucket, "component").agg(F.sum("n_shingles").alias("size"))
    split = sizes.groupBy(*bucket).agg(F.count("*").alias("groups"), F.max_by("component", "size").alias("largest"),
                                       F.sum("size").alias("all"), F.max("size").alias("most")).where("groups > 1")
    open_rows = written(rest.join(split, bucket).select(
        *bucket, "id", "component", "largest", F.ceil(F.col("all") / BLOCK).alias("blocks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("asking")), "open")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asking", "blocks") if asks else ("blocks", "asking")
        return rows.select(*bucket, "id", "component", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("id"), own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)).select(
            *bucket, "blocks", "asking", "id", "component", "asks")

    cells = dealt(open_rows, False).union(dealt(open_rows.where("component != largest"), True))
    return (cells.join(texts, "id").groupBy(*bucket, "blocks", "asking")
            .applyInArrow(_compare_all(width, percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns for each row: doc_id, n_shingles, component_id (the smallest id of its group)
    and kept (true for that smallest id). Null, empty and blank texts have no shingles and
    are in no group but their own. A row without an id is never linked; its component is
    null and it counts as not kept. Rows that repeat an id are one document of the group.
    """
    own = columns_of(docs, id=id_column, text=text_column)
    sketches = written(own.mapInArrow(
        _sketches(width), "id long, n_shingles long, f1 long, f2 long, bands array<long>"), "sketches")
    some = sketches.where("n_shingles > 0 and id is not null")
    same = written(some.groupBy("f1", "f2").agg(F.min("id").alias("first")), "same")
    firsts = some.join(same.select(F.col("first").alias("id"), "f1", "f2"), ["id", "f1", "f2"]).dropDuplicates(["id"])
    members = written(bucket_members(firsts), "centred")
    pairs = written(candidate_links(members, "hub", percent), "pairs")
    links = written(confirmed_links(pairs, own, width, percent), "confirmed")
    groups = connected_components(links)
    apart = written(candidate_links(members, "drawn", percent, groups), "apart")
    if not apart.isEmpty():
        links = links.union(written(confirmed_links(apart, own, width, percent), "confirmed"))
        groups = connected_components(links)
    more = written(remaining_links(members, groups, own, width, percent), "remaining")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    named = written(same.join(groups, F.col("first") == F.col("node"), "left").select(
        "f1", "f2", F.coalesce("component", "first").alias("component_id")), "named")
    rows = sketches.join(named, ["f1", "f2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return rows.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
