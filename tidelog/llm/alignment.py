"""Alignment of two tokenizers' tokens over the same text, with corpus-wide counts of linked ids.

Both tokenizers cut the same bytes, so each gives an ascending list of token ends. The shorter
list drives a galloping search in the longer one: from the last place found, steps double until
they pass the wanted end, and a binary search settles the rest. Ends that both lists have cut the
tokens into groups; the places found for one token's start and end are the range of the other
tokenizer's tokens that it overlaps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.arrays import exists, mapped, save
from tidelog.llm.tables import columns_of, written
from tidelog.llm.words import small_batches, text_bytes
from tidelog.sources.state import work_dir

STRIDE = 3
# Bytes of ids that are aligned at a time, and pairs of ids that a task adds up before it hands them on.
PORTION = 500_000
WAITING = 2_000_000
PARTS = 64
ID_BITS = 20
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_U = np.uint64


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the ascending ``wanted``, the place of the first of the ascending ``among`` that is not smaller.

    Every STRIDE-th item is placed first, by the same search; the items after it start from there.
    """
    if not len(wanted):
        return np.zeros(0, np.int64)
    start = np.repeat(gallop(wanted[::STRIDE], among), STRIDE)[:len(wanted)] if len(wanted) > 1 else np.zeros(1, np.int64)
    low, high, width = start, start.copy(), 1
    short = np.flatnonzero((high < len(among)) & (among[np.minimum(high, len(among) - 1)] < wanted))
    while len(short):
        low[short] = high[short] + 1
        high[short] = np.minimum(high[short] + width, len(among))
        width *= 2
        at = high[short]
        short = short[(at < len(among)) & (among[np.minimum(at, len(among) - 1)] < wanted[short])]
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        before = among[middle] < wanted[wide]
        low[wide] = np.where(before, middle + 1, low[wide])
        high[wide] = np.where(before, high[wide], middle)
        wide = wide[low[wide] < high[wide]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of both lists that end together, then every pair of overlapping tokens.

    Both lists end at the same byte. Returns places in each list: of the common ends, and of the pairs.
    """
    if len(a_ends) > len(b_ends):
        b, a, of_b, of_a = overlaps(b_ends, a_ends)
        return a, b, of_a, of_b
    last = gallop(a_ends, b_ends)
    common = b_ends[last] == a_ends if len(last) else np.zeros(0, bool)
    after = last + common
    first = np.concatenate([np.zeros(min(len(last), 1), np.int64), after[:-1]])
    count = last - first + 1
    of_a = np.repeat(np.arange(len(last)), count)
    of_b = np.arange(len(of_a)) + np.repeat(first - np.cumsum(count) + count, count)
    return np.flatnonzero(common), last[common], of_a, of_b


def byte_level(ranks_file: str):
    """The tokenizer of a file of base64 tokens with their ids, and the bytes of every id."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, f)}
    table = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        table[number] = token
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), table


def pieces(model_file: str):
    """The SentencePiece model of a file, and the bytes of every id (none for control pieces)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def spelt(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return model, [spelt(i) for i in range(model.get_piece_size())]


def _kind(ids) -> type:
    """The smallest number type for all ids of a vocabulary."""
    return np.uint16 if len(ids) <= 1 << 16 else np.uint32


def _packed(rows: list, dtype: type) -> pa.Array:
    """The ids of each row as bytes, which take less memory than lists on their way through the executors."""
    return pa.array([np.array(ids, dtype).tobytes() for ids in rows], pa.binary())


def _encode(ranks_file: str, model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, first_bytes), (second, second_bytes) = byte_level(ranks_file), pieces(model_file)
        kinds = _kind(first_bytes), _kind(second_bytes)
        for batch in small_batches(batches, "text", 1 << 20):
            a, b = [], []
            for text in batch.column("text").to_pylist():
                one = first.encode_ordinary(" " + text) if text else []
                two = second.encode(text) if text else []
                whole = (" " + text).encode() if text else b""
                same = b"".join([first_bytes[i] for i in one]) == whole == b"".join([second_bytes[i] for i in two])
                a.append(one if same else [])
                b.append(two if same else [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), _packed(a, kinds[0]), _packed(b, kinds[1])], ["id", "a", "b"])
    return run


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PORTION bytes of ids (one row at least)."""
    for batch in batches:
        ends, at = np.cumsum(np.asarray(pc.binary_length(batch.column("a")))), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + PORTION, "right")))
            yield batch.slice(at, end - at)
            at = end


def _ids(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ones, and how many each row has."""
    data, bounds = text_bytes(column)
    return data.view(kind).astype(np.int32), np.diff(bounds) // np.dtype(kind).itemsize


class Aligned:
    """The links of a batch of encoded texts; ``sizes`` holds how many bytes each id of either vocabulary covers."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        (self.a, self.a_counts), (self.b, self.b_counts) = (_ids(batch.column(c), _kind(s)) for c, s in zip("ab", sizes))
        self.a_common, self.b_common, of_a, of_b = overlaps(np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b]))
        rows = np.arange(batch.num_rows)
        self.row = np.repeat(rows, self.a_counts)
        self.link_row = self.row[of_a]
        self.pairs = self.a[of_a].astype(_U) << _U(ID_BITS) | self.b[of_b].astype(_U)


def _count(sizes: tuple[np.ndarray, np.ndarray]):
    """Each pair of ids that some text links, with the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

        for batch in _portions(batches):
            found = Aligned(batch, sizes)
            once = np.unique(found.link_row.astype(_U) << _U(2 * ID_BITS) | found.pairs)
            waiting.append(once & _U((1 << 2 * ID_BITS) - 1))
            if sum(map(len, waiting)) > WAITING:
                yield counted()
        if waiting:
            yield counted()
    return run


def _save_counts(folder: str):
    """One file of pairs and one of their counts, doubled, plus 1 where no other pair of the first id has a higher count."""
    def save_part(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("pair").to_numpy())
        pairs, n = table.column("pair").to_numpy()[order], table.column("n").to_numpy()[order]
        first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(n)))
        part = table.column("part")[0].as_py()
        save(folder, f"pairs-{part}", pairs)
        save(folder, f"counts-{part}", 2 * n + (n == highest))
        return pa.table({"part": pa.array([part], pa.int32())})
    return save_part


def _score(folder: str, sizes: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [[mapped(folder, f"{n}-{i}") for n in ("pairs", "counts")] if exists(folder, f"pairs-{i}") else None for i in range(PARTS)]
        for batch in _portions(batches):
            found, rows = Aligned(batch, sizes), batch.num_rows
            pairs, of = np.unique(found.pairs, return_inverse=True)
            known, pairs = np.zeros(len(pairs), np.int64), pairs.astype(np.int64)
            part = (pairs >> ID_BITS) % PARTS
            for i in np.unique(part):
                mine = part == i
                known[mine] = files[i][1][np.searchsorted(files[i][0], pairs[mine])]
            links = known[of]
            groups = np.bincount(found.row[found.a_common], minlength=rows)
            cuts = [pa.array(np.concatenate([[0], x + 1]), pa.int32()) for x in (found.a_common, found.b_common)]
            a, b = (pc.binary_join(pa.ListArray.from_arrays(cut, pa.array(ids).cast(pa.string())), ",") for cut, ids in zip(cuts, (found.a, found.b)))
            both = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(groups)]), pa.int32()), pc.binary_join_element_wise(a, b, "|"))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(found.a_counts), pa.array(found.b_counts), pa.array(groups), pc.binary_join(both, ";"),
                pa.array(np.bincount(found.link_row, minlength=rows)),
                pa.array(np.bincount(found.link_row[links % 2 == 1], minlength=rows)),
                pa.array(np.add.reduceat(np.append(links // 2, 0), np.searchsorted(found.link_row, np.arange(rows)))
                         * (np.bincount(found.link_row, minlength=rows) > 0))],
                ["id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"])
    return run


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a SentencePiece model (B).

    A encodes a space and the text, B the text, to which it adds the space itself; neither adds
    special tokens, whose names in a text are plain text. Returns for each row id, n_a, n_b, n_groups,
    groups (the smallest runs of tokens that cover the same bytes, as ids: ``1,2|7;3|8,9`` are two
    groups), n_links (pairs of overlapping tokens), and how usual its links are: the count of a pair
    of ids is the number of rows that link them, n_best counts links whose pair has the highest count
    of its A id, and count_sum adds up all links' counts.

    Null and empty texts have no tokens, nor have texts that one of the tokenizers changes, such as
    those with a U+2581. Repeated rows count each time; an empty table gives no rows. Workers map
    the counts from sorted files in the shared folder. These have at most one entry for each pair of
    ids, however large the corpus is.
    """
    spark = docs.sparkSession
    sizes = tuple(np.array([len(t) for t in table], np.int64) for table in (byte_level(ranks_file)[1], pieces(model_file)[1]))
    own = columns_of(docs, id=id_column, text=text_column)
    tokens = written(own.mapInArrow(_encode(ranks_file, model_file), "id long, a binary, b binary"), "tokens")
    counts = tokens.mapInArrow(_count(sizes), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    folder = work_dir(spark, "llm-links")
    parts = counts.withColumn("part", (F.shiftright("pair", ID_BITS) % PARTS).cast("int"))
    parts.groupBy("part").applyInArrow(_save_counts(folder), "part int").collect()
    return tokens.mapInArrow(_score(folder, sizes), "id long, n_a long, n_b long, n_groups long, groups string, "
                                                    "n_links long, n_best long, count_sum long")
