"""An interpolated modified Kneser-Ney model of word pairs, and the log-probability of texts.

Three passes over the training texts' counts, each summed in the tasks before anything is
shuffled: the words, which get numbers; the distinct word pairs with their counts; and for
each word how many different words follow it once, twice or more often, and come before it.
Each ends in sorted arrays in the shared folder. To score a text, workers map these files
into memory and look up whole batches of sorted keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.arrays import exists, mapped, packed, save, unpacked
from tidelog.llm.tables import columns_of
from tidelog.llm.words import mix, small_batches, word_hashes
from tidelog.sources.state import work_dir

END = np.uint64(1)
CHUNK = 3_000_000
_U = np.uint64
_CHUNKS = "shard int, keys binary, counts binary"


@dataclass
class PairModel:
    """Where the arrays lie, where each vocabulary file's word numbers start, and the model's constants."""

    folder: str
    starts: list[int]
    tokens: int
    pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_rest: float


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and where each text begins."""
    words, begins = word_hashes(column)
    return np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, with their counts added up."""
    if not keys:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    k, c = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(k, kind="stable")
    k, c = k[order], c[order]
    first = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
    return k[first], np.add.reduceat(c, first) if len(first) else c


def _chunks(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that has keys; the keys are ascending."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = [(int(shard[p[0]]), packed(keys[p]), counts[p].astype(np.uint32).tobytes())
            for p in np.split(order, cuts[1:]) if len(p)]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
         pa.array([r[2] for r in rows], pa.binary())], ["shard", "keys", "counts"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[int | None, np.ndarray, np.ndarray]:
    """The merged rows of this task's one shard."""
    shard, keys, counts = None, [], []
    for batch in batches:
        for s, k, c in zip(*(column.to_pylist() for column in batch.columns)):
            shard = s
            keys.append(unpacked(k))
            counts.append(np.frombuffer(c, np.uint32).astype(np.int64))
    return (shard, *_merged(keys, counts))


def _range_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> _U(32)) * _U(shards) >> _U(32)).astype(np.int16)


class Vocabulary:
    """Word numbers: the place of a word's hash among all, over the sorted files."""

    def __init__(self, folder: str, starts: list[int], more: tuple[str, ...] = ()):
        """``more`` names further files with a row for each word."""
        self.starts = starts
        self.files = [[mapped(folder, f"{name}-{i}") for name in ("words", *more)] if starts[i + 1] > starts[i] else None
                      for i in range(len(starts) - 1)]

    def find(self, distinct: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The number of each of the ascending hashes, -1 of one that training did not see, and its rows of the further files."""
        numbers = np.full(len(distinct), -1, np.int64)
        cuts = np.searchsorted(_range_shard(distinct, len(self.files)), np.arange(len(self.files) + 1))
        rows: list[np.ndarray] = []
        for i, known in enumerate(self.files):
            part = slice(cuts[i], cuts[i + 1])
            asked = distinct[part]
            if known is None or not len(asked):
                continue
            at = np.minimum(np.searchsorted(known[0], asked), len(known[0]) - 1)
            found = known[0][at] == asked
            numbers[part] = np.where(found, at + self.starts[i], -1)
            rows = rows or [np.zeros((len(distinct), *file.shape[1:])) for file in known[1:]]
            for out, file in zip(rows, known[1:]):
                out[part][found] = file[at[found]]
        return numbers, rows


def _count_words(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in small_batches(batches, "text"):
            k, c = np.unique(tokens_of(batch.column("text"))[0], return_counts=True)
            keys.append(k)
            counts.append(c)
            if sum(map(len, keys)) > CHUNK:
                k, c = _merged(keys, counts)
                keys, counts = [k], [c]
                if len(k) > CHUNK // 2:
                    yield _chunks(_range_shard(k, shards), k, c)
                    keys, counts = [], []
        k, c = _merged(keys, counts)
        if len(k):
            yield _chunks(_range_shard(k, shards), k, c)
    return count


def _save_words(folder: str):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = _gathered(batches)
        if shard is not None:
            save(folder, f"words-{shard}", keys)
            save(folder, f"counts-{shard}", counts)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})
    return reduce


def _count_pairs(folder: str, starts: list[int], shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting = Vocabulary(folder, starts), []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return _chunks((mix(keys) % _U(shards)).astype(np.int16), keys, counts)

        for batch in small_batches(batches, "text"):
            distinct, back = np.unique(tokens_of(batch.column("text"))[0], return_inverse=True)
            numbers = words.find(distinct)[0].astype(_U)[back]
            waiting.append(np.concatenate([numbers[-1:], numbers[:-1]]) << _U(32) | numbers)
            if sum(map(len, waiting)) > CHUNK:
                yield counted()
        if waiting:
            yield counted()
    return count


def _kinds(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _save_pairs(folder: str, starts: list[int]):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = _gathered(batches)
        if shard is None:
            return
        save(folder, f"pairs-{shard}", keys)
        save(folder, f"pair-counts-{shard}", counts.astype(np.uint32))
        save(folder, f"kinds-{shard}", np.array(_kinds(counts)))
        # Four numbers for each word: followers seen once, twice, more often; and words before it.
        followers = (keys >> _U(32)) * _U(4) + np.minimum(counts - 1, 2).astype(_U)
        before = (keys & _U(0xFFFFFFFF)) * _U(4) + _U(3)
        k, c = np.unique(np.concatenate([followers, before]), return_counts=True)
        yield _chunks((np.searchsorted(starts, (k // _U(4)).astype(np.int64), "right") - 1).astype(np.int16), k, c)
    return reduce


def _save_statistics(folder: str, starts: list[int]):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = _gathered(batches)
        if shard is not None:
            table = np.zeros((starts[shard + 1] - starts[shard]) * 4, np.uint32)
            table[keys.astype(np.int64) - 4 * starts[shard]] = counts
            table = table.reshape(-1, 4)
            save(folder, f"around-{shard}", table)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "kinds": [_kinds(table[:, 3])],
                                              "pairs": [int(table[:, 3].sum())]})
    return reduce


def _discounts(kinds: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts are 1 to 4."""
    n = [max(k, 1) for k in kinds]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0] + [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 0.9) for i in range(3)]


def train_pairs(docs: DataFrame, text_column: str = "text") -> PairModel | None:
    """Counts all texts of ``docs`` and returns the model, or None if there are no rows.

    Each stage is dealt over as many parts as ``spark.sql.shuffle.partitions`` says, by
    hash, so a frequent word burdens none of them. Only sizes and totals reach the driver.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "llm-pairs")
    texts = columns_of(docs, text=text_column)
    sizes = (texts.mapInArrow(_count_words(shards), _CHUNKS).repartitionById(shards, "shard")
             .mapInArrow(_save_words(folder), "shard int, size long, total long").collect())
    if not sizes:
        return None
    by_shard = {r.shard: r.size for r in sizes}
    starts = [0]
    for i in range(shards):
        starts.append(starts[-1] + by_shard.get(i, 0))
    pairs = texts.mapInArrow(_count_pairs(folder, starts, shards), _CHUNKS).repartitionById(shards, "shard")
    around = pairs.mapInArrow(_save_pairs(folder, starts), _CHUNKS).repartitionById(shards, "shard")
    found = around.mapInArrow(_save_statistics(folder, starts), "shard int, kinds array<long>, pairs long").collect()
    pair_kinds = np.sum([mapped(folder, f"kinds-{i}") for i in range(shards) if exists(folder, f"kinds-{i}")], axis=0)
    word_kinds = np.sum([r.kinds for r in found], axis=0)
    taken = _discounts(word_kinds)
    rest = taken[1] * word_kinds[0] + taken[2] * word_kinds[1] + taken[3] * (starts[-1] - word_kinds[0] - word_kinds[1])
    return PairModel(folder, starts, sum(r.total for r in sizes), sum(r.pairs for r in found), _discounts(pair_kinds), taken, float(rest))


def _score(model: PairModel | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        shards = len(model.starts) - 1 if model else 0
        words = Vocabulary(model.folder, model.starts, ("counts", "around")) if model else None
        pairs = [[mapped(model.folder, f"{n}-{i}") for n in ("pairs", "pair-counts")] if exists(model.folder, f"pairs-{i}") else None
                 for i in range(shards)]
        size = model.starts[-1] if model else 0
        for batch in small_batches(batches, "text", 4 << 20):
            tokens, begins = tokens_of(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(begins))
            distinct, back = np.unique(tokens, return_inverse=True)
            if not model:
                n = pa.array(np.diff(begins))
                none = pa.array(np.zeros(batch.num_rows, np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id"), n, none, none, *[pa.nulls(batch.num_rows, pa.float64())] * 2], names)
                continue
            number, (count, around) = words.find(distinct)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (size + 1)))
            off = np.array(model.word_discounts)[np.minimum(around[:, 3], 3).astype(int)]
            alone = (around[:, 3] - off + model.word_rest / (size + 1)) / model.pairs
            rest = around[:, :3] @ np.array(model.pair_discounts[1:]) / np.maximum(count, 1)
            before = np.concatenate([np.searchsorted(distinct, [END]), back[:-1]])
            p, both = alone[back], np.flatnonzero(number[before] >= 0)
            p[both] *= rest[before[both]]
            both = both[number[back[both]] >= 0]
            keys, of = np.unique(number[before[both]].astype(_U) << _U(32) | number[back[both]].astype(_U), return_inverse=True)
            seen = _pair_counts(pairs, keys)
            gain = (seen - np.array(model.pair_discounts)[np.minimum(seen, 3)])[of]
            p[both] += gain / count[before[both]]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(begins)), pa.array(np.bincount(row, number[back] >= 0, n).astype(np.int64)),
                pa.array(np.full(n, model.tokens)), pa.array(np.bincount(row, base[back], n)), pa.array(np.bincount(row, np.log10(p), n))], names)
    return score


def _pair_counts(files: list, keys: np.ndarray) -> np.ndarray:
    """The training count of each of the ascending keys."""
    out = np.zeros(len(keys), np.int64)
    shard = (mix(keys) % _U(len(files))).astype(np.int16)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(len(files) + 1))
    for i, known in enumerate(files):
        part = order[cuts[i]:cuts[i + 1]]
        if known is not None and len(part):
            at = np.minimum(np.searchsorted(known[0], keys[part]), len(known[0]) - 1)
            out[part] = np.where(known[0][at] == keys[part], known[1][at], 0)
    return out


def score_texts(docs: DataFrame, model: PairModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every whole text, each ending in an end token.

    Returns id, n_tokens, n_known (tokens that training saw), train_tokens, base_score (the
    sum over single tokens with half a count added to each) and score (the model's). A null
    or empty text is the end token alone. Without a model the scores are null.
    """
    own = columns_of(docs, id=id_column, text=text_column)
    return own.mapInArrow(_score(model), "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
