"""Quality of whole texts by the labels of their nearest neighbours.

A text is described by the shapes of its words (runs of capitals, letters and digits, and
the signs between them) and by whether a word repeats the one before it. Latent semantic
analysis of a labelled sample turns these counts into short vectors; the labelled vectors
travel to every task, where each text takes the labels of its nearest ones by cosine,
weighted by similarity.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidelog.llm.labelled import fit_in_task, labelled_sample
from tidelog.llm.words import LOWER, hash_spans, mix, small_batches, spans, text_bytes

TERMS = 1024
GROUP = 256
_U = np.uint64
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")
_RUNS = np.isin(np.arange(256), [ord("0"), ord("A"), ord("a")])


def term_counts(column: pa.Array) -> np.ndarray:
    """A row of damped term counts for each text, of length 1 unless the text is empty."""
    data, bounds = text_bytes(column)
    rows = len(column)
    first, last = spans(data, bounds)
    if not len(first):
        return np.zeros((rows, TERMS), np.float32)
    shape = _SHAPE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (shape[1:] != shape[:-1]) | ~_RUNS[shape[1:]]
    kept[first] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    shapes = hash_spans(shape[kept], place[first], place[last])
    words = hash_spans(LOWER[data], first, last)
    row = np.searchsorted(bounds, first, "right") - 1
    again = np.zeros(len(words), _U)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    terms = (mix(shapes + again) % _U(TERMS)).astype(np.int64)
    counts = np.bincount(row * TERMS + terms, minlength=rows * TERMS).reshape(rows, TERMS)
    damped = np.sqrt(counts, dtype=np.float32)
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-9)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _groups(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, column, 2 << 20):
        for at in range(0, batch.num_rows, GROUP):
            yield batch.slice(at, GROUP)


def _fit(size: int):
    def fit(sample: pa.Table) -> bytes:
        counts = np.concatenate([term_counts(b.column("text")) for b in _groups(sample.to_batches())])
        weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = counts * weight
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        turn = (weight[:, None] * axes[:, -size:]).astype(np.float32)
        out = io.BytesIO()
        np.savez(out, turn=turn, known=_unit(counts @ turn), labels=np.array(sample.column("label").to_pylist(), np.float32))
        return out.getvalue()
    return fit


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, size: int = 32) -> bytes:
    """Vectors of ``size`` places for at most ``per_class`` labelled documents of each label (id, label)."""
    return fit_in_task(labelled_sample(docs, labels, per_class), _fit(size))


def _score(model: bytes, neighbours: int, column: str, name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = np.load(io.BytesIO(model)) if model else None
        if saved is not None:
            turn, known, labels = saved["turn"], saved["known"], saved["labels"]
            k = min(neighbours, len(labels))
        for batch in _groups(batches, column):
            scores = np.full(batch.num_rows, 0.5)
            if saved is not None:
                own = _unit(term_counts(batch.column(column)) @ turn)
                near = own @ known.T
                at = np.argpartition(-near, k - 1, axis=1)[:, :k]
                alike = np.maximum(np.take_along_axis(near, at, axis=1), 0).astype(np.float64)
                total = alike.sum(axis=1)
                found = total > 0
                scores[:] = labels.mean()
                scores[found] = np.clip((alike * labels[at]).sum(axis=1)[found] / total[found], 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])
    return score


def with_quality(docs: DataFrame, model: bytes, neighbours: int = 15, text_column: str = "text", score_column: str = "quality") -> DataFrame:
    """All rows and columns, with the share of good texts among the nearest labelled ones in ``score_column``, which replaces one of that name.

    Neighbours count by their similarity. A null or empty text is near nothing and gets the
    mean label of the sample; an empty model gives 0.5.
    """
    docs = docs.drop(score_column)
    schema = StructType([*docs.schema.fields, StructField(score_column, DoubleType())])
    return docs.mapInArrow(_score(model, neighbours, text_column, score_column), schema)
