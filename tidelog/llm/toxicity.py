"""Toxicity of whole texts by a sparse logistic regression.

The features of a text are the hashed words, word pairs and pairs with one word between
them that it contains, and its five-byte pieces, through which inflected and compound
forms share what is learnt of a stem. FTRL-proximal training gives every feature its own
learning rate and sets those without steady evidence to zero, so the weights are a short
list that travels to every task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidelog.llm.labelled import fit_in_task, labelled_sample
from tidelog.llm.words import LOWER, hash_spans, pair, small_batches, spans, text_bytes

BITS = 20
PIECE = 5
_U = np.uint64


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every feature's place (repeats included) and the row that it is in."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    first, last = spans(data, bounds)
    words = hash_spans(data, first, last)
    row = (np.searchsorted(bounds, first, "right") - 1).astype(np.int32)
    shift = _U(64 - BITS)
    places, rows = [words >> shift], [row]
    for gap, salt in ((1, _U(1)), (2, _U(2))):
        if len(words) > gap:
            same = row[gap:] == row[:-gap]
            places.append((pair(words[:-gap], words[gap:] + salt) >> shift)[same])
            rows.append(row[gap:][same])
    if len(data) >= PIECE:
        n = len(data) - PIECE + 1
        piece = np.zeros(n, _U)
        for k in range(PIECE):
            piece |= data[k:k + n].astype(_U) << _U(8 * k)
        of = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(bounds))
        whole = of[:n] == of[PIECE - 1:]
        places.append((piece * _U(0x9E3779B97F4A7C15) >> shift)[whole])
        rows.append(of[:n][whole])
    return np.concatenate(places).astype(np.int32), np.concatenate(rows)


class Ftrl:
    """FTRL-proximal logistic regression over sets of feature places."""

    def __init__(self, size: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias_z = self.bias_n = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def bias(self) -> float:
        return -self.bias_z / ((self.beta + self.bias_n ** 0.5) / self.alpha)

    def learn(self, at: np.ndarray, label: int) -> None:
        w, b = self.weights(at), self.bias()
        g = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
        root = np.sqrt(self.n[at])
        self.n[at] += g * g
        self.z[at] += g - (np.sqrt(self.n[at]) - root) / self.alpha * w
        root = self.bias_n ** 0.5
        self.bias_n += g * g
        self.bias_z += g - (self.bias_n ** 0.5 - root) / self.alpha * b


def _fit(passes: int):
    def fit(sample: pa.Table) -> bytes:
        model, texts = Ftrl(1 << BITS), []
        for batch in small_batches(sample.to_batches(), "text", 1 << 20):
            places, rows = text_features(batch.column("text"))
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
            for i, label in enumerate(batch.column("label").to_pylist()):
                texts.append((np.unique(places[order[cuts[i]:cuts[i + 1]]]), label))
        for _ in range(passes):
            for places, label in texts:
                model.learn(places, label)
        w = model.weights(slice(None)).astype(np.float32)
        out = io.BytesIO()
        at = np.flatnonzero(w)
        np.savez(out, at=at.astype(np.int32), w=w[at], bias=model.bias())
        return out.getvalue()
    return fit


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, passes: int = 4) -> bytes:
    """Learns from ``labels`` (id, label) of ``docs`` (id, text), on at most ``per_class`` documents of each label."""
    return fit_in_task(labelled_sample(docs, labels, per_class), _fit(passes))


def _score(model: bytes, column: str, name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, bias = np.zeros(1 << BITS, np.float32), 0.0
        if model:
            saved = np.load(io.BytesIO(model))
            w[saved["at"]], bias = saved["w"], float(saved["bias"])
        for batch in small_batches(batches, column, 1 << 20):
            places, rows = text_features(batch.column(column))
            hit = w[places] != 0
            seen = np.unique(rows[hit].astype(np.int64) << BITS | places[hit])
            total = np.bincount(seen >> BITS, w[seen & ((1 << BITS) - 1)], batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])
    return score


def with_toxicity(docs: DataFrame, model: bytes, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """All rows and columns, with the probability that the text is toxic in ``score_column``, which replaces one of that name.

    A null or empty text has no features and gets the model's bias alone; an empty model
    gives 0.5.
    """
    docs = docs.drop(score_column)
    schema = StructType([*docs.schema.fields, StructField(score_column, DoubleType())])
    return docs.mapInArrow(_score(model, text_column, score_column), schema)
