"""Exact search for the highest inner products, with cover trees over queries and data.

Vectors are dealt into cells around a few centres and, within a cell, into blocks of
bounded size. Each block is a small cover tree: a node has a centre and the radius that
covers its vectors. Two nodes whose centres and radii cannot reach the worst k-th score of
the node's queries are skipped together. Queries first meet the blocks of their own cell,
which gives good k-th scores to prune the other blocks with.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import written

BLOCK, LEAF, CELLS, SAMPLE = 4096, 256, 16, 2000
NONE = np.iinfo(np.int64).min


class CoverTree:
    """Vectors in an order in which every node is a range: [first, last, centre's place, radius, children...]."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.order = order
        self.points = vectors[order].astype(np.float64)
        self.nodes: list[tuple[int, int, np.ndarray, float, list[int]]] = []
        arranged = self._build(np.arange(len(ids)), 0)
        self.order = order[arranged]
        self.ids, self.vectors, self.points = ids[self.order], vectors[self.order], self.points[arranged]

    def _build(self, places: np.ndarray, first: int) -> np.ndarray:
        """Adds the node of these places and those below it; returns the places in tree order."""
        centre = self.points[places[0]]
        away = np.linalg.norm(self.points[places] - centre, axis=1)
        me, radius = len(self.nodes), float(away.max())
        self.nodes.append((first, first + len(places), centre, radius, []))
        if len(places) <= LEAF or radius == 0:
            return places
        groups, rest = [], places
        while len(rest):
            near = np.linalg.norm(self.points[rest] - self.points[rest[0]], axis=1) <= radius / 2
            groups.append(rest[near])
            rest = rest[~near]
            if len(groups) > 2 * len(places) // LEAF:  # too spread out for covering balls to part it
                return places
        if len(groups) == 1:
            return places
        out, at = [], first
        for group in groups:
            self.nodes[me][4].append(len(self.nodes))
            out.append(self._build(group, at))
            at += len(group)
        return np.concatenate(out)


def _reach(q: tuple, r: tuple) -> float:
    """The greatest inner product that vectors of two nodes can have."""
    size = np.linalg.norm(q[2]) * r[3] + np.linalg.norm(r[2]) * q[3] + q[3] * r[3]
    return float(q[2] @ r[2] + size) * (1 + 1e-9) + 1e-6


def search(queries: CoverTree, data: CoverTree, k: int, worst: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query places, data places, scores) that hold each query's k best of these data at or over its ``worst`` score."""
    exact = np.abs(queries.vectors).max(initial=0).astype(float) * np.abs(data.vectors).max(initial=0) \
        * max(queries.vectors.shape[1], 1) * 2 * (len(data.ids) + 1) < 2 ** 53
    kind = np.float64 if exact else np.int64
    rank = np.empty(len(data.ids), np.int64)
    rank[np.argsort(data.ids, kind="stable")] = np.arange(len(data.ids))
    waiting = [(0, [0])]
    while waiting:
        q, against = waiting.pop()
        group = queries.nodes[q]
        own = slice(group[0], group[1])
        least, kept, open_nodes = worst[own].min(), [], list(against)
        while open_nodes:
            r = data.nodes[n := open_nodes.pop()]
            if least != NONE and _reach(group, r) < least:
                continue
            if r[4] and not group[4]:
                open_nodes.extend(r[4])
            else:
                kept.append(n)
        if group[4]:
            waiting.extend((child, kept) for child in group[4])
            continue
        if not kept:
            continue
        places = np.concatenate([np.arange(*data.nodes[n][:2]) for n in kept])
        scores = (queries.vectors[own].astype(kind) @ data.vectors[places].astype(kind).T).astype(np.int64)
        same = queries.ids[own][:, None] == data.ids[places][None, :]
        scores[same] = NONE
        if exact:  # one number orders by score, then by smaller id
            keys = scores * len(rank) + (len(rank) - 1 - rank[places])
            keys[same] = NONE
            top = np.argpartition(-keys.astype(np.float64), min(k, len(places)) - 1, axis=1)[:, :k]
        else:
            top = np.stack([np.lexsort((rank[places], -row.astype(object)))[:k] for row in scores])
        best = np.take_along_axis(scores, top, axis=1)
        good = (best != NONE) & (best >= worst[own][:, None])
        at, column = np.nonzero(good)
        yield at + group[0], places[top[at, column]], best[at, column]


def _whole(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return embedding.isNotNull() & ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _spread(sample: np.ndarray, n: int) -> np.ndarray:
    """Centres far from each other: the first vector, then always the one farthest from all chosen."""
    chosen, away = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _cells(centres: dict[int, np.ndarray], scale: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.array(column.value_lengths().to_pylist(), np.int64)
            flat, begins = np.asarray(column.flatten(), np.float64), np.concatenate([[0], np.cumsum(sizes)])
            scaled = np.floor(flat * scale).astype(np.int64)
            cell = np.zeros(batch.num_rows, np.int32)
            for size in np.unique(sizes):
                rows, near = np.flatnonzero(sizes == size), centres.get(int(size))
                if size and near is not None:
                    x = flat[begins[rows][:, None] + np.arange(size)]
                    cell[rows] = np.argmin((near ** 2).sum(axis=1) - 2 * x @ near.T, axis=1)
            vectors = [scaled[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int32()), pa.array(cell), pa.array(vectors, pa.binary())],
                                             ["id", "size", "cell", "vector"])
    return deal


def _tree(table: pa.Table) -> pa.Table:
    """One row for a block: its tree, with the number of its cell."""
    ids = table.column("id").to_numpy()
    vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.int64).reshape(len(ids), -1)
    out = io.BytesIO()
    np.savez(out, ids=ids, vectors=vectors.astype(np.int16) if np.abs(vectors).max(initial=0) < 32768 else vectors)
    first = table.slice(0, 1)
    return pa.table({"size": first["size"], "cell": first["cell"], "block": first["block"], "tree": pa.array([out.getvalue()], pa.binary())})


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """The rows as trees of about BLOCK vectors; a cell with more rows has more blocks."""
    counts = rows.groupBy("size", "cell").count().withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    dealt = rows.join(F.broadcast(counts), ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    trees = dealt.select("id", "size", "cell", "block", "vector").groupBy("size", "cell", "block").applyInArrow(
        _tree, "size int, cell int, block int, tree binary")
    return written(trees, name)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[bytes, CoverTree] = {}

        def tree(data: bytes) -> CoverTree:
            if data not in trees:
                if len(trees) > 8:
                    trees.clear()
                saved = np.load(io.BytesIO(data))
                trees[data] = CoverTree(saved["ids"], saved["vectors"].astype(np.int64))
            return trees[data]

        for batch in batches:
            for asked, known, limits in zip(*(batch.column(c).to_pylist() for c in ("asked", "tree", "limits"))):
                queries, data = tree(asked), tree(known)
                limit = {x["id"]: x["score"] for x in limits or ()}
                worst = np.array([limit.get(i, NONE) for i in queries.ids.tolist()], np.int64)
                for q, d, score in search(queries, data, k, worst):
                    yield pa.RecordBatch.from_arrays([pa.array(queries.ids[q]), pa.array(data.ids[d]), pa.array(score)], ["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    Components are multiplied by ``scale`` and rounded down first, so scores are exact
    whole numbers; equal scores go to the smaller id. ``queries`` is a condition on the
    column ``id``. Returns query_id, rank from 1, vec_id and score. Rows without an id,
    null vectors and those with null or non-finite components take no part; vectors of
    different lengths never meet. The cells' centres are chosen from at most SAMPLE rows;
    the choice affects speed only.
    """
    own = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<double>").alias("embedding"))
    own = own.where(F.col("id").isNotNull() & _whole(F.col("embedding")))
    sample = own.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    centres = {n: _spread(np.array([r.embedding for r in sample if len(r.embedding) == n]), CELLS)
               for n in {len(r.embedding) for r in sample}}
    rows = written(own.mapInArrow(_cells(centres, scale), "id long, size int, cell int, vector binary"), "vectors")
    data, asked = _blocks(rows, "data-trees"), _blocks(rows.where(queries), "query-trees")
    asked = asked.withColumnRenamed("tree", "asked").withColumnRenamed("block", "group").withColumnRenamed("cell", "own")
    found = "query_id long, vec_id long, score long"
    near = asked.withColumn("limits", F.lit(None).cast("array<struct<id:long,score:long>>")).join(
        data, (F.col("own") == data["cell"]) & (asked["size"] == data["size"])).select("asked", "tree", "limits")
    first = written(near.mapInArrow(_search(k), found), "near")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    worst = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    places = rows.where(queries).groupBy("id").agg(F.first("size").alias("size"), F.first("cell").alias("own"))
    limits = (worst.join(places, F.col("query_id") == F.col("id")).groupBy("size", "own")
              .agg(F.collect_list(F.struct("id", "score")).alias("limits")))
    cells = data.groupBy("size").agg(F.collect_set("cell").alias("cells"))
    others = (asked.join(limits, ["size", "own"], "left").join(cells, "size")
              .withColumn("cell", F.explode("cells")).where("cell != own").join(data, ["size", "cell"]).select("asked", "tree", "limits"))
    both = first.union(others.mapInArrow(_search(k), found))
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
