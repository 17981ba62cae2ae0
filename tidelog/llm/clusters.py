"""Clusters of vectors around moving centroids, with the threshold algorithm as nearest-centroid search.

Every component's centroid values stand in a sorted list. From a vector's own value the list
is walked outward in both directions, one step in all components at a time, and each centroid
met is compared exactly. A centroid not met yet is at least as far away in every component as
the walk has come, so the search ends once the squares of these distances add up to more than
the best exact distance. All numbers are whole, so results are exact and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import written

# Numbers that one step of the search may hold.
WORKING = 1 << 22
FAR = np.iinfo(np.int64).max


class CentroidLists:
    """Centroids with each component's values in ascending order."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid (the smallest of equally near ones) and the squared distance."""
        rows = max(1, WORKING // max(self.centroids.size, 1))
        parts = [self._search(points[at:at + rows]) for at in range(0, len(points), rows)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, size = self.centroids.shape
        component = np.arange(size)
        own, best = np.zeros(len(points), np.int64), np.full(len(points), FAR)
        right = np.stack([np.searchsorted(self.values[:, d], points[:, d]) for d in component], axis=1)
        left, met = right - 1, np.zeros((len(points), count), bool)
        open_rows = np.arange(len(points))
        for _ in range(count):
            x = points[open_rows]
            below = np.where(left >= 0, x - self.values[np.maximum(left, 0), component], FAR)
            above = np.where(right < count, self.values[np.minimum(right, count - 1), component] - x, FAR)
            down = below <= above
            picked = self.order[np.where(down, left, right), component]
            left, right = left - down, right + ~down
            new = np.zeros_like(met)
            new[np.arange(len(x))[:, None], picked] = True
            new &= ~met
            met |= new
            i, j = np.nonzero(new)
            exact = np.full(new.shape, FAR)
            exact[i, j] = ((x[i] - self.centroids[j]) ** 2).sum(axis=1)
            near = exact.argmin(axis=1)
            distance = exact[np.arange(len(x)), near]
            better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (near < own[open_rows]))
            own[open_rows[better]], best[open_rows[better]] = near[better], distance[better]
            frontier = (np.minimum(below, above) ** 2).sum(axis=1)
            more = (frontier <= best[open_rows]) & ~met.all(axis=1)
            open_rows, left, right, met = open_rows[more], left[more], right[more], met[more]
            if not len(open_rows):
                break
        return own, best


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.asarray(batch.column("vector").flatten(), np.int64).reshape(-1, size)


def _sums(lists: CentroidLists):
    """For each cluster of this task, how many vectors it has and their sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = lists.centroids.shape
        total, rows = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = _points(batch, size)
            own, _ = lists.nearest(points)
            order = np.argsort(own, kind="stable")
            clusters, first = np.unique(own[order], return_index=True)
            if len(clusters):
                total[clusters] += np.add.reduceat(points[order], first, axis=0)
            rows += np.bincount(own, minlength=count)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(rows[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "total"])
    return add


def _assign(lists: CentroidLists):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = lists.nearest(_points(batch, lists.centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    return run


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at its vectors' mean, rounded down; one without vectors stays."""
    sums = kept.mapInArrow(_sums(CentroidLists(centroids)), "cluster int, n long, total array<long>")
    each = sums.select("cluster", "n", F.posexplode("total").alias("component", "total"))
    means = each.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = centroids.copy()
    for r in means.collect():  # one row for each centroid's component
        out[r.cluster, r.component] = int(r.total) // r.n
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Deals vectors to the nearest of ``clusters`` centroids, which move ``rounds`` times.

    Components are multiplied by ``scale`` and rounded down first. The centroids start as the
    vectors with the smallest SHA-256 of ``seed:id``. Returns the vectors (id, cluster,
    distance, squared) and the clusters (cluster, n, inertia, centroid).

    Vectors that are null, of another length than ``size``, or that hold a null or non-finite
    component are left out, and so are those with a component too large for a squared distance
    to fit 64 bits. Repeated rows count each time. With fewer vectors than ``clusters`` there are
    as many centroids as vectors; an empty table gives two empty ones. Only centroids, whose
    number is a parameter, pass through the driver.
    """
    limit = isqrt((2 ** 63 - 1) // size) // 2
    raw = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<double>").alias("raw")).where(F.size("raw") == size)
    usable = ~F.exists("raw", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= limit / scale))
    kept = written(raw.where(usable).select("id", F.transform("raw", lambda x: F.floor(x * scale).cast("int")).alias("vector")), "scaled")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(start, "id", "vector").limit(clusters).collect()
    spark = vectors.sparkSession
    found = "cluster int, n long, inertia long, centroid array<long>"
    if not first:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), spark.createDataFrame([], found)
    centroids = np.array([r.vector for r in first], np.int64)
    for _ in range(rounds):
        before, centroids = centroids, _moved(kept, centroids)
        if np.array_equal(before, centroids):  # further rounds would change nothing
            break
    dealt = written(kept.mapInArrow(_assign(CentroidLists(centroids)), "id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: r for r in dealt.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums[i].n if i in sums else 0, sums[i].inertia if i in sums else 0, c) for i, c in enumerate(centroids.tolist())]
    return dealt, spark.createDataFrame(rows, found)
