"""Clusters around centroids, with exact integer arithmetic.

The nearest of k centroids is found as in a tournament. For two centroids a and
b (a before b) the points as near to one as to the other form a plane; its
normal 2(b - a) and threshold |b|^2 - |a|^2 are integers and known before a
round starts. The sign of one linear form tells which centroid is nearer; zero
favours the smaller number. So k - 1 tests leave one centroid, and only its
distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.llm.vectors import columns_of

ROWS_AT_ONCE = 1024


@dataclass(frozen=True)
class Tournament:
    """Centroids with the plane between every two of them."""
    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Tournament:
        squares = (centroids ** 2).sum(1)
        return cls(centroids, 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the centroid nearest to each row."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        return winner

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a column, and the nearest centroid of each."""
        rows = np.ascontiguousarray(columns_of(vectors, self.centroids.shape[1]).T)
        parts = [self.nearest(rows[first:first + ROWS_AT_ONCE]) for first in range(0, len(rows), ROWS_AT_ONCE)]
        return rows, np.concatenate([np.zeros(0, np.int64), *parts])


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays.

    Each batch is summed where it lies, so that at most k rows of sums a batch
    are shuffled and k rows reach the driver.
    """
    game = Tournament.between(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cluster = game.assign(batch["vector"])
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            if len(found):
                sums = np.add.reduceat(rows[order], first, axis=0)
                counts = np.diff(np.r_[first, len(rows)])
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts), pa.array(list(sums.astype(np.int64)))],
                                                 ["cluster", "n", "sums"])

    partial = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(centroids.shape[1]))).alias("sums"))
    moved = centroids.copy()
    for cluster, n, sums in totals.collect():
        moved[cluster] = [total // n for total in sums]
    return moved


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``vectors`` has integer vectors (``vec_id, vector``); those with another
    number of components are left out. The first centroids are the ``k`` vectors
    whose ids have the smallest SHA-256 hashes with ``seed`` (all, if fewer).
    After ``rounds`` rounds of assigning and moving, vectors are assigned once
    more; ``distance`` is the squared distance and the inertias are its sums
    over the cluster and over all. Repeated rows each count; rows without an id
    come last when the first centroids are chosen.
    """
    kept = write_once(vectors.where(F.size("vector") == dimensions).select("vec_id", "vector"), "clustered-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in start], float).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(kept, centroids)
    game = Tournament.between(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(game.centroids):
                rows, cluster = game.assign(batch["vector"])
                distance = ((rows - game.centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))], ["vec_id", "cluster", "distance"])

    placed = write_once(kept.mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    clusters = placed.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digest(centroids[c].astype(int).tolist())) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(clusters, "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
