"""Clustering around centroids, with distances bounded by Ptolemy's inequality.

For any four points, the products of opposite sides and diagonals satisfy Ptolemy's inequality. So with two fixed pivots
p and q, the distance of a vector v from a centroid c is at least |d(v,p) d(c,q) - d(v,q) d(c,p)| / d(p,q). The vectors'
distances from the pivots are measured once and kept beside them. In every round a vector is measured exactly only
against centroids whose bound does not exceed the best distance found so far.

Components are integers, so distances and means are exact and do not depend on how rows are dealt to tasks. Each task
sends one row of sums for each centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import cut, table

PIVOTS, PAIRS = 8, 12
# Components up to this size keep squared distances of 1,024 dimensions within 64 bits.
LARGEST = 1 << 25
# Relative error that the bounds allow for; rounding stays far below it.
SLACK = 1e-9


def whole(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def pivots_of(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Up to ``PIVOTS`` distinct points far from each other, and the pairs of them that are farthest apart."""
    chosen = [0]
    away = squares(points, points[0])
    while len(chosen) < PIVOTS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squares(points, points[chosen[-1]]))
    pivots = points[chosen]
    pairs = sorted(combinations(range(len(pivots)), 2), key=lambda ab: -squares(pivots[ab[0]], pivots[ab[1]]))
    return pivots, pairs[:PAIRS]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors."""
    return ((a - b) ** 2).sum(-1)


def least_distances(own: np.ndarray, theirs: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """A lower bound on the distance of each vector from each centroid, from both sides' distances from the pivots."""
    bound = np.abs(own[:, :1] - theirs[:, 0])  # with a single pivot, the triangle's bound
    for a, b in pairs:
        apart = np.sqrt(squares(pivots[a], pivots[b]))
        x, y = np.outer(own[:, a], theirs[:, b]), np.outer(own[:, b], theirs[:, a])
        np.maximum(bound, (np.abs(x - y) - SLACK * (x + y)) / apart, out=bound)
    return bound * (1 - SLACK) - SLACK * own[:, :1]


def nearest(vectors: np.ndarray, own: np.ndarray, centroids: np.ndarray, pivots: np.ndarray,
            pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), its squared distance, and how many were measured."""
    theirs = np.sqrt(squares(centroids[:, None], pivots))
    bound = least_distances(own, theirs, pivots, pairs)
    likely = bound.argmin(1)
    best, cluster, measured = squares(vectors, centroids[likely]), likely.copy(), len(vectors)
    for c in range(len(centroids)):
        open_rows = np.flatnonzero((np.maximum(bound[:, c], 0) ** 2 <= best) & (likely != c))
        away = squares(vectors[open_rows], centroids[c])
        closer = (away < best[open_rows]) | (away == best[open_rows]) & (c < cluster[open_rows])
        best[open_rows[closer]], cluster[open_rows[closer]] = away[closer], c
        measured += len(open_rows)
    return cluster, best, measured


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: int = 256,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector that takes part.

    Vectors take part if they have ``width`` components, none null or not finite. The first centroids are the ``k``
    vectors (all, if fewer) with the smallest SHA-256 of ``seed:id``; null ids come last, equal ids by their vectors. Each
    round moves the centroids that have vectors to their mean, rounded down. Repeated rows each count. Components too
    large for exact 64-bit distances raise an error. Without vectors that take part there are no rows.
    """
    spark = vectors.sparkSession
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where((F.size(vector_col) == width) & ~bad).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.when(F.exists(vector_col, lambda x: F.abs(x.cast("double")) * scale > LARGEST),
               F.raise_error(F.lit("components are too large for exact distances"))).otherwise(whole(F.col(vector_col), scale)).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    # Cut before they are collected: tasks then send their first rows to one task, not to Spark's driver.
    first = cut(kept.orderBy(order.asc_nulls_last(), "v").limit(k).select(order.alias("place"), "v"))
    centroids = np.array([r["v"] for r in sorted(first.collect(), key=lambda r: (r["place"] is None, r["place"], r["v"]))], np.int64)
    names = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        return spark.createDataFrame([], f"{names}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    pivots, pairs = pivots_of(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v"), width)
            away = np.stack([np.sqrt(squares(rows, p)) for p in pivots], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots)), pa.array(away.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "away"])

    cached = cut(kept.mapInArrow(measured, "vec_id bigint, v array<bigint>, away array<double>"))

    def assigned(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch.column("v"), width)
        return rows, *nearest(rows, matrix(batch.column("away"), len(pivots)), now, pivots, pairs)[:2]

    def moved(now: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(now), width + 1), np.int64)
            for batch in batches:
                rows, own, _ = assigned(batch, now)
                np.add.at(total, own, np.c_[rows, np.ones(len(rows), np.int64)])
            seen = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], ["cluster", *parts])

        parts = [f"s{i}" for i in range(width)] + ["n"]
        rows = (cached.select("v", "away").mapInArrow(sums, ", ".join(f"{c} bigint" for c in ("cluster", *parts)))
                .groupBy("cluster").agg(*[F.sum(c).alias(c) for c in parts]).collect())  # a row for each centroid at most
        new = now.copy()
        for cluster_no, *total, n in rows:
            new[cluster_no] = [t // n for t in total]
        return new

    for _ in range(rounds):
        centroids = moved(centroids)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    final = cut(cached.mapInArrow(filed, names))
    inertia = {r["cluster"]: r["d"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    marks = [(c, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, d in inertia.items()]
    about = spark.createDataFrame(marks, "of int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return final.join(F.broadcast(about), F.col("cluster") == F.col("of")).drop("of")  # at most ``k`` rows


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster(table(spark, folder, "embeddings"))
