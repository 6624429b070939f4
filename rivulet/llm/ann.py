"""Approximate nearest neighbours over learned partitions.

A bounded sample is joined into a neighbour graph, and the graph is halved again
and again into balanced parts that cut few of its edges. A small softmax classifier
learns which part a vector's neighbours lie in. It files every row of the table, and
routes a query to its most probable parts, whose rows are all compared exactly. How
many parts a query visits is measured on the sample: as many as it takes to find the
wanted share of true neighbours. Vectors with clear groups need few, vectors without
any need most.

Parts above a bound are cut into blocks, candidates and queries alike, so that no
task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import cut, smallest_hashes, table

SAMPLE_ROWS, MOST_PARTS, LEAST_PART = 8192, 32, 128
GRAPH_DEGREE = 10
RECALL = 0.95
BLOCK_ROWS = 8192


@dataclass(frozen=True)
class Router:
    weights: np.ndarray
    parts: int
    visits: int

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """Parts of each row, most probable first."""
        return np.argsort(-(rows @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def neighbours(rows: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` nearest of ``among`` for its first ``len(rows)`` members, themselves left out."""
    out, squares = np.empty((len(rows), k), np.int64), (among ** 2).sum(1)
    for at in range(0, len(rows), 1024):
        away = squares - 2 * rows[at:at + 1024] @ among.T
        away[np.arange(len(away)), np.arange(at, at + len(away))] = np.inf
        out[at:at + 1024] = np.argsort(away, axis=1)[:, :k] if k >= len(among) - 1 else np.argpartition(away, k, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph until there are ``parts``: smooth random values over the edges left, and split at the median."""
    size = len(graph)
    part = np.zeros(size, np.int64)
    made = 1
    while made < parts:
        a, b = np.repeat(np.arange(size), graph.shape[1]), graph.ravel()
        inside = part[a] == part[b]
        a, b = a[inside], b[inside]
        degree = np.bincount(a, minlength=size) + np.bincount(b, minlength=size) + 1.0
        value = rng.normal(size=size)
        for _ in range(60):
            value = (value + np.bincount(a, value[b], size) + np.bincount(b, value[a], size)) / degree
            value -= (np.bincount(part, value * degree, made) / np.bincount(part, degree, made))[part]
            value /= np.sqrt(np.bincount(part, value ** 2, made) / np.bincount(part, minlength=made))[part] + 1e-12
        order, count = np.lexsort((value, part)), np.bincount(part, minlength=made)
        place = np.empty(size, np.int64)
        place[order] = np.arange(size) - np.repeat(np.cumsum(count) - count, count)
        part, made = part * 2 + (place >= count[part] // 2), made * 2
    return part


def learn(sample: np.ndarray, k: int, recall: float = RECALL, most_parts: int = MOST_PARTS) -> Router:
    parts = 1
    while parts * 2 <= most_parts and len(sample) // (parts * 2) >= LEAST_PART:
        parts *= 2
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1, 1)
    rng = np.random.default_rng(0)
    graph = neighbours(sample, sample, GRAPH_DEGREE)
    part = balanced_parts(graph, parts, rng)
    # What the classifier learns: the shares of a vector's neighbours in each part, its own included.
    share = np.zeros((len(sample), parts))
    np.add.at(share, (np.repeat(np.arange(len(sample)), GRAPH_DEGREE), part[graph].ravel()), 1.0)
    share[np.arange(len(sample)), part] += 2
    share /= share.sum(1, keepdims=True)
    scale = np.sqrt((sample ** 2).mean()) * np.sqrt(sample.shape[1]) + 1e-12
    rows = np.c_[sample / scale, np.ones(len(sample))]
    weights = np.zeros((rows.shape[1], parts))
    mean, spread, steps = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(30):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 512)):
            guess = rows[batch] @ weights
            guess = np.exp(guess - guess.max(1, keepdims=True))
            slope = rows[batch].T @ (guess / guess.sum(1, keepdims=True) - share[batch]) / len(batch)
            steps += 1
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            weights -= 0.1 * (mean / (1 - 0.9 ** steps)) / (np.sqrt(spread / (1 - 0.99 ** steps)) + 1e-6)
    weights[:-1] /= scale
    router = Router(weights, parts, parts)
    ranked = router.ranked(sample)
    tried = min(1024, len(sample))
    near = ranked[:, 0][neighbours(sample[:tried], sample, min(k, len(sample) - 1))]
    place = np.argsort(ranked[:tried], axis=1)  # of each part in the query's order
    found = np.take_along_axis(place, near, 1)
    visits = next(m for m in range(1, parts + 1) if (found < m).mean() >= recall)
    return Router(weights, parts, visits)


def usable(vector: Column) -> Column:
    """Not null, not zero, every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each query, ties to the smaller id, by exact distances."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id", kind="stable")
        among, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy()
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        squares = (among ** 2).sum(1)
        for at, (own, own_id, times) in enumerate(zip(queries["key"], queries["vec_id"], queries["copies"], strict=True)):
            left = copies - ((keys == own) & (ids == own_id))
            # The quick form rounds; all that may be among the nearest are measured again.
            away = np.where(left > 0, squares - 2 * among @ asked[at] + squares.max() * 1e-12, np.inf)
            bound = np.partition(away, min(k, len(away)) - 1)[min(k, len(away)) - 1]
            near = np.flatnonzero((away <= bound + 1e-9 * max(1.0, squares.max())) & (left > 0))
            exact = np.sqrt(((among[near] - asked[at]) ** 2).sum(1))
            best = np.argsort(exact, kind="stable")[:k]
            out.append(pd.DataFrame({"key": own, "query_id": own_id, "times": times, "vec_id": ids[near[best]],
                                     "copies": left[near[best]], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("key", "query_id", "times", "vec_id", "copies", "score")})


def search(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows found for each row that ``is_query`` marks.

    Rows whose vector is null, zero, not finite throughout or of another length than most take no part. Repeated
    rows each count, as candidates and as queries. A null id orders first. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    good = (vectors.where(usable(F.col(vector_col)))
            .select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    good = cut(good.groupBy("vec_id", "vector", "asks").agg(F.count("*").alias("copies"))
               .withColumn("key", F.xxhash64("vec_id", "vector")).withColumn("vec_id", F.coalesce("vec_id", F.lit(-2 ** 63))))
    width = good.groupBy(F.size("vector").alias("width")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    good = good.where(F.size("vector") == width["width"])
    sample = np.array([r["vector"] for r in smallest_hashes(good, "key", SAMPLE_ROWS).select("vector").collect()])
    router = spark.sparkContext.broadcast(learn(sample, k, recall))

    @F.pandas_udf("array<int>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(router.value.ranked(np.stack(batch.to_numpy())).astype(np.int32)) if len(batch) else [])

    filed = cut(good.withColumn("parts", parts("vector")).withColumn("part", F.col("parts")[0]))
    # One row for each of at most ``MOST_PARTS`` parts.
    sizes = {r["part"]: r for r in filed.groupBy("part").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies")).collect()}
    visits, held = router.value.visits, sorted(r["copies"] for r in sizes.values())
    empty = router.value.parts - len(sizes)
    while visits < router.value.parts and sum(held[:max(0, visits - empty)]) <= k:
        visits += 1
    asked = filed.where("asks").select("*", F.explode(F.slice("parts", 1, visits)).alias("visit"))
    queries = {r["visit"]: r["n"] for r in asked.groupBy("visit").agg(F.count("*").alias("n")).collect()}

    def blocks(counts: dict[int, int], part: str) -> Column:
        many = F.array(*[F.lit(-(-counts.get(p, 1) // BLOCK_ROWS)) for p in range(router.value.parts)])
        return F.get(many, F.col(part)).cast("bigint")

    row_blocks, query_blocks = {p: r["rows"] for p, r in sizes.items()}, queries
    first = F.lit(0).cast("bigint")
    spread = F.pmod(F.xxhash64("key"), F.lit(2 ** 31))
    rows = filed.select("key", "vec_id", "vector", "copies", "part", F.pmod(spread, blocks(row_blocks, "part")).alias("a"),
                        F.explode(F.sequence(first, blocks(query_blocks, "part") - 1)).alias("b"))
    asked = asked.select("key", "vec_id", "vector", "copies", F.col("visit").alias("part"),
                         F.explode(F.sequence(first, blocks(row_blocks, "visit") - 1)).alias("a"),
                         F.pmod(spread, blocks(query_blocks, "visit")).alias("b"))
    cell = ("part", "a", "b")
    found = asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(
        lambda q, r: _nearest(q, r, k), "key bigint, query_id bigint, times bigint, vec_id bigint, copies bigint, score double")
    order = Window.partitionBy("query_id", "key").orderBy("score", "vec_id", "copy")
    ranked = (found.select("*", F.explode(F.sequence(F.lit(1), F.least(F.col("copies"), F.lit(k)))).alias("copy"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    known = [F.nullif(F.col(c), F.lit(-2 ** 63)).alias(c) for c in ("query_id", "vec_id")]
    return (ranked.select(known[0], "rank", known[1], "score", F.explode(F.sequence(F.lit(1), "times")).alias("_time")).drop("_time"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
