"""Near-duplicate documents by 64-bit SimHash, searched through vantage-point trees.

A fingerprint holds the majority bits of the XXH64 hashes of a document's word
shingles. Fingerprints that differ in at most ``max_distance`` bits are linked,
and a document's group is everything reachable over links.

Search: if two fingerprints differ in at most ``d`` bits, one of their 32-bit
halves differs in at most ``d // 2``. Each half has a vantage-point tree, built
from a bounded sample: an inner node holds a vantage half and a radius, and
sends halves within the radius left and the others right. A half that lies so
near the radius that a partner may be on the other side, by the triangle bound,
goes both ways; all other branches are pruned. The leaves are the shards, and
each shard compares its fingerprints exactly. Fingerprints on one side only
meet in at least one shard, so no link is lost.

Equal fingerprints are one node, so exact copies cost nothing. A shard passes on
a spanning forest of its links, never all pairs, and shards above ``shard_rows``
are cut into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import cut, smallest_hashes, table
from rivulet.llm.components import components

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
CHUNK = 1 << 15


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    ends = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, CHUNK):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK], strict=False)]
        octets = np.array(part, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id_col, fp) for every row of ``docs``."""
    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return docs.select(F.col(id_col), of(F.col(text_col)).alias("fp"))


def grow_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A complete vantage-point tree as arrays in heap order: vantage halves and radii."""
    vantage, radius = np.zeros(2 ** depth, np.uint32), np.full(2 ** depth, 16, np.int64)
    inside = {1: sample}
    for node in range(1, 2 ** depth):
        own = inside.pop(node)
        if own.size:
            # The candidate whose distances spread most prunes best.
            picks = own[:: max(1, own.size // 8)][:8]
            away = np.bitwise_count(own[None, :] ^ picks[:, None]).astype(np.int64)
            best = int(away.std(axis=1).argmax())
            middle = np.sort(away[best])[(own.size - 1) // 2]
            vantage[node], radius[node] = picks[best], middle
            left = away[best] <= middle
            inside[2 * node], inside[2 * node + 1] = own[left], own[~left]
        else:
            inside[2 * node] = inside[2 * node + 1] = own
    return vantage, radius


def shards_of(halves: np.ndarray, tree: tuple[np.ndarray, np.ndarray], depth: int,
              reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that may hold a partner within ``reach``, the own leaf and those right of it."""
    vantage, radius = tree
    rows, nodes = np.arange(halves.size), np.ones(halves.size, np.int64)
    strays = np.zeros(halves.size, bool)
    for _ in range(depth):
        away = np.bitwise_count(halves[rows] ^ vantage[nodes]).astype(np.int64) - radius[nodes]
        # A stray has left its own path to the right; there it searches both sides.
        left = np.where(strays, away <= reach, away <= 0)
        right = np.where(strays, away > -reach, away > -reach)
        off_path = strays | (away <= 0)
        rows, nodes, strays = (np.concatenate([rows[left], rows[right]]),
                               np.concatenate([2 * nodes[left], 2 * nodes[right] + 1]),
                               np.concatenate([strays[left], off_path[right]]))
    return rows, nodes - 2 ** depth


def forest(points: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that join every group of near fingerprints of one shard, at most one per fingerprint."""
    near, far = [], []
    left = np.unique(points)
    while left.size > 1:
        front, left = [left[0]], left[1:]
        root = front[0]
        while front and left.size:
            close = np.bitwise_count(left ^ front.pop()) <= max_distance
            if close.any():
                found = left[close]
                left = left[~close]
                front.extend(found)
                near.extend([root] * found.size)
                far.extend(found)
    return near, far


def near_links(points: DataFrame, max_distance: int = 3, shard_rows: int = 4096,
               sample_rows: int = 32768) -> DataFrame:
    """(a, b) links that connect every two distinct fingerprints ``fp`` within ``max_distance`` bits."""
    spark = points.sparkSession
    count = points.count()
    sample = np.array([r[0] for r in smallest_hashes(points.select("fp", F.xxhash64("fp").alias("hash")), "hash", sample_rows).collect()], np.int64)
    depth = min(max(0, math.ceil(math.log2(max(1, count) / shard_rows))), int(math.log2(sample_rows)) - 4)
    halves = np.ascontiguousarray(sample).view(np.uint32).reshape(-1, 2)
    trees = spark.sparkContext.broadcast([grow_tree(halves[:, i].copy(), depth) for i in (0, 1)])
    reach = max_distance // 2

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.ascontiguousarray(batch["fp"].to_numpy(np.int64))
            parts = own.view(np.uint32).reshape(-1, 2)
            for i, tree in enumerate(trees.value):
                rows, leaves = shards_of(parts[:, i].copy(), tree, depth, reach)
                yield pd.DataFrame({"shard": leaves * 2 + i, "fp": own[rows]})

    dealt = points.select("fp").mapInPandas(deal, "shard bigint, fp bigint")
    # One count per leaf, at most sample_rows / 8 of them: shards above the bound are cut into blocks.
    heavy = {r["shard"]: math.ceil(r["n"] / (4 * shard_rows)) for r in
             dealt.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > 4 * shard_rows).collect()}

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in deal(batches):
            blocks = batch["shard"].map(heavy).fillna(1).to_numpy(np.int64)
            for size in np.unique(blocks):
                part = batch[blocks == size]
                own = (part["fp"].to_numpy(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                       >> np.uint64(33)).astype(np.int64) % size
                for other in range(size):
                    yield pd.DataFrame({"shard": part["shard"], "low": np.minimum(own, other),
                                        "high": np.maximum(own, other), "fp": part["fp"]})

    def linked(cell: pd.DataFrame) -> pd.DataFrame:
        near, far = forest(cell["fp"].to_numpy(np.int64).view(np.uint64), max_distance)
        return pd.DataFrame({"a": np.array(near, np.uint64).view(np.int64), "b": np.array(far, np.uint64).view(np.int64)})

    return (points.select("fp").mapInPandas(cells, "shard bigint, low bigint, high bigint, fp bigint")
            .groupBy("shard", "low", "high").applyInPandas(linked, "a bigint, b bigint"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: (id, fp, component_id), the smallest id of its near-duplicate group.

    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows and repeated ids each
    keep their row. A null id never is a group's id unless the group has no other. An empty table gives no rows.
    """
    rows = cut(fingerprints(docs, id_col, text_col, shingle).toDF("id", "fp"))
    points = cut(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = components(near_links(points, max_distance))
    rooted = cut(points.join(roots, points["fp"] == roots["node"], "left")
                 .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).toDF("top", "component_id")
    groups = cut(rooted.join(least, F.col("root") == F.col("top")).select(F.col("fp").alias("point"), "component_id"))
    return (rows.join(groups, rows["fp"] == groups["point"])
            .select(F.col("id").alias(id_col), "fp", "component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
             max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, among equal ids the smallest text hash.

    Of rows that are equal in id and text any one is kept.
    """
    groups = near_groups(docs.select(id_col, text_col, F.xxhash64(text_col).alias("mark"))
                         .select(F.struct(id_col, "mark").alias("pick"), text_col), "pick", text_col,
                         shingle, max_distance)
    kept = groups.select(F.col("component_id.*")).distinct().toDF("kept_id", "kept_mark")
    kept = cut(kept)
    left = docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"])
                     & (F.xxhash64(docs[text_col]) == kept["kept_mark"]), "left_semi")
    return left.withColumn("_mark", F.xxhash64(text_col)).dropDuplicates([id_col, "_mark"]).drop("_mark")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = near_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
