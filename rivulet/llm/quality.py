"""Text quality by nearest-neighbour voting in a latent space.

A text's terms are the shapes of its four-character sequences (letter, capital,
digit, mark and so on, hashed) and how much it repeats itself. Term weights and a
truncated singular value decomposition of a bounded sample of labelled texts give
latent-semantic vectors. The sample's vectors are broadcast. Every document is
compared with all of them, in exact blocked cosine products, and its nearest
neighbours vote for their labels by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import table

# At most this many labelled texts are learnt from, those with the smallest hash of their id.
SAMPLE_ROWS = 4096
SHAPES, REPEATS, RANK, NEIGHBOURS = 4096, 40, 64, 15
TERMS = SHAPES + REPEATS
BLOCK, CHUNK = 256, 1 << 20
THRESHOLD = 0.3
# Share of the repetition terms in a text's weight.
REPEAT_WEIGHT = 0.25


def _shape_table() -> np.ndarray:
    shapes = np.array([9 + b % 7 for b in range(256)], np.uint8)
    shapes[:32], shapes[128:] = 8, 7
    for shape, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,"), 1):
        shapes[list(members)] = shape
    return shapes


SHAPE = _shape_table()


def terms(text: str | None) -> np.ndarray:
    """Weights of one text's terms; an empty text has only repetition terms."""
    text = text or ""
    octets = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(SHAPES)
    for at in range(0, max(0, octets.size - 3), CHUNK):
        s = SHAPE[octets[at:at + CHUNK + 3]].astype(np.int64)
        codes = ((s[:-3] * 16 + s[1:-2]) * 16 + s[2:-1]) * 16 + s[3:]
        counts += np.bincount((codes * 40503 >> 4) % SHAPES, minlength=SHAPES)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / n
    out = np.zeros(TERMS, np.float32)
    out[:SHAPES] = np.sqrt(counts / max(1, counts.sum()))
    for group, level in enumerate((again * 10, len(set(words)) / n * 9.99, np.log2(n), len(set(lines)) / len(lines) * 9.99)):
        out[SHAPES + group * 10 + min(9, int(level))] = REPEAT_WEIGHT
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Model:
    """``projection`` holds the terms' inverse document frequencies; ``vectors`` and ``labels`` are the sample's."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The similarity-weighted share of good neighbours of each text; 0.5 where nothing is known."""
        if not self.labels.size:
            return np.full(len(texts), 0.5)
        near = unit(np.stack([terms(t) for t in texts]) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, self.labels.size)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64) ** 4
        return (weight * self.labels[best]).sum(1) / weight.sum(1)


def learn(weights: np.ndarray, labels: np.ndarray) -> Model:
    """Latent vectors of the sample, by a randomized truncated SVD with a fixed seed. Overwrites ``weights``."""
    if not labels.size:
        return Model(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    idf = np.minimum(np.log((len(weights) + 1) / ((weights > 0).sum(0) + 1)) + 0.1, 4).astype(np.float32)
    weights *= idf
    weights /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None], 1e-9)
    rows = weights
    rank = min(RANK, *rows.shape)
    basis = rows.T @ (rows @ np.random.default_rng(0).normal(size=(TERMS, rank + 16)).astype(np.float32))
    for _ in range(3):
        basis = rows.T @ (rows @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis)[0]
    axes = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :rank]
    return Model((idf[:, None] * axes).astype(np.float32), unit(rows @ axes).astype(np.float32), labels)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from labelled rows of ``docs``; rows with a null id or label are left out, repeated ones count once."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
              .groupBy("doc_id").agg(F.max(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([terms(t).astype(np.float16).tobytes() for t in texts])

    # ``chosen`` has at most ``sample_rows`` rows, and each text comes back as a vector of fixed size.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "_label", of("text").alias("terms")).orderBy("doc_id", "terms").limit(sample_rows).collect())
    weights = np.zeros((len(found), TERMS), np.float32)
    for row, r in zip(weights, found, strict=True):
        row[:] = np.frombuffer(r["terms"], np.float16)
    known = np.array([r["_label"] for r in found])
    del found
    return learn(weights, known)


def score(spark: SparkSession, model: Model, text: Column) -> Column:
    """Quality from 0 to 1 of a text column; null and empty texts are scored like others."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = texts.tolist()
            yield pd.Series(np.concatenate([shared.value.scores(rows[i:i + BLOCK]) for i in range(0, len(rows), BLOCK)])
                            if rows else [], dtype="float64")

    return of(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, which labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score ``threshold`` or more."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(score(docs.sparkSession, model, docs["text"]) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of learning."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
