"""Ranked search for the words of a text, as a search for the largest products with impact vectors.

A document is a vector with an impact for each word, a query a vector with a weight for each word, and a score is their
product. Documents are ordered by the length of their vectors and searched in buckets of similar length:

* No product exceeds the product of both lengths (Cauchy-Schwarz). Where that can't reach a query's ``k``-th best score so
  far, the whole bucket is passed over.
* Inside a bucket, a query's heaviest words are added up first; they are rare, so few documents hold them. What the other
  words can add is at most the product of the lengths of what is left of both vectors. Only documents that may still
  reach the ``k``-th best score are scored in full, in integers.

The longest vectors are searched first, so that every task starts with a good ``k``-th score for each query. Only words
that some query has are kept of a document. Queries are taken in blocks, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

# Bytes that separate terms become blanks, capital letters small ones.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_TERMS = 1 << 16
FIRST_ROWS = 8192
BUCKET_ROWS = 4096
# Share of a query's squared length in the words that are added up for all documents of a bucket.
HEAVY = 0.9
NO_ID = -2 ** 63


@dataclass
class Query:
    number: int
    item: int | None
    terms: np.ndarray
    weights: np.ndarray = None
    length: float = 0.0
    heavy: int = 0
    rest: float = 0.0

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set the weights from the number of documents and of those that hold each term; heaviest terms first."""
        found = self.terms[holding[self.terms] > 0]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in holding[found]], np.int64)
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = found[order], weights[order]
        share = np.cumsum(self.weights.astype(float) ** 2)
        self.length = math.sqrt(share[-1]) if len(share) else 0.0
        self.heavy = int(np.searchsorted(share, HEAVY * self.length ** 2)) + 1
        self.rest = math.sqrt((self.weights[self.heavy:].astype(float) ** 2).sum())


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(FOLDED).split()


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[Query], dict[bytes, int]]]:
    """Queries with terms, and the numbers of these terms, about ``BLOCK_TERMS`` terms at a time."""
    block, known, numbers = [], {}, count()
    for item, text in queries.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).toLocalIterator():
        own = [known.setdefault(term, len(known)) for term in dict.fromkeys(terms_of(text))]
        if own:
            block.append(Query(next(numbers), item, np.array(own)))
        if len(known) >= BLOCK_TERMS:
            yield block, known
            block, known = [], {}
    if block:
        yield block, known


def term_counts(docs: DataFrame, known: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, terms, times) of documents with terms: all terms counted in ``n``, the known ones listed."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = np.zeros(batch.num_rows, np.int64), []
            for at, text in enumerate(batch.column("text")):
                words = terms_of(text.as_py())
                sizes[at] = len(words)
                terms, times = np.unique(np.array([i for i in map(number, words) if i is not None], np.int32), return_counts=True)
                found.append((terms, times))
            ends = pa.array(np.cumsum([0, *(len(terms) for terms, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part).astype(np.int32)))
                     for part in zip(*found, strict=True)] if found else [pa.array([], pa.list_(pa.int32()))] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(counted, "doc_id bigint, n bigint, terms array<int>, times array<int>").where("n > 0")


def impact_vectors(counts: DataFrame, documents: int, words: int) -> DataFrame:
    """(doc_id, length, terms, impacts) of ``term_counts``, given the number of documents and of their words."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, times = batch.column("times").offsets.to_numpy(), batch.column("times").values.to_numpy().astype(np.int64)
            size = 50 + 50 * batch.column("n").to_numpy() * documents // words
            impacts = 1_000_000_000 * times[ends[0]:ends[-1]] // (1000 * times[ends[0]:ends[-1]] + 20 * np.repeat(size, np.diff(ends)))
            length = np.sqrt(np.diff(np.r_[0, np.cumsum(impacts ** 2)][ends - ends[0]]).astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"),
                 pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), pa.array(impacts.astype(np.int32)))],
                ["doc_id", "length", "terms", "impacts"])

    return counts.where("size(terms) > 0").mapInArrow(weighed, "doc_id bigint, length double, terms array<int>, impacts array<int>")


class Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, rows: pa.RecordBatch, terms: int):
        self.ids, self.lengths = rows.column("doc_id").to_numpy(), rows.column("length").to_numpy()
        self.longest = self.lengths.max()
        offsets = rows.column("terms").offsets.to_numpy()
        self.terms = rows.column("terms").values.to_numpy()[offsets[0]:offsets[-1]]
        at = rows.column("impacts").offsets.to_numpy()
        self.impacts = rows.column("impacts").values.to_numpy()[at[0]:at[-1]].astype(np.int64)
        self.ends = offsets - offsets[0]
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(terms + 1))

    def search(self, query: Query, least: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more, and their scores. ``weights`` has a zero for every term."""
        if query.length * self.longest * (1 + 1e-9) < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        score, left = np.zeros(len(self.ids), np.int64), self.lengths ** 2
        for term, weight in zip(query.terms[:query.heavy], query.weights, strict=False):
            part = slice(self.starts[term], self.starts[term + 1])
            score[self.holders[part]] += weight * self.by_term[part]
            left[self.holders[part]] -= self.by_term[part].astype(float) ** 2
        # Rounding in ``left`` stays far below what is added to it here.
        most = score + query.rest * np.sqrt(np.maximum(left, 0) + 1e-9 * self.lengths ** 2)
        rows = np.flatnonzero(most * (1 + 1e-9) >= least)
        size = self.ends[rows + 1] - self.ends[rows]
        ends = np.cumsum(size)
        every = np.repeat(self.ends[rows] - ends + size, size) + np.arange(size.sum())
        weights[query.terms] = query.weights
        sums = np.r_[0, np.cumsum(weights[self.terms[every]] * self.impacts[every])]
        weights[query.terms] = 0
        return rows, sums[ends] - sums[ends - size]


def best_rows(vectors: DataFrame, queries: list[Query], terms: int, least: np.ndarray, k: int) -> DataFrame:
    """(query, item_id, doc_id, score, rank): each query's ``k`` best rows with at least its score in ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = shared.value
        bound, weights = known.copy(), np.zeros(terms, np.int64)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = Bucket(batch.slice(at, BUCKET_ROWS), terms)
                for i, query in enumerate(asked):
                    rows, score = bucket.search(query, bound[i], weights)
                    good = score >= bound[i]
                    if good.any():
                        ids, scores = np.r_[best[i][0], bucket.ids[rows[good]]], np.r_[best[i][1], score[good]]
                        order = np.lexsort((ids, -scores))[:k]
                        best[i] = ids[order], scores[order]
                        if len(order) == k:
                            bound[i] = max(bound[i], scores[order[-1]])
        many = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q.number for q in asked], many), pa.int64()),
             pa.array([q.item for q in asked], pa.int64()).take(pa.array(np.repeat(np.arange(len(asked)), many))),
             *(pa.array(np.concatenate(part)) for part in zip(*best, strict=True))], ["query", "item_id", "doc_id", "score"])

    found = vectors.mapInArrow(searched, "query bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
         query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query, equal scores by ascending id.

    Only scores above zero count. Null and empty texts have no terms and are found by nothing. Repeated documents each
    take a rank, repeated queries each get their rows; a null id comes first among equal scores. Without documents or
    queries there are no rows. Other columns are not read.
    """
    out = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block, known in query_blocks(queries, query_id, query_text):
        counts = stored(term_counts(docs, known, id_col, text_col), "term-counts")
        documents, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        holding = np.zeros(len(known), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each known term
            holding[term] = n
        for query in block:
            query.weigh(documents, holding)
        order = [F.desc("length"), "doc_id"]
        vectors = stored(impact_vectors(counts, documents, words).repartitionByRange(*order).sortWithinPartitions(*order), "impact-vectors")
        least = np.ones(len(block), np.int64)
        if documents > FIRST_ROWS:
            long = vectors.agg(F.percentile_approx("length", 1 - FIRST_ROWS / documents, 10_000)).first()[0]
            first = best_rows(vectors.where(F.col("length") >= F.lit(long or 0.0)), block, len(known), least, k).where(F.col("rank") == k)
            at = {query.number: i for i, query in enumerate(block)}
            for row in first.collect():  # a row for each query
                least[at[row["query"]]] = row["score"]
        best = best_rows(vectors, block, len(known), least, k)
        out = out.unionByName(best.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return out


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
