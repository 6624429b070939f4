"""Packing tokenized documents into fixed-size training sequences.

The plan is made over counts, not documents: how many pieces there are of each
length is all that best-fit needs, and there are at most ``capacity`` lengths.
Pieces then take their planned slots by a join on their rank within their length.
Runs of sequences with the same free space are planned as one, so the plan stays
small however many documents there are.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import cut, table
from rivulet.llm.running import running_total
from rivulet.llm.tokens import encoder, vocabulary_text


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id_col, piece, start, length, ids_crc32, mark): every document's tokens and end mark, cut to ``capacity``.

    A longer document's first piece takes the odd rest, so that all its others are full.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = coder.document(text)
                first = ids.size % capacity or capacity
                cuts = [0, *range(first, ids.size + 1, capacity)]
                rows += [(at, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc), batch.column("mark").take(pa.array(of))],
                ["id", "piece", "start", "length", "ids_crc32", "mark"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.xxhash64(id_col, text_col).alias("mark"))
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, mark bigint"
    return source.mapInArrow(tokenized, schema).withColumnRenamed("id", id_col)


def best_fit(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Best-fit decreasing over counts.

    Returns (length, first rank, last rank, pieces per sequence, first sequence, offset) runs and the number of
    sequences. Each run fills consecutive sequences that had the same free space.
    """
    free: list[tuple[int, int, int]] = []  # (free space, first sequence, how many), ordered
    runs, made = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(free, (length, -1, -1))
            if at < len(free):
                space, first, many = free.pop(at)
            else:
                each = capacity // length
                space, first, many = capacity, made, -(-left // each)
                made += many
            each = space // length
            full = min(many, left // each)
            offset = capacity - space
            rest = space - each * length
            if full:
                runs.append((length, rank, rank + full * each - 1, each, first, offset))
                rank, left = rank + full * each, left - full * each
                if rest:
                    insort(free, (rest, first, full))
            if full < many:
                if left:  # fewer than one sequence takes
                    runs.append((length, rank, rank + left - 1, left, first + full, offset))
                    insort(free, (space - left * length, first + full, 1))
                    full, left = full + 1, 0
                if full < many:
                    insort(free, (space, first + full, many - full))
    return runs, made


def pack(parts: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity`` and a ``mark`` that spreads them."""
    parts = cut(parts)  # small rows; the ranks read them twice
    ranked = cut(running_total(parts, ["length"], ["mark", "piece"], F.lit(1), "rank"))
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs, _ = best_fit(counts, capacity)
    spark = parts.sparkSession
    slots = spark.createDataFrame(
        pd.DataFrame(runs, columns=["slot_length", "low", "high", "each", "first", "at"]).astype("int64")
        if runs else [], "slot_length bigint, low bigint, high bigint, each bigint, first bigint, at bigint")
    place = F.col("rank") - 1 - F.col("low")
    # The plan has a few runs for each of at most ``capacity`` lengths, so it is broadcast.
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                        & (F.col("rank") - 1).between(F.col("low"), F.col("high")))
            .withColumn("sequence_id", F.col("first") + F.floor(place / F.col("each")))
            .withColumn("offset", F.col("at") + F.pmod(place, F.col("each")) * F.col("length"))
            .drop("rank", "slot_length", "low", "high", "each", "first", "at"))


def packed(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Null and empty texts hold their end mark alone. Repeated rows and null ids are packed like others; other columns
    are not read. An empty table gives no rows.
    """
    return (pack(pieces(docs, vocabulary, capacity), capacity)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed(table(spark, folder, "documents"), vocabulary_text())
