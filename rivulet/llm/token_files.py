"""Tokenized documents in ORC files, to be read in parallel, in order, or one document at a time.

Documents are dealt to files by ranges of their ids, so that file after file and row after row they stand in ascending
order. Token ids are written as lists of integers, which ORC packs by run length and bit width. Each stripe can be read
by a task of its own. Each group of rows has an index entry with its smallest and largest document id and a Bloom filter,
so a search for some documents skips the stripes and row groups that can't hold them.

A row knows how many tokens stand before it in its file. The files' totals, one row each, turn that into its place in
the whole collection, without another pass over the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import table
from rivulet.llm.tokens import encoder, vocabulary_text
from rivulet.session import run_dir

STRIPE_BYTES = 64 << 20
# Rows that share an index entry; 1,000 is the least that ORC takes.
GROUP_ROWS = 1000
# Documents encoded at a time.
SLICE = 256


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (file, doc_id, before, n_tokens, ids) to the new folder ``path``: every document's tokens and end mark.

    There are as many files as the session has shuffle partitions, or fewer if they would be small. A null id comes
    first. Null and empty texts hold their end mark alone. Rows with the same id, equal ones too, each stay and may be
    spread over several files. Other columns are not read. An empty table gives an empty folder.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, file, before = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                some = batch.slice(at, SLICE)
                ids = [coder.document(text) for text in some.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), file, np.int32)), some.column("doc_id"), pa.array(before + ends[:-1]),
                     pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))],
                    ["file", "doc_id", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    order = ["doc_id", "mark", "place"]  # the last two only spread rows that share an id
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"),
                       F.monotonically_increasing_id().alias("place"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(encoded, f"file int, doc_id {kind}, before bigint, n_tokens bigint, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", GROUP_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_tokens(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``path``; ``start`` counts the tokens of all documents before.

    Conditions on ``doc_id`` reach the files' indexes.
    """
    rows = spark.read.schema(f"file int, doc_id {id_type}, before bigint, n_tokens bigint, ids array<int>").orc(path)
    ahead = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy(F.col("file").alias("of")).agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
             .select("of", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead")))
    # One row a file, and no more files than shuffle partitions: small enough for every task.
    return (rows.join(F.broadcast(files), F.col("file") == F.col("of"))
            .select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of ``read_tokens``, the last two from the ids themselves."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "ids").mapInArrow(summed, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: each one's place, length and checksum."""
    path = run_dir(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), path, vocabulary_text())
    return checksums(read_tokens(spark, path))
