"""Removal of long passages that occur more than once in a collection.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. To find these strings without sorting every suffix of the collection, each
text gives anchors: in every ``length`` bytes, the ``GRAM``-byte substring with the
smallest hash. Equal strings have equal anchors at the same place. Only anchors that
occur twice are followed further, with the bytes around them.

These pieces, lined up at their anchors, are the documents of a column-wise
construction of a Burrows-Wheeler order with common prefixes: every round inserts the
next symbol of each piece, moves the pieces into their new order by one stable sort,
and updates what each has in common with its neighbour. A piece whose neighbour
agrees in the last ``length`` symbols has a repeated string there.

Pieces that are equal as a whole, as in exact copies, are counted instead. Anchors
with more different pieces than ``MOST_PIECES`` are settled by counting each string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import cut, parallelism, stored, table

LENGTH, GRAM = 200, 64
MOST_PIECES = 1024
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
LOW = np.uint64(0xFFFFFF)


def _powers(base: int, size: int = CHUNK + 4096) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


POWER, BACK = _powers(BASE), _powers(pow(BASE, -1, 2 ** 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, for texts of ``size`` bytes."""
    return (POWER, BACK) if size < POWER.size else (_powers(BASE, size), _powers(pow(BASE, -1, 2 ** 64), size))


def anchors(octets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text: the smallest gram of every ``length`` bytes, the last among equals."""
    places, hashes = [], []
    window = length - gram + 1
    for at in range(0, octets.size - length + 1, CHUNK):
        part = octets[at:at + CHUNK + length - 1].astype(np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(part * POWER[:part.size])]
        rolled = (sums[gram:] - sums[:-gram]) * BACK[:part.size - gram + 1]
        rolled ^= rolled >> np.uint64(29)
        rolled *= np.uint64(0xBF58476D1CE4E5B9)
        rolled ^= rolled >> np.uint64(32)
        # The place counts down in the low bits, so that the smallest number is the last of the smallest hashes.
        least = rolled & ~LOW | LOW - np.arange(rolled.size, dtype=np.uint64)
        width = 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[:width - window], least[window - width:])
        found = np.unique((LOW - (least & LOW)).astype(np.int64))
        places.append(found + at)
        hashes.append(rolled[found].view(np.int64))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def around(octets: bytes, at: int, length: int, gram: int) -> tuple[int, bytes]:
    """How many bytes before the anchor belong to its piece, and the piece."""
    before = min(at, length - gram)
    return before, octets[at - before:at + length]


def piece_hash(octets: bytes, at: int, length: int, gram: int) -> int:
    before, piece = around(octets, at, length, gram)
    return xxhash.xxh3_64_intdigest(piece, before) - 2 ** 63


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def shared_strings(pieces: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of strings that each row of ``pieces`` shares with another at the same column.

    Symbols from 256 up are outside a text and never match. A row without such a string has a last start of -1.
    """
    rows, columns = pieces.shape
    order, common = np.arange(rows), np.zeros(rows, np.int64)  # common: symbols shared with the row before in the order
    first, last = np.full(rows, columns), np.full(rows, -1)
    for column in range(columns):
        symbols = pieces[order, column]
        moved = np.argsort(symbols, kind="stable")
        sorted_symbols = symbols[moved]
        same = np.flatnonzero((sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] < 256)) + 1
        grown = np.zeros(rows, np.int64)
        if same.size:
            # Two new neighbours share what all old neighbours between them shared, and this symbol.
            bounds = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            grown[same] = np.minimum.reduceat(np.r_[common, 0], bounds)[::2] + 1
        order, common = order[moved], grown
        if column >= length - 1:
            after = np.r_[common[1:], 0]
            hit = order[np.maximum(common, after) >= length]
            first[hit] = np.minimum(first[hit], column - length + 1)
            last[hit] = column - length + 1
    return first, last


def _per_text(texts: DataFrame, work: Callable[[bytes, tuple], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``work`` makes of each text's bytes and its other columns."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                others = part.drop(columns="text").itertuples(index=False)
                yield pd.DataFrame([r for text, own in zip(part["text"], others, strict=True) for r in work(encoded(text), own)],
                                   columns=names)

    return texts.mapInPandas(run, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   gram: int = GRAM) -> DataFrame:
    """(id_col, kept, n_bytes, n_removed, n_spans) for every row; ``kept`` is what is left of its UTF-8 bytes.

    A null text is empty. Repeated rows lose all that ``length`` bytes can cover, as each starts elsewhere in the other.
    Null ids keep their row. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, row in zip(batch["text"], batch["row"], strict=True):
                octets = encoded(text)
                at, hashes = anchors(np.frombuffer(octets, np.uint8), length, gram)
                if at.size:
                    out.append((np.full(at.size, row), hashes, np.array([piece_hash(octets, p, length, gram) for p in at.tolist()]), at))
            if out:
                yield pd.DataFrame(dict(zip(("row", "gram", "piece", "at"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = texts.select("text", "row").mapInPandas(anchored, "row bigint, gram bigint, piece bigint, at bigint")
    again = cut(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select(F.col("gram").alias("again")))
    found = stored(found.join(again, F.col("gram") == F.col("again"), "left_semi"), "anchors")

    pieces = cut(found.groupBy("gram", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("place")))
    kinds = cut(pieces.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").withColumnRenamed("gram", "of"))
    whole = pieces.where("n > 1").select("gram", "piece", F.lit(gram - length).alias("low"), F.lit(length).alias("high"))
    wanted = (pieces.join(kinds, F.col("gram") == F.col("of")).groupBy(F.col("place.row").alias("row"))
              .agg(F.collect_list(F.struct("gram", "piece", F.col("place.at").alias("at"), "kinds")).alias("wanted"))
              .withColumnRenamed("row", "own"))

    def cut_out(octets: bytes, own: tuple) -> Iterator[tuple]:
        for w in own.wanted:
            if piece_hash(octets, w["at"], length, gram) == w["piece"]:
                before, piece = around(octets, w["at"], length, gram)
                yield w["gram"], w["piece"], w["kinds"], before, piece

    lined_up = stored(_per_text(texts.join(wanted, F.col("row") == F.col("own")).select("text", "wanted"), cut_out,
                                "gram bigint, piece bigint, kinds bigint, before int, octets binary"), "pieces")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        symbols = np.full((len(cell), 2 * length - gram), 256, np.uint16)
        for i, (before, piece) in enumerate(zip(cell["before"], cell["octets"], strict=True)):
            start = length - gram - before
            symbols[i, start:start + len(piece)] = np.frombuffer(piece, np.uint8)
        first, last = shared_strings(symbols, length)
        hit = last >= 0
        return pd.DataFrame({"gram": cell["gram"][hit], "piece": cell["piece"][hit],
                             "low": first[hit] - (length - gram), "high": last[hit] - (length - gram) + length})

    cells = max(parallelism(docs.sparkSession), lined_up.count() // 8192 + 1)
    few = (lined_up.where(F.col("kinds") <= MOST_PIECES).groupBy(F.pmod("gram", F.lit(cells)).alias("cell"))
           .applyInPandas(compare, "gram bigint, piece bigint, low int, high int"))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                many = part["octets"].str.len().to_numpy() - length + 1
                first = np.repeat(-part["before"].to_numpy(), many)
                start = first + np.concatenate([np.arange(n) for n in many])
                yield pd.DataFrame({
                    "gram": np.repeat(part["gram"].to_numpy(), many), "piece": np.repeat(part["piece"].to_numpy(), many),
                    "start": start, "string": [digest(o[s:s + length], length - b + s) for o, b, n in zip(
                        part["octets"], part["before"], many, strict=True) for s in range(n)]})

    # The digest is seeded with the start, so that only strings at the same column are equal.
    each = lined_up.where(F.col("kinds") > MOST_PIECES).mapInPandas(strings, "gram bigint, piece bigint, start int, string binary")
    twice = cut(each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select(F.col("string").alias("known")))
    many = (each.join(twice, F.col("string") == F.col("known"), "left_semi")
            .select("gram", "piece", F.col("start").alias("low"), (F.col("start") + length).alias("high")))

    covered = cut(whole.union(few).union(many).groupBy("gram", "piece").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                  .toDF("in_gram", "in_piece", "low", "high"))
    spans = (found.join(covered, (F.col("gram") == F.col("in_gram")) & (F.col("piece") == F.col("in_piece")))
             .groupBy("row").agg(F.collect_set(F.struct("at", "piece", "low", "high")).alias("spans")).withColumnRenamed("row", "own"))

    def keep(octets: bytes, own: tuple) -> Iterator[tuple]:
        left, end, removed, runs = [], 0, 0, 0
        for low, high in sorted((max(0, s["at"] + s["low"]), min(len(octets), s["at"] + s["high"])) for s in
                                (own.spans if own.spans is not None else ())
                                if piece_hash(octets, s["at"], length, gram) == s["piece"]):
            if low > end or not runs:
                left.append(octets[end:low])
                runs, end = runs + 1, low
            removed += max(0, high - end)
            end = max(end, high)
        left.append(octets[end:])
        yield (own.id if pd.notna(own.id) else None), b"".join(left), len(octets), removed, runs

    kind = dict(texts.dtypes)["id"]
    joined = texts.join(spans, F.col("row") == F.col("own"), "left").select(F.col("id").cast("string"), "text", "spans")
    return (_per_text(joined, keep, "id string, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
            .withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 200 bytes that occur elsewhere are gone."""
    left = remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
