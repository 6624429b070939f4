"""Document fingerprints by winnowing.

The words of a text are hashed in rolling k-grams. Of every window of ``window``
neighbouring k-grams the smallest hash is kept, the rightmost among equals, with
its position. Two texts that share a run of ``window + k - 1`` words share a
window and so at least one kept hash. A text with fewer words than a k-gram is
one k-gram, a text with fewer k-grams than a window is one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import BLANKS, table

K, WINDOW = 3, 8
ROWS_PER_RANGE, MOST_RANGES = 2000, 4096
LAST = 2 ** 32 - 1


def winnow(docs: DataFrame, text_col: str, name: str, k: int = K, window: int = WINDOW) -> DataFrame:
    """Add ``name``: the kept k-grams in text order, each a 31-bit hash above the complement of its 32-bit position.

    In this form the smallest number of a window is its smallest hash at its rightmost place. Null and empty texts
    keep nothing.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), BLANKS), lambda w: w != "")
    last_gram = F.greatest(F.size("_words") - (k - 1), F.lit(1))
    grams = F.transform(F.sequence(F.lit(1), last_gram), lambda i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.slice("_words", i, k)), 33), 32) + (F.lit(LAST) - i))
    last_window = F.greatest(F.size("_grams") - (window - 1), F.lit(1))
    kept = F.transform(F.sequence(F.lit(1), last_window), lambda i: F.array_min(F.slice("_grams", i, window)))
    return (docs.withColumn("_words", words).withColumn("_grams", grams)
            .withColumn(name, F.when(F.size("_words") > 0, F.array_distinct(kept))
                        .otherwise(F.array().cast("array<bigint>"))).drop("_words", "_grams"))


def as_text(kept: Column) -> Column:
    """``hash:position`` pairs in text order, the hash in hexadecimal and positions from 0."""
    return F.array_join(F.transform(kept, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32))), F.lit(":"), (F.lit(LAST - 1) - x.bitwiseAND(F.lit(LAST))).cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all hashes of both (Dice); 1 for two empty fingerprints."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def hashes(kept: Column) -> Column:
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32)))


def _range_of(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` lie below ``value``, by binary search; -1 for null."""
    if not cuts:
        return F.when(value.isNull(), -1).otherwise(0)
    steps = len(cuts).bit_length()
    known = F.array(*map(F.lit, [*cuts, *[cuts[-1]] * (2 ** steps - len(cuts))]))
    found = F.aggregate(F.array(*[F.lit(2 ** i) for i in reversed(range(steps))]), F.lit(0), lambda low, step: F.when(
        (low + step <= len(cuts)) & (F.get(known, low + step - 1) < value), low + step).otherwise(low))
    return F.when(value.isNull(), -1).otherwise(found)


def with_next(docs: DataFrame, id_col: str, carried: str) -> tuple[DataFrame, Window]:
    """Rows dealt into ranges of ``id_col``, and the window in which ``lead`` gives the next row by descending id.

    The first row of each range also stands, as a guest (``_guest`` true), at the end of the range before it, and that
    of the first range at the end of the last. Rows with equal ids follow each other by a hash of ``carried``; null
    ids come last.
    """
    count = docs.count()
    many = min(MOST_RANGES, -(-count // ROWS_PER_RANGE))
    cuts = []
    if many > 1:
        shares = [i / many for i in range(1, many)]
        cuts = sorted(set(docs.agg(F.percentile_approx(id_col, shares, 20 * many)).first()[0] or []))
    ranged = docs.withColumn("_home", _range_of(cuts, F.col(id_col)))
    # One row for each of at most ``MOST_RANGES`` ranges.
    heads = ranged.groupBy("_home").agg(F.max(id_col).alias("head")).orderBy(F.desc("_home")).collect()
    host = {h["_home"]: before["_home"] for before, h in zip([heads[-1], *heads], heads, strict=False)} if heads else {}
    guests = docs.sparkSession.createDataFrame([(h["_home"], h["head"], host[h["_home"]]) for h in heads],
                                               "_of int, _head bigint, _host int")
    dealt = (ranged.join(F.broadcast(guests), (F.col("_home") == F.col("_of")) & F.col(id_col).eqNullSafe(F.col("_head")), "left")
             .select(*docs.columns, F.explode(F.when(F.col("_of").isNull(), F.array(F.struct(F.col("_home").alias("at"), F.lit(False).alias("guest"))))
                                              .otherwise(F.array(F.struct(F.col("_home").alias("at"), F.lit(False).alias("guest")),
                                                                 F.struct(F.col("_host").alias("at"), F.lit(True).alias("guest"))))).alias("_seat"))
             .select(*docs.columns, F.col("_seat.at").alias("_range"), F.col("_seat.guest").alias("_guest")))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(id_col).desc_nulls_last(), F.xxhash64(carried))
    return dealt, order


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document by descending id.

    The edited text swaps the last half of the document's characters for the first as many of the next one's. Null
    texts count as empty; repeated rows and null ids each keep their row; other columns are not read. An empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt, order = with_next(texts, "doc_id", "text")
    near = winnow(dealt, "text", "kept")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    near = near.select("doc_id", "text", "kept", "_guest", F.char_length("text").alias("n_chars"),
                       F.lead("text").over(order).alias("next_text"), F.lead("kept").over(order).alias("next_kept"))
    edited = near.where(~F.col("_guest")).select(
        "doc_id", "n_chars", "kept", "next_kept",
        F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    both = winnow(edited, "edited", "edited_kept").select(
        "*", hashes(F.col("kept")).alias("own"), hashes(F.col("edited_kept")).alias("other"), hashes(F.col("next_kept")).alias("next"))
    return both.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"), as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(table(spark, folder, "documents"))
