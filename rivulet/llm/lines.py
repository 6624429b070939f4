"""Removal of lines that repeat, or nearly repeat, an earlier line of the collection.

Lines are sets of words, compared by an exact set-similarity join. Lines of the same
words are found by a hash first, and only one of each takes part. Its words are
ordered from rare to common. Two lines with a Jaccard similarity of ``least`` or more
share one of the rarest few (the prefix filter), have like sizes (the length filter)
and meet early enough in the order (the positional filter). A small sketch of each
set, whose bits bound from below how many words differ, spares most other pairs. Long
lines have a second one, as many words fill one sketch. Whole sets are only gathered for
lines of pairs that pass, to verify them: first each line's pair with the earliest other
line, then the other pairs of lines that are unlike that one.

Every line that is similar to an earlier one goes. As one match is enough, lines that
share one of their very rarest words are compared with the earliest of them first, and
only those unlike it go on to meet all others. So most of a group of near copies is
settled by about as many pairs as it has lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import BLANKS, stored, table

LEAST = 0.8
# Words are classed by the lower 16 bits of their hashes; classes are ordered from rare to common.
CLASSES = 1 << 16
# So many of a line's rarest words lead to the earlier lines that it is compared with first.
FIRST = 4
# A rare word that more lines than this share is a busy one. Its lines are joined apart from the others.
MANY = 1024
# Where lines of texts without an id stand.
LAST = (1 << 63) - 1
LOWER = (1 << 32) - 1
# Lines of so many different words have a second sketch.
LONG = 64
# Tables of up to so many rows go to every executor; longer ones are joined by shuffling both sides.
SMALL = 1 << 20


def small(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a stored table, to be broadcast if it has no more than ``SMALL`` of them."""
    rows = stored(rows, name)
    return F.broadcast(rows) if rows.count() <= SMALL else rows


def place() -> Column:
    """A line's place in the collection."""
    return F.struct("late", "id", "line_no", "mark")


def split_lines(texts: DataFrame, asked: str | None = None) -> DataFrame:
    """(late, id, mark, line_no, words) of the lines that have words; only those listed in the column ``asked``, if given."""
    lines = texts.select("late", "id", "mark", *([asked] if asked else []), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    if asked:
        lines = lines.where(F.array_contains(asked, F.col("line_no")))
    # Most lines have no other blanks than spaces. These are split without a regular expression.
    words = F.when(F.col("line").rlike(r"[\x09-\x0D]"), F.split("line", BLANKS)).otherwise(F.split("line", " "))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "late", "id", "mark", "line_no", F.array_remove(words, "").alias("words"))


def rarity(texts: DataFrame) -> str:
    """How common each class of words is, as one character from ``@`` (rare) to ``~``: short, as every plan holds it."""
    sizes = dict(texts.select(F.explode(F.split("text", BLANKS)).alias("word"))
                 .groupBy(F.xxhash64("word").bitwiseAND(CLASSES - 1).alias("class")).count().collect())  # at most ``CLASSES`` rows
    levels = [""] * CLASSES
    for place, own in enumerate(sorted(range(CLASSES), key=lambda c: sizes.get(c, 0))):
        levels[own] = chr(64 + place * 63 // CLASSES)
    return "".join(levels)


def numbered(lines: DataFrame, levels: str) -> DataFrame:
    """``lines`` with ``grams``, their distinct words as numbers from rare to common, and ``key``, which stands for these."""
    every = F.split(F.lit(",".join(str(ord(level) & 63) for level in levels)), ",").cast("array<bigint>")  # made once, as it is constant

    def number(word: Column) -> Column:
        return F.shiftleft(every[word.bitwiseAND(CLASSES - 1).cast("int")], 57).bitwiseOR(F.shiftrightunsigned(word, 7))

    hashes = F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
    return (lines.withColumn("grams", F.sort_array(F.transform(hashes, number))).drop("words")
            .withColumn("key", F.xxhash64("grams")))


def prefixes(lines: DataFrame, least: float) -> DataFrame:
    """``lines`` with the size of each set, its sketches, and the rarest few words, one of which a similar line must share.

    A bit of a sketch tells whether an odd number of words falls on it, so two sketches differ in no more bits than
    the sets do in words. ``sketch`` covers all words, ``half`` about every other word of a long line. Rare words are
    known by the lower 32 bits of their numbers. Where different words share these, there are more pairs to verify.
    """
    sketch = F.expr("aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, CAST(gram & 63 AS INT)))")
    half = F.expr("aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft((gram >> 6) & 1L, CAST(gram & 63 AS INT)))")
    few = F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1
    return (lines.withColumn("n", F.size("grams")).withColumn("sketch", sketch)
            .withColumn("half", F.when(F.col("n") >= LONG, half).otherwise(F.lit(0).cast("bigint")))
            .withColumn("rare", F.transform(F.slice("grams", 1, few), lambda gram: gram.bitwiseAND(LOWER))).drop("grams"))


def may_match(a: str, b: str, least: float) -> Column:
    """Length filter, positional filter and sketches, for two lines that meet at a word."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    shared = least / (1 + least) * (n + m) - 1e-9
    every = F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch"))
    half = F.col(f"{a}.half").bitwiseXOR(F.col(f"{b}.half"))
    differ = F.when(F.least(n, m) >= LONG, F.bit_count(half) + F.bit_count(every.bitwiseXOR(half))).otherwise(F.bit_count(every))
    return ((F.least(n, m) >= F.greatest(n, m) * least - 1e-9)
            & (F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at")) >= shared) & (differ <= n + m - 2 * shared))


def alike(pairs: DataFrame, whole: DataFrame, least: float) -> DataFrame:
    """(near,): ``later`` of those ``pairs`` (later, earlier) whose whole sets have a Jaccard similarity of ``least`` or more."""
    sets = whole.select("key", "grams")
    both = sets.toDF("later", "ours").join(pairs, "later").join(sets.toDF("earlier", "theirs"), "earlier")
    shared = F.size(F.array_intersect("ours", "theirs"))
    return both.where(shared >= least / (1 + least) * (F.size("ours") + F.size("theirs")) - 1e-9).select(F.col("later").alias("near")).distinct()


def similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, levels: str, least: float) -> DataFrame:
    """(near,): of each of ``pairs`` (one, other) whose whole sets have a Jaccard similarity of ``least`` or more, the later key.

    Whole sets are made again, for these lines only. Each line is first compared with the earliest it is paired with.
    Only lines unlike that one are compared with the others, so a group of near copies doesn't have all its pairs compared.
    """
    pairs = stored(pairs.distinct(), "line-pairs")
    keys = small(pairs.select(F.explode(F.array("one", "other")).alias("asked")).distinct(), "line-keys")
    asked = small(sets.join(keys, F.col("key") == F.col("asked"), "left_semi").groupBy("late", "id", "mark")
                  .agg(F.collect_set("line_no")).toDF("_late", "_id", "_mark", "_asked"), "asked-lines")
    some = texts.join(asked, (F.col("late") == F.col("_late")) & (F.col("id") == F.col("_id")) & (F.col("mark") == F.col("_mark")))
    lines = numbered(split_lines(some, "_asked"), levels)
    whole = stored(lines.groupBy("key").agg(F.min(place()).alias("place"), F.first("grams").alias("grams")), "whole-lines")
    places = small(whole.select("key", "place"), "line-places")
    swap = F.col("here") > F.col("there")
    ordered = stored(pairs.join(places.toDF("one", "here"), "one").join(places.toDF("other", "there"), "other").select(
        F.when(swap, F.col("one")).otherwise(F.col("other")).alias("later"), F.when(swap, F.col("other")).otherwise(F.col("one")).alias("earlier"),
        F.least("here", "there").dropFields("mark").alias("since")), "ordered-pairs")
    first = ordered.groupBy("later").agg(F.min(F.struct("since", "earlier")).alias("first")).select("later", "first.earlier")
    near = small(alike(first, whole, least), "near-earliest")
    rest = ordered.join(near, F.col("later") == F.col("near"), "left_anti").join(first, ["later", "earlier"], "left_anti")
    return near.union(alike(rest.select("later", "earlier"), whole, least))


def meet(a: DataFrame, b: DataFrame, order: Column, least: float) -> DataFrame:
    """(one, other) keys of lines that share one of their rarest words and pass the filters."""
    return (a.alias("a").join(b.alias("b"), (F.col("a.gram") == F.col("b.gram")) & order & may_match("a", "b", least))
            .select(F.col("a.key").alias("one"), F.col("b.key").alias("other")))


def similar_keys(sets: DataFrame, texts: DataFrame, levels: str, least: float, many_lines: int) -> DataFrame:
    """(near,) keys of ``sets`` that are similar to one with an earlier line."""
    def marks(rare: Column) -> DataFrame:
        # Lines of one text, or of equal ids, tie in ``since``. These meet both ways.
        since = F.when(F.col("late"), F.lit(LAST)).otherwise(F.col("id"))
        return sets.select("key", "n", "sketch", "half", since.alias("since"), F.posexplode(rare).alias("at", "gram"))

    every = marks(F.col("rare"))
    busy = small(every.groupBy("gram").count().where(F.col("count") > many_lines).select(F.col("gram").alias("busy")), "busy-words")
    many = stored(every.join(busy, F.col("gram") == F.col("busy"), "left_semi"), "busy-lines")

    # First, a line only meets the earliest one at each of its very rarest words, and at busy ones.
    mark = F.struct("key", "n", "sketch", "half", "at")
    firsts = (marks(F.slice("rare", 1, FIRST)).join(busy, F.col("gram") == F.col("busy"), "left_anti")
              .select(mark.alias("a"), F.first(mark).over(Window.partitionBy("gram").orderBy("since")).alias("b"))
              .where((F.col("a.key") != F.col("b.key")) & may_match("a", "b", least))
              .select(F.col("a.key").alias("one"), F.col("b.key").alias("other")))
    heads = many.groupBy("gram").agg(F.min(F.struct("since", "key", "n", "sketch", "half", "at")).alias("head")).select("gram", "head.*")
    met = firsts.union(meet(many, heads, F.col("a.key") != F.col("b.key"), least))
    gone = small(similar(met, sets, texts, levels, least), "near-first")

    # Only lines unlike these go on to meet all earlier ones. Both sides of the first join share one shuffle,
    # so lines are left out after it.
    earlier = (F.col("a.since") >= F.col("b.since")) & (F.col("a.key") != F.col("b.key"))
    few = every.join(busy, F.col("gram") == F.col("busy"), "left_anti").repartition("gram")
    pairs = meet(few.join(gone, F.col("key") == F.col("near"), "left").where(F.col("near").isNull()), few, earlier, least)
    rest = meet(many.join(gone, F.col("key") == F.col("near"), "left_anti"), many, earlier, least)
    return small(similar(pairs.union(rest), sets, texts, levels, least).union(gone).distinct(), "near-lines")


def drop_repeated_lines(docs: DataFrame, least: float = LEAST, many_lines: int = MANY) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and ``n_lines`` and ``n_removed`` added.

    A line goes if the distinct words of an earlier line are the same, or have a Jaccard similarity of ``least`` or more
    with its own. Lines are ordered by ``doc_id`` (null last), place in the text, and a hash among equal ids. Lines
    without words always stay. Every row stays, if with an empty text; a null text stays null. Rows that are equal in id
    and text are one document. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").isNull().alias("late"), F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"),
                        F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    levels = rarity(texts)
    lines = stored(prefixes(numbered(split_lines(texts), levels), least), "lines")
    again = small(lines.groupBy("key").agg(F.min(place()).alias("first"), F.count("*").alias("copies")).where("copies > 1")
                  .select(F.col("key").alias("again"), "first"), "repeated-lines")
    marked = lines.join(again, F.col("key") == F.col("again"), "left")
    later = F.col("first").isNotNull() & (place() != F.col("first"))
    near = similar_keys(marked.where(~later), texts, levels, least, many_lines)
    gone = small(marked.join(near, F.col("key") == F.col("near"), "left").where(F.col("near").isNotNull() | later)
                 .groupBy("late", "id", "mark").agg(F.collect_set("line_no").alias("_gone")).toDF("_late", "_id", "_mark", "_gone"), "removed-lines")
    joined = docs.join(gone, (docs["doc_id"].isNull() == gone["_late"])
                       & (F.coalesce(docs["doc_id"], F.lit(0)) == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_mark"]), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    kept = [F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else docs[c]
            for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*kept, F.coalesce(F.size(F.split(docs["text"], "\n")), F.lit(0)).alias("n_lines"),
                         F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("n_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines."""
    return drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
