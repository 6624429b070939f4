"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue whose documents stand in a hashed order. A document's
virtual finish time is the number of its source's words up to and with it,
divided by the source's target. The mix serves documents of all sources by
finish time until the budget is used, so every source comes to its target at the
same time. A source whose target exceeds its size starts over, three times at
most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import cut, table
from rivulet.llm.running import running_total

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
TICKS = 16384
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Weights repeat over the sources by code point, null last. Targets share out all words by weight; one that exceeds
    ``passes`` times its source's size stops there, and the others share the excess by weight. All windows here run
    over one row per source.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = per_source.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(every) - 1) % len(weights)) + 1)
        .cast("double").alias("weight"), (F.col("source_size") * passes).cast("double").alias("most"))
    # Sources fill up in the order of most / weight. The level is what is left for a unit of weight once the full
    # ones are served: the first for which the next source does not fill.
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = weighted.select(
        "*", ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))).alias("level"))
    open_level = F.min(F.when(F.col("most") / F.col("weight") >= F.col("level"),
                              F.struct((F.col("most") / F.col("weight")).alias("at"), "level"))).over(whole)["level"]
    return levels.select("source", "source_size",
                         F.least("most", F.col("weight") * F.coalesce(open_level, F.lit(0.0))).alias("target"))


def _finish(done: int) -> Column:
    """Virtual finish time of a document in the pass after ``done`` whole ones; null if its source gets nothing."""
    return F.when(F.col("target") > 0, (F.col("source_size") * done + F.col("queued")) / F.col("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        passes: int = MOST_PASSES, seed: int = 42) -> DataFrame:
    """(id_col, mark, size, source_size, target, times) for every row: how often the mix takes it.

    Null and empty texts have no words. A null source is a source. Repeated rows queue one after the other. ``mark``
    is a hash of the row's id, text and source. An empty table gives no rows.
    """
    mark = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col), F.col(source_col))
    rows = cut(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                           word_count(F.col(text_col)).alias("size"), mark.alias("mark")))
    shares = cut(targets(rows, passes=passes)).withColumnRenamed("source", "of")
    queued = running_total(rows, ["source"], ["mark", "id"], F.col("size"), "queued")
    timed = cut(queued.join(shares, queued["source"].eqNullSafe(shares["of"])).drop("of"))

    budget = rows.agg(F.sum("size")).first()[0] or 0
    served = timed.select("size", "mark", F.explode(F.array(*[_finish(p) for p in range(passes)])).alias("finish"))
    served = served.where("finish IS NOT NULL")
    # Finish times fall into ticks, finer for earlier ones. Whole ticks are summed; only the one in which the budget
    # runs out is put in order.
    served = served.withColumn("tick", F.floor(F.col("finish") / (F.col("finish") + 1) * TICKS))
    by_tick = served.groupBy("tick").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("tick"))
    last = by_tick.select("tick", "words", so_far.alias("so_far")).where(F.col("so_far") >= budget).orderBy("tick").first()
    clock = float("inf")
    if last:
        order = Window.orderBy("finish", "mark")
        clock = (served.where(F.col("tick") == last["tick"])
                 .select("finish", (F.sum("size").over(order) + (last["so_far"] - last["words"])).alias("used"))
                 .where(F.col("used") <= budget).agg(F.max("finish")).first()[0])
        if clock is None:  # the tick's first document is already too much
            clock = last["tick"] / (TICKS - last["tick"])
    times = sum((F.coalesce((_finish(p) <= clock).cast("int"), F.lit(0)) for p in range(passes)), F.lit(0))
    return timed.select(F.col("id").alias(id_col), "mark", "size", "source_size", "target", times.alias("times"))


def mixed(docs: DataFrame, passes: int = MOST_PASSES, seed: int = 42) -> DataFrame:
    """``docs`` as the mix takes them: some rows not at all, others up to ``passes`` times.

    Rows that are equal in id, text and source are taken equally often.
    """
    plan = mix(docs, passes=passes, seed=seed).where("times > 0")
    plan = cut(plan.groupBy("doc_id", "mark").agg(F.max("times").alias("times"))).toDF("own_id", "own_mark", "own_times")
    mark = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"], docs["source"])
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(plan["own_id"]) & (mark == plan["own_mark"]))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "own_times")).alias("_pass")).drop("_pass")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
