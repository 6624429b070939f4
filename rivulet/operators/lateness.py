"""Event time, watermarks, late rows and windows that fire again for late data.

The watermark before each row comes from ``plans.watermark``: the largest
event time among all earlier rows minus the out-of-order bound. With it every
streaming decision (drop, fire, refire, late) becomes a column computed in
batch, row by row, independent of how a stream would be cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import tumble_end_seconds
from rivulet.plans.lineage import cut_if_large
from rivulet.plans.prefix import Scan, plan_buckets, running
from rivulet.plans.watermark import first_arrival_reaching, with_watermark_before


def event_time(readings: DataFrame, bound: int = 2, order: str = "seq") -> DataFrame:
    """(seq, id, rt, wm): event time from epoch seconds and the watermark before the row."""
    wm = with_watermark_before(readings.select(order, "id", "ts"), order, "ts", bound)
    return wm.select(order, "id", F.timestamp_seconds("ts").alias("rt"),
                     F.timestamp_seconds("wm_s").alias("wm"))


def _staged(readings: DataFrame, size: int, bound: int, order: str, key: str) -> DataFrame:
    base = readings.select(order, key, "ts", "temperature")
    wm = with_watermark_before(base, order, "ts", bound)
    return wm.withColumn("_end", tumble_end_seconds(F.col("ts"), size))


def late_rows(readings: DataFrame, size: int = 15, bound: int = 2, lateness: int = 60,
              order: str = "seq", key: str = "id") -> DataFrame:
    """Rows whose watermark is already at least their window's end plus the allowed lateness."""
    staged = _staged(readings, size, bound, order, key)
    late = staged.where(F.col("wm_s") >= F.col("_end") + F.lit(lateness))
    return late.select(order, key, "ts", "temperature", F.timestamp_seconds("_end").alias("window_end"),
                       F.timestamp_seconds("wm_s").alias("wm"))


def tumble_dropping_late(rows: DataFrame, size: int = 10, bound: int = 2, order: str = "seq",
                         key: str = "id") -> DataFrame:
    """Tumbling count and mean per key, dropping rows whose window already closed.

    A row is dropped when its window end is at most the watermark before it.
    Every window with a kept row is emitted once: the answer a streaming job
    with this watermark gives once its input ends.
    """
    staged = _staged(rows, size, bound, order, key)
    kept = staged.where(F.col("wm_s").isNull() | (F.col("_end") > F.col("wm_s")))
    return (kept.groupBy(key, "_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select(key, "cnt", "avg_temp", F.timestamp_seconds("_end").alias("window_end")))


def window_min_with_lateness(readings: DataFrame, size: int = 15, bound: int = 2, lateness: int = 60,
                             order: str = "seq", key: str = "id") -> DataFrame:
    """Coldest reading per key and window with allowed lateness, refirings and late rows.

    kinds:
      late    the row's watermark is at least end + lateness; it changes nothing.
      refire  a row joins a window whose end the watermark has already
              reached; the window emits again at once (trigger = that row).
      fire    the first firing of a window once the watermark reaches its
              end; trigger = the row that lifted the watermark, or null when
              the end of input closes it.
    Each firing emits the window's coldest non-null reading so far (smallest
    seq on ties), or nulls if it has none.

    Facts that make this a set of joins and aggregates: the watermark only
    grows, so the rows of a window in the first firing are exactly its kept
    rows whose watermark is below the end; the trigger is the first row (in
    arrival order) with event time at least end + bound.
    """
    plan = plan_buckets(readings, order)
    staged = with_watermark_before(readings.select(order, key, "ts", "temperature"), order, "ts", bound,
                                   plan=plan).withColumn("_end", tumble_end_seconds(F.col("ts"), size))
    staged = cut_if_large(staged, plan)
    is_late = F.coalesce(F.col("wm_s") >= F.col("_end") + F.lit(lateness), F.lit(False))
    cold = F.when(F.col("temperature").isNotNull(),
                  F.struct(F.col("temperature").alias("t"), F.col(order).alias("s"), F.col("ts").alias("ts")))
    columns = ["kind", key, "window_end", "trigger_seq", "seq", "ts", "temperature"]

    late = staged.where(is_late).select(
        F.lit("late").alias("kind"), key, F.timestamp_seconds("_end").alias("window_end"),
        F.col(order).alias("trigger_seq"), F.col(order).alias("seq"), "ts", "temperature")

    kept = staged.where(~is_late)
    refiring = F.coalesce(F.col("wm_s") >= F.col("_end"), F.lit(False))
    running_cold = running(kept.withColumn("_refire", refiring), [key, "_end"], [order],
                           [Scan("_cold", "min", cold)], plan=plan)
    refire = running_cold.where(F.col("_refire")).select(
        F.lit("refire").alias("kind"), key, F.timestamp_seconds("_end").alias("window_end"),
        F.col(order).alias("trigger_seq"), F.col("_cold.s").alias("seq"), F.col("_cold.ts").alias("ts"),
        F.col("_cold.t").alias("temperature"))

    first = (kept.where(~refiring).groupBy(key, "_end").agg(F.min(cold).alias("_cold"))
             .withColumn("_reach", F.col("_end") + F.lit(bound)))
    first = first_arrival_reaching(readings.select(order, "ts"), first, "_reach", order, "ts", name="trigger_seq")
    fire = first.select(
        F.lit("fire").alias("kind"), key, F.timestamp_seconds("_end").alias("window_end"), "trigger_seq",
        F.col("_cold.s").alias("seq"), F.col("_cold.ts").alias("ts"), F.col("_cold.t").alias("temperature"))
    return late.select(*columns).unionByName(refire.select(*columns)).unionByName(fire.select(*columns))
