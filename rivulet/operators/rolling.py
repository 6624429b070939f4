"""Running per-key aggregates in arrival order: one output row per input row.

All of them are ``plans.prefix.running`` scans, so a hot key is split into
ranges of its arrival order instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_fields
from rivulet.plans.lineage import cut_if_large
from rivulet.plans.prefix import Scan, plan_buckets, running


def rolling_max(cars: DataFrame, key: str = "car_id", order: str = "seq") -> DataFrame:
    """Running maximum speed per car; monitor and time stay those of the car's first row."""
    out = running(cars, [key], [order], [
        Scan("_max", "max", F.col("speed")),
        Scan("_first", "first", F.struct("monitor_id", "time_str")),
    ])
    return out.select(order, key, F.col("_first.monitor_id").alias("monitor_id"),
                      F.col("_first.time_str").alias("time_str"), F.col("_max").alias("speed"))


def rolling_max_by(cars: DataFrame, value: str = "monitor_id", key: str = "car_id",
                   order: str = "seq") -> DataFrame:
    """Per car, the row with the largest ``value`` so far; the earliest row wins ties."""
    out = running(cars, [key], [order], [
        Scan("_best", "max", F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_seq"))),
    ])
    return out.select(order, key, F.col("_best.v").alias(value),
                      (-F.col("_best.neg_seq")).alias("best_seq"))


def rolling_reduce(cars: DataFrame, key: str = "car_id", order: str = "seq") -> DataFrame:
    """Per car: the first row's monitor, the current row's time text, the maximum speed so far."""
    out = running(cars, [key], [order], [
        Scan("_first_monitor", "first", F.col("monitor_id")),
        Scan("_max", "max", F.col("speed")),
    ])
    return out.select(order, key, F.col("_first_monitor").alias("monitor_id"), "time_str",
                      F.col("_max").alias("speed"))


def rolling_sum(df: DataFrame, keys: list[str], value: str, order: str = "seq", name: str | None = None) -> DataFrame:
    """Running keyed sum of ``value`` (column ``sum_<value>``): one output row per input row."""
    return running(df, keys, [order], [Scan(name or f"sum_{value}", "sum", F.col(value))])


def running_count(df: DataFrame, keys: list[str], order: str = "seq", name: str = "cnt") -> DataFrame:
    """Rows of the key up to and including this one (1 for a key's first row)."""
    return running(df, keys, [order], [Scan(name, "count")])


def global_running_count(df: DataFrame, order: str = "seq") -> DataFrame:
    """(seq, cnt): the position of each row in arrival order, from 1, across all keys."""
    return running_count(df, [], order).select(order, "cnt")


def words(lines: DataFrame, text_col: str = "value", sep: str = " ") -> DataFrame:
    """One row per word (split at every ``sep``, trailing empty pieces dropped) with its 0-based position."""
    extra = [c for c in lines.columns if c != text_col]
    return lines.select(*extra, F.posexplode(split_fields(F.col(text_col), sep)).alias("pos", "word"))


def running_word_count(numbered_lines: DataFrame, text_col: str = "value") -> DataFrame:
    """For each word occurrence in table order, the count of that word so far."""
    w = words(numbered_lines.select("line_no", text_col), text_col)
    return running(w, ["word"], ["line_no", "pos"], [Scan("cnt", "count")]).select("word", "cnt")


def count_avg_changelog(readings: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Retract/add changelog of the running per-sensor (count, average temperature).

    After each row the sensor's result is (rows so far, mean of non-null
    temperatures so far). A sensor's first row adds its result; every later
    row retracts the previous result and then adds the new one. n rows over
    k sensors give 2n - k changes. A retraction is emitted right before the
    addition that replaces it, and repeats the earlier addition exactly.
    """
    t = F.col("temperature")
    plan = plan_buckets(readings, order)
    sums = running(readings, [key], [order], [Scan("_cnt", "count"), Scan("_sum", "sum", t), Scan("_n", "count", t)],
                   plan=plan)
    # Results are fixed before they are looked up again: a sum made anew could differ in its last digits.
    results = cut_if_large(sums.select(order, key, F.struct(
        F.col("_cnt").alias("cnt"), F.try_divide("_sum", "_n").alias("avg_temp")).alias("_now")), plan)
    out = running(results, [key], [order], [Scan("_before", "last", F.col("_now"), inclusive=False)], plan=plan)
    add = F.struct(F.lit(True).alias("is_add"), "_now.cnt", "_now.avg_temp")
    retract = F.struct(F.lit(False).alias("is_add"), "_before.cnt", "_before.avg_temp")
    changes = F.when(F.col("_before").isNotNull(), F.array(retract, add)).otherwise(F.array(add))
    return out.select(order, key, F.explode(changes).alias("_c")).select(
        order, F.col("_c.is_add").alias("is_add"), key, F.col("_c.cnt").alias("cnt"),
        F.col("_c.avg_temp").alias("avg_temp"))
