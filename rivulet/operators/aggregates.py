"""Grouped aggregates: word counts, per-sensor statistics, top-n and camera traffic reports.

All use Spark's two-phase aggregation (partial aggregate before the
shuffle), so a hot key only sends one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.rolling import words


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, cnt) over all lines; words split at every single space."""
    return words(lines.select(text_col), text_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def count_avg(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per sensor: rows (nulls included) and the mean of non-null temperatures."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"),
                                     F.avg("temperature").alias("avg_temp"))


COUNT_AVG_SQL = """
SELECT id, COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM {view}
GROUP BY id
"""


def count_avg_sql(spark: SparkSession, view: str) -> DataFrame:
    return spark.sql(COUNT_AVG_SQL.format(view=view))


def top_n(df: DataFrame, keys: list[str], value: str = "temperature", n: int = 2,
          tiebreak: str | None = "seq", value_name: str = "temp") -> DataFrame:
    """The n largest non-null values per key as ranked rows (rank 1..n).

    Equal values take separate ranks. Planned as a window with a row limit,
    which Spark applies before and after the shuffle (WindowGroupLimit), so
    a hot key contributes at most n rows per map task.
    """
    order = [F.col(value).desc()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    spec = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.where(F.col(value).isNotNull()).select(*keys, value, *([tiebreak] if tiebreak else []),
                                                       F.row_number().over(spec).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(*keys, F.col("rank").cast("int").alias("rank"),
                                                   F.col(value).alias(value_name))


def top_n_single_slot(df: DataFrame, keys: list[str], value: str = "temperature",
                      floor: float = 0.0) -> DataFrame:
    """One row per key: the larger of ``floor`` and the key's maximum value.

    This is what a top-n accumulator with a single slot seeded with
    ``floor`` emits.
    """
    return df.groupBy(*keys).agg(F.greatest(F.lit(floor), F.max(value)).alias("temp"))


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Per id and UTC hour: distinct readings, those without a temperature, and the lowest, mean and highest one."""
    real = F.when(~F.isnan("temperature"), F.col("temperature")).alias("temperature")
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("hour_start")
    return (readings.where(F.col("ts").isNotNull()).select("id", "ts", real).distinct().groupBy("id", hour)
            .agg(F.count("*").alias("cnt"), F.count(F.when(F.col("temperature").isNull(), 1)).alias("missing"),
                 F.min("temperature").alias("min_temp"), F.avg("temperature").alias("avg_temp"),
                 F.max("temperature").alias("max_temp")))


def minute_series(readings: DataFrame, max_gap: int = 10) -> DataFrame:
    """(id, minute_start, temperature, cnt): one temperature per sensor and minute, re-sent copies counted once.

    A minute with readings has their mean. Between two such minutes at most ``max_gap`` minutes apart, the others lie on
    the straight line between them, with ``cnt`` 0. The window runs over one row per sensor and minute, so a busy sensor
    is no larger than others.
    """
    real = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature") & F.col("ts").isNotNull())
    minute = F.floor(F.col("ts") / 60).alias("minute")
    means = (real.select("id", "ts", "temperature").distinct().groupBy("id", minute)
             .agg(F.avg("temperature").alias("mean"), F.count("*").alias("n")))
    following = F.lead(F.struct("minute", "mean")).over(Window.partitionBy("id").orderBy("minute"))
    gap = F.col("next.minute") - F.col("minute")
    steps = F.when(gap <= max_gap, F.sequence(F.lit(0).cast("bigint"), gap - 1)).otherwise(F.array(F.lit(0).cast("bigint")))
    rows = means.withColumn("next", following).select("*", F.explode(steps).alias("step"))
    between = F.col("mean") + (F.col("next.mean") - F.col("mean")) * F.col("step") / gap
    return rows.select("id", F.timestamp_seconds((F.col("minute") + F.col("step")) * 60).alias("minute_start"),
                       F.when(F.col("step") == 0, F.col("mean")).otherwise(between).alias("temperature"),
                       F.when(F.col("step") == 0, F.col("n")).otherwise(0).alias("cnt"))


# Plate text a camera records when it could not read the plate.
UNREAD_PLATE = "00000000"
# Pass-time text once '/' date separators and a trailing '.0' are normalized away.
PASS_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def pass_time(time_str: Column) -> Column:
    """Pass time from its text: ``yyyy-MM-dd HH:mm:ss``, also written with ``/``
    between date parts or with a trailing ``.0``; null when there is no clock
    part or no text."""
    text = F.regexp_replace(F.regexp_replace(time_str, "/", "-"), r"\.0$", "")
    return F.when(text.rlike(PASS_TIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def monitor_hourly_traffic(passes: DataFrame, unread: str = UNREAD_PLATE) -> DataFrame:
    """Per monitor and hour of pass time: passes, distinct read plates, unread passes and their share.

    A re-sent copy of a pass (same monitor, plate, time text and speed)
    counts once. Passes whose time has no clock part fall in a null hour.
    Planned as three aggregations, each combined map-side: one pass per
    distinct record, one row per (monitor, hour, plate), one per (monitor,
    hour). Neither a busy camera nor the unread plate gathers in one task.
    """
    distinct = passes.select("monitor_id", "car_id", "time_str", "speed").distinct()
    hourly = distinct.select("monitor_id", "car_id",
                             F.date_trunc("hour", pass_time(F.col("time_str"))).alias("hour"))
    per_plate = hourly.groupBy("monitor_id", "hour", "car_id").agg(F.count(F.lit(1)).alias("_n"))
    is_unread = F.col("car_id") == F.lit(unread)
    counts = per_plate.groupBy("monitor_id", "hour").agg(
        F.sum("_n").alias("passes"),
        F.count(F.when(~is_unread, F.lit(1))).alias("cars"),
        F.coalesce(F.sum(F.when(is_unread, F.col("_n"))), F.lit(0).cast("bigint")).alias("unread_passes"))
    return counts.withColumn("unread_share", F.col("unread_passes") / F.col("passes"))
