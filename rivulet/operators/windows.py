"""Time windows (tumbling and sliding), window functions and count windows.

Windows are half-open ``[start, end)`` and aligned to the epoch. Tumbling
windows are computed arithmetically from the time column (no row expansion);
sliding windows use Spark's ``window`` function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.plans.prefix import trailing

MICROS = 1_000_000


def epoch_seconds_start(ts_seconds: Column, size: int) -> Column:
    """Start (epoch seconds) of the ``size``-second window holding ``ts_seconds``."""
    return F.floor(ts_seconds / F.lit(size)).cast("bigint") * F.lit(size)


def tumble_end_seconds(ts_seconds: Column, size: int) -> Column:
    return epoch_seconds_start(ts_seconds, size) + F.lit(size)


def tumble_start_ts(time: Column, size_seconds: float) -> Column:
    """Window start for a timestamp column, exact to the microsecond."""
    size = int(round(size_seconds * MICROS))
    micros = F.unix_micros(time.cast("timestamp"))
    return F.timestamp_micros(F.floor(micros / F.lit(size)).cast("bigint") * F.lit(size))


def tumble_count_avg(readings: DataFrame, size: int = 10, key: str = "id") -> DataFrame:
    """Per sensor and event-time window: rows, mean non-null temperature, window end."""
    end = tumble_end_seconds(F.col("ts"), size)
    return (readings.select(key, "temperature", end.alias("_end"))
            .groupBy(key, "_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select(key, "cnt", "avg_temp", F.timestamp_seconds("_end").alias("window_end")))


TUMBLE_COUNT_AVG_SQL = """
SELECT id, COUNT(*) AS cnt, AVG(temperature) AS avg_temp, window.end AS window_end
FROM (SELECT id, temperature, timestamp_seconds(ts) AS rt FROM {view})
GROUP BY id, window(rt, '{size} seconds')
"""


def tumble_count_avg_sql(spark, view: str, size: int = 10) -> DataFrame:
    return spark.sql(TUMBLE_COUNT_AVG_SQL.format(view=view, size=size))


def window_count(df: DataFrame, keys: list[str], time_col: str, size: float = 3.0) -> DataFrame:
    """Rows per key and tumbling window on a timestamp column."""
    start = tumble_start_ts(F.col(time_col), size)
    micros = int(round(size * MICROS))
    return (df.select(*keys, start.alias("window_start"))
            .groupBy(*keys, "window_start").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(micros)).alias("window_end"),
                    "cnt"))


def sliding_count(df: DataFrame, keys: list[str], time_col: str, size: str = "10 seconds",
                  slide: str = "5 seconds") -> DataFrame:
    """Rows per key and sliding window; a row belongs to every window containing it."""
    w = F.window(F.col(time_col).cast("timestamp"), size, slide)
    return (df.select(*keys, w.alias("_w")).groupBy(*keys, "_w").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "cnt"))


def window_apply_count(cars: DataFrame, size: float = 4.0, key: str = "car_id",
                       time_col: str = "arrived_at") -> DataFrame:
    """(key, window end in epoch ms, rows seen) per processing-time window."""
    counted = window_count(cars, [key], time_col, size)
    return counted.select(key, F.unix_millis("window_end").alias("window_end_ms"), "cnt")


def window_sum(cars: DataFrame, size: float = 3.0, key: str = "car_id", time_col: str = "arrived_at",
               order: str = "seq") -> DataFrame:
    """Speed summed per car and window; monitor and time text from the window's first row."""
    start = tumble_start_ts(F.col(time_col), size)
    micros = int(round(size * MICROS))
    first = F.min_by(F.struct("monitor_id", "time_str"), F.col(order))
    return (cars.select(key, order, "monitor_id", "time_str", "speed", start.alias("_start"))
            .groupBy(key, "_start")
            .agg(F.sum("speed").cast("bigint").alias("speed"), first.alias("_first"))
            .select(key, F.timestamp_micros(F.unix_micros("_start") + F.lit(micros)).alias("window_end"),
                    F.col("_first.monitor_id").alias("monitor_id"), F.col("_first.time_str").alias("time_str"),
                    "speed"))


def window_min(readings: DataFrame, size: int = 15, key: str = "id") -> DataFrame:
    """The coldest whole reading per sensor and window; smallest seq on ties."""
    end = tumble_end_seconds(F.col("ts"), size)
    coldest = F.min(F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts")))
    return (readings.where(F.col("temperature").isNotNull())
            .select(key, "seq", "ts", "temperature", end.alias("_end"))
            .groupBy(key, "_end").agg(coldest.alias("_m"))
            .select(key, F.timestamp_seconds("_end").alias("window_end"), F.col("_m.s").alias("seq"),
                    F.col("_m.ts").alias("ts"), F.col("_m.t").alias("temperature")))


def window_top_n(readings: DataFrame, size: int = 10, n: int = 2, key: str = "id") -> DataFrame:
    """The n highest temperatures per sensor and window as ranked rows."""
    from rivulet.operators.aggregates import top_n

    staged = readings.select(key, "seq", "temperature",
                             F.timestamp_seconds(tumble_end_seconds(F.col("ts"), size)).alias("window_end"))
    return top_n(staged, [key, "window_end"], "temperature", n)


def count_window_avg(cars: DataFrame, size: int = 10, every: int = 2, key: str = "car_id",
                     order: str = "seq") -> DataFrame:
    """On every ``every``-th row of a car, the mean speed of its last ``size`` rows (fewer at the start)."""
    return trailing(cars, [key], [order], size,
                    {"avg_speed": F.avg(F.col("speed").cast("double"))},
                    emit=lambda rank: rank % every == 0, carry_cols=[order]).select(order, key, "avg_speed")


def over_rows(readings: DataFrame, preceding: int = 2, key: str = "id") -> DataFrame:
    """Per sensor in (ts, seq) order: count and mean temperature of this row and ``preceding`` before it."""
    return trailing(readings, [key], ["ts", "seq"], preceding + 1,
                    {"cnt": F.count(F.lit(1)), "avg_temp": F.avg("temperature")},
                    carry_cols=["seq", "ts"]).select("seq", key, "ts", "cnt", "avg_temp")


OVER_ROWS_SQL = """
SELECT seq, id, ts,
       COUNT(*) OVER w AS cnt,
       AVG(temperature) OVER w AS avg_temp
FROM {view}
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

OVER_ROWS_INLINE_SQL = """
SELECT seq, id, ts,
       COUNT(*) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cnt,
       AVG(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS avg_temp
FROM {view}
"""


def over_rows_sql(spark, view: str, named_window: bool = True) -> DataFrame:
    """The SQL form: one window per key; fine for moderate keys, see ``over_rows`` for hot keys."""
    return spark.sql((OVER_ROWS_SQL if named_window else OVER_ROWS_INLINE_SQL).format(view=view))
