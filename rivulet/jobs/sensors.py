"""Jobs over typed sensor readings (``readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.sqlparts import WATERMARK_CTE, seconds_ts, tumble_end
from rivulet.functions.hashing import register_scaled_hash
from rivulet.functions.text import is_valid_utf8
from rivulet.operators import aggregates, alerts, ingest, lateness, rolling, routing, udx, windows
from rivulet.session import run_dir
from rivulet.sinks.files import both_sides
from rivulet.sources.queue import on_topics
from rivulet.sources.tables import read_table
from rivulet.streaming import carried, keyed, rising, silence
from rivulet.streaming.io import read_table_stream


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def sensor_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: reading count and mean temperature (expression form; SQL form agrees)."""
    return aggregates.count_avg(readings(spark, folder))


def sensor_count_avg_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract/add changelog of the running per-sensor count and mean."""
    return rolling.count_avg_changelog(readings(spark, folder))


def sensor_udaf_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor through the (sum, count) user aggregate, which SQL can call as ``mean_of``."""
    udx.MeanAccumulator().register(spark)
    return udx.MeanAccumulator().aggregate(readings(spark, folder), ["id"], "temperature", "avg_temp")


def sensor_top2_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest temperatures of each sensor as ranked rows."""
    return aggregates.top_n(readings(spark, folder), ["id"], "temperature", 2)


def global_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of all readings in arrival order."""
    return rolling.global_running_count(readings(spark, folder))


def sensor_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of readings per sensor in arrival order."""
    return rolling.running_count(readings(spark, folder).select("seq", "id"), ["id"]).select("seq", "id", "cnt")


def temperature_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that differ by at least 10 degrees from the sensor's previous reading."""
    r = readings(spark, folder).select("seq", "id", "temperature")
    return alerts.jump_alerts(r, 10.0).select("seq", "id", "temperature", "prev_temperature")


def sensor_select_where(spark: SparkSession, folder: str) -> DataFrame:
    """(id, temperature) of sensor_1's readings, which SQL finds in the view ``sensor_readings``."""
    readings(spark, folder).createOrReplaceTempView("sensor_readings")
    return routing.select_sensor(readings(spark, folder), "sensor_1")


def sensor_named_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as the named view ``sensor_view`` (id, ts, temp), queried with SQL."""
    routing.renamed_view(readings(spark, folder), "sensor_view")
    return spark.sql("SELECT * FROM sensor_view")


def temperature_side_output(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Readings tagged ``main`` (above 30) or ``lowTemp`` (the rest), each written to its own folder below ``out``."""
    tagged = routing.side_output(readings(spark, folder).select("seq", "id", "ts", "temperature"), 30.0)
    return both_sides(tagged, out or run_dir(spark, "temperature_side_output"), "output")


def sensor_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time and the 2-second watermark before each reading."""
    return lateness.event_time(readings(spark, folder), bound=2)


def sensor_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for 15 s windows with a 2 s bound and 60 s allowed lateness."""
    return lateness.late_rows(readings(spark, folder), size=15, bound=2, lateness=60)


def sensor_window_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window with firings, refirings and late rows, each kind in a folder of its own."""
    found = lateness.window_min_with_lateness(readings(spark, folder), size=15, bound=2, lateness=60)
    return both_sides(found, run_dir(spark, "sensor_window_lateness"), "kind")


def sensor_tumble_stream(spark: SparkSession, folder: str) -> DataFrame:
    """10 s tumbling count and mean of a stream with a 2 s watermark, late rows dropped, each window appended once."""
    return carried.closed_windows(read_table_stream(spark, folder, "readings"), run_dir(spark, "sensor_tumble_stream"))


def sensor_over_rows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Moving count and mean over three readings of a stream, in event-time order, each row appended once."""
    return carried.moving_rows(read_table_stream(spark, folder, "readings"), run_dir(spark, "sensor_over_rows_stream"))


def sensor_coldest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per sensor and 15 s of a stream, corrected for 60 s; later readings as kind ``late``."""
    return carried.coldest_readings(read_table_stream(spark, folder, "readings"), run_dir(spark, "sensor_coldest_stream"))


def rising_temperature_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of a stream whose temperature has not dropped for 10 seconds after a rise, each alert once."""
    return rising.rising_alerts(read_table_stream(spark, folder, "readings"), run_dir(spark, "rising_temperature_alert_stream"))


def sensor_silence_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of a stream that have sent nothing for a minute, and when they are back."""
    return silence.silences(read_table_stream(spark, folder, "readings"), run_dir(spark, "sensor_silence_stream"))


def sensor_top2_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each sensor's two highest temperatures over a stream, as retractions and additions."""
    return keyed.top_changelog(read_table_stream(spark, folder, "readings"), run_dir(spark, "sensor_top2_changelog"))


def sensor_hourly_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sensors' hours over the typed table, the raw log and the queue, each reading once; rejects stay below ``out``."""
    messages = on_topics(read_table(spark, folder, "frames"), ["sensor"]).select(
        F.when(is_valid_utf8(F.col("value")), F.col("value").cast("string")).alias("value"), F.col("value").alias("raw"))
    log = read_table(spark, folder, "sensor_log").select("value", F.col("value").cast("binary").alias("raw"))
    parsed = both_sides(ingest.parse_epoch_lines(log.unionByName(messages)), out or run_dir(spark, "sensor_hourly_report"))
    columns = ["id", "ts", "temperature"]
    return aggregates.hourly_temperatures(readings(spark, folder).select(columns).unionByName(ingest.accepted(parsed, columns)))


def sensor_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """One temperature per sensor and minute, gaps of up to ten minutes filled in."""
    return aggregates.minute_series(readings(spark, folder))


def sensor_tumble_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s event-time window: count, mean and window end (all rows count)."""
    return windows.tumble_count_avg(readings(spark, folder), 10)


def sensor_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window."""
    return windows.window_min(readings(spark, folder), 15)


def sensor_window_top2(spark: SparkSession, folder: str) -> DataFrame:
    """Two highest temperatures per sensor and 10 s window."""
    return windows.window_top_n(readings(spark, folder), 10, 2).select("id", "window_end", "rank", "temp")


def sensor_over_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and the two before it, per sensor in event-time order."""
    return windows.over_rows(readings(spark, folder), preceding=2)


def sensor_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The id's 32-bit string hash times 23."""
    register_scaled_hash(spark)
    return udx.with_id_hash(readings(spark, folder), 23)


def sensor_lateral_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined with the pieces of its id split at underscores."""
    udx.register_split_function(spark)
    return udx.lateral_split(readings(spark, folder))


def rising_temperature_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for temperatures rising without a drop for 10 s of event time."""
    return alerts.rising_alerts(readings(spark, folder), interval=10, bound=2)


def keyed_timer_echo(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading its id length; per distinct (id, arrival ms + 1 s) one timer firing."""
    return alerts.timer_echo(readings(spark, folder), 1000)


def event_time_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time timers 10 s after each reading: registrations, deletions by the next reading, firings."""
    return alerts.event_time_timers(readings(spark, folder), delay=10, bound=2, delete_previous=True)


def processing_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with ``pt``, the wall-clock time it was processed."""
    return readings(spark, folder).withColumn("pt", F.current_timestamp())


# Each job's result stated in SQL (DuckDB, over the tables registered as views by name).

SENSOR_COUNT_AVG_SQL = """
SELECT id, count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp FROM readings GROUP BY id
"""

SENSOR_MEAN_TEMPERATURE_SQL = """
SELECT id, sum(temperature) / count(temperature) AS avg_temp FROM readings GROUP BY id
"""

SENSOR_COUNT_AVG_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, id, count(*) OVER w AS cnt, sum(temperature) OVER w AS s, count(temperature) OVER w AS n
  FROM readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), p AS (
  SELECT seq, id, cnt, s / nullif(n, 0) AS avg_temp,
         lag(s / nullif(n, 0)) OVER (PARTITION BY id ORDER BY seq) AS prev_avg
  FROM r
)
SELECT seq, true AS is_add, id, cnt::BIGINT AS cnt, avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, (cnt - 1)::BIGINT AS cnt, prev_avg AS avg_temp FROM p WHERE cnt > 1
"""

SENSOR_TOP2_SQL = """
SELECT id, rank::INTEGER AS rank, temperature AS temp FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS rank
  FROM readings WHERE temperature IS NOT NULL
) WHERE rank <= 2
"""

GLOBAL_RUNNING_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq)::BIGINT AS cnt FROM readings
"""

SENSOR_RUNNING_COUNT_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq)::BIGINT AS cnt FROM readings
"""

TEMPERATURE_JUMP_SQL = """
SELECT seq, id, temperature, prev_temperature FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
  FROM readings WHERE temperature IS NOT NULL
) WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) >= 10.0
"""

SENSOR_1_READINGS_SQL = "SELECT id, temperature FROM readings WHERE id = 'sensor_1'"

RENAMED_READINGS_SQL = "SELECT id, ts, temperature AS temp FROM readings"

TEMPERATURE_ROUTES_SQL = """
SELECT seq, id, ts, temperature, CASE WHEN temperature > 30 THEN 'main' ELSE 'lowTemp' END AS output
FROM readings
"""

EVENT_TIME_SQL = f"""
WITH {WATERMARK_CTE}
SELECT seq, id, {seconds_ts('ts')} AS rt,
       CASE WHEN wm_s IS NULL THEN NULL ELSE {seconds_ts('wm_s')} END AS wm
FROM watermarked
"""

LATE_ROWS_SQL = f"""
WITH {WATERMARK_CTE}
SELECT seq, id, ts, temperature, {seconds_ts(tumble_end('ts', 15))} AS window_end, {seconds_ts('wm_s')} AS wm
FROM watermarked WHERE wm_s >= {tumble_end('ts', 15)} + 60
"""

TUMBLE_DROPPING_LATE_SQL = f"""
WITH {WATERMARK_CTE}
SELECT id, count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp, {seconds_ts('e')} AS window_end
FROM (SELECT *, {tumble_end('ts', 10)} AS e FROM watermarked)
WHERE wm_s IS NULL OR e > wm_s
GROUP BY id, e
"""

TUMBLE_COUNT_AVG_SQL = f"""
SELECT id, count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp, {seconds_ts('e')} AS window_end
FROM (SELECT *, {tumble_end('ts', 10)} AS e FROM readings)
GROUP BY id, e
"""

WINDOW_MIN_SQL = f"""
SELECT id, {seconds_ts('e')} AS window_end, seq, ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, e ORDER BY temperature, seq) AS rn
  FROM (SELECT *, {tumble_end('ts', 15)} AS e FROM readings WHERE temperature IS NOT NULL)
) WHERE rn = 1
"""

WINDOW_TOP2_SQL = f"""
SELECT id, {seconds_ts('e')} AS window_end, rank::INTEGER AS rank, temperature AS temp FROM (
  SELECT *, row_number() OVER (PARTITION BY id, e ORDER BY temperature DESC, seq) AS rank
  FROM (SELECT *, {tumble_end('ts', 10)} AS e FROM readings WHERE temperature IS NOT NULL)
) WHERE rank <= 2
"""

MOVING_ROWS_SQL = f"""
WITH {WATERMARK_CTE}
SELECT seq, id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM watermarked WHERE wm_s IS NULL OR ts > wm_s
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

CORRECTED_COLDEST_SQL = f"""
WITH {WATERMARK_CTE}, judged AS (
  SELECT CASE WHEN wm_s >= {tumble_end('ts', 15)} + 60 THEN 'late' ELSE 'window' END AS kind, id,
         {tumble_end('ts', 15)} AS e, seq, ts, temperature FROM watermarked)
SELECT kind, id, {seconds_ts('e')} AS window_end, seq, ts, temperature FROM judged WHERE kind = 'late'
UNION ALL
SELECT kind, id, {seconds_ts('e')}, seq, ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, e ORDER BY temperature, seq) AS rn FROM judged
  WHERE kind = 'window' AND temperature IS NOT NULL AND NOT isnan(temperature)) WHERE rn = 1
"""

OVER_ROWS_SQL = """
SELECT seq, id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TIMER_ECHO_SQL = """
SELECT 'element' AS kind, seq, id, length(id)::INTEGER AS len, NULL::TIMESTAMP AS fire_time FROM readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id, NULL::INTEGER AS len,
       make_timestamp((epoch_us(arrived_at) // 1000 + 1000) * 1000) AS fire_time
FROM readings
"""

SENSOR_SILENCES_SQL = """
WITH followed AS (
  SELECT *, lead(arrived_at) OVER (PARTITION BY id ORDER BY seq) AS next_at, max(arrived_at) OVER () AS latest FROM readings
),
quiet AS (SELECT * FROM followed WHERE coalesce(next_at, latest) - arrived_at >= INTERVAL 1 MINUTE)
SELECT 'silent' AS kind, seq, id, arrived_at AS since, arrived_at + INTERVAL 1 MINUTE AS at FROM quiet
UNION ALL
SELECT 'back', seq, id, arrived_at, next_at FROM quiet WHERE next_at IS NOT NULL
"""

SENSOR_MINUTES_SQL = """
WITH real AS (SELECT DISTINCT id, ts, temperature FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
means AS (SELECT id, (floor(ts / 60))::BIGINT AS m, avg(temperature) AS mean, count(*) AS n FROM real GROUP BY id, m),
ahead AS (SELECT *, lead(m) OVER w - m AS gap, lead(mean) OVER w AS next_mean FROM means WINDOW w AS (PARTITION BY id ORDER BY m)),
steps AS (SELECT *, unnest(generate_series(0, CASE WHEN gap <= 10 THEN gap - 1 ELSE 0 END)) AS step FROM ahead)
SELECT id, make_timestamp((m + step) * 60000000) AS minute_start,
       CASE WHEN step = 0 THEN mean ELSE mean + (next_mean - mean) * step / gap END AS temperature,
       CASE WHEN step = 0 THEN n ELSE 0 END AS cnt
FROM steps
"""

SQL = {
    "sensor_minute_series": SENSOR_MINUTES_SQL,
    "sensor_silence_stream": SENSOR_SILENCES_SQL,
    "sensor_count_avg": SENSOR_COUNT_AVG_SQL,
    "sensor_udaf_avg": SENSOR_MEAN_TEMPERATURE_SQL,
    "sensor_count_avg_changelog": SENSOR_COUNT_AVG_CHANGELOG_SQL,
    "sensor_top2_temperature": SENSOR_TOP2_SQL,
    "global_running_count": GLOBAL_RUNNING_COUNT_SQL,
    "sensor_running_count": SENSOR_RUNNING_COUNT_SQL,
    "temperature_jump_alert": TEMPERATURE_JUMP_SQL,
    "sensor_select_where": SENSOR_1_READINGS_SQL,
    "sensor_named_view_query": RENAMED_READINGS_SQL,
    "temperature_side_output": TEMPERATURE_ROUTES_SQL,
    "sensor_event_time": EVENT_TIME_SQL,
    "sensor_late_rows": LATE_ROWS_SQL,
    "sensor_tumble_stream": TUMBLE_DROPPING_LATE_SQL,
    "sensor_tumble_count_avg": TUMBLE_COUNT_AVG_SQL,
    "sensor_window_min": WINDOW_MIN_SQL,
    "sensor_window_top2": WINDOW_TOP2_SQL,
    "sensor_over_rows": OVER_ROWS_SQL,
    "sensor_over_rows_stream": MOVING_ROWS_SQL,
    "sensor_coldest_stream": CORRECTED_COLDEST_SQL,
    "sensor_count_resume": SENSOR_COUNT_AVG_SQL,
    "keyed_timer_echo": TIMER_ECHO_SQL,
}
