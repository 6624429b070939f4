"""Jobs over typed car speed records (``car_passes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.sqlparts import TRAFFIC_CTE, is_int, is_long
from rivulet.operators import aggregates, journeys, rolling, routing, udx, windows
from rivulet.session import run_dir
from rivulet.sinks.files import both_sides, run_folder
from rivulet.sources.queue import on_topics
from rivulet.sources.tables import read_table
from rivulet.streaming import keyed
from rivulet.streaming.io import read_table_stream


def cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_passes")


def car_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of a stream of car passes, each closed after 30 minutes without its car."""
    return keyed.closed_trips(read_table_stream(spark, folder, "car_passes"), run_dir(spark, "car_trip_stream"))


def car_rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_max(cars(spark, folder))


def car_rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_max_by(cars(spark, folder), "monitor_id")


def car_rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_reduce(cars(spark, folder))


def car_speed_pair(spark: SparkSession, folder: str) -> DataFrame:
    return routing.speed_pairs(cars(spark, folder))


def car_speed_split(spark: SparkSession, folder: str) -> DataFrame:
    return routing.split_by_speed(cars(spark, folder), 60, ("high", "low"))


def car_speed_union(spark: SparkSession, folder: str) -> DataFrame:
    return routing.speed_union(cars(spark, folder), 50)


def car_speed_connect_status(spark: SparkSession, folder: str) -> DataFrame:
    return routing.connect_status(cars(spark, folder), 50)


def car_split_window_count(spark: SparkSession, folder: str) -> DataFrame:
    tagged = routing.tag_routes(cars(spark, folder), F.col("speed") > 60, "high", "low")
    return windows.window_count(tagged, ["route"], "arrived_at", 3.0)


def car_window_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_count(cars(spark, folder), ["car_id"], "arrived_at", 3.0)


def car_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_apply_count(cars(spark, folder), 4.0)


def car_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sum(cars(spark, folder), 3.0)


def car_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_count(cars(spark, folder), ["car_id"], "arrived_at", "10 seconds", "5 seconds")


def car_count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    return windows.count_window_avg(cars(spark, folder), 10, 2)


def car_rich_map_subtask(spark: SparkSession, folder: str) -> DataFrame:
    """Which parallel task handled each record; every task logs when it starts and how many records it has mapped."""
    return udx.with_subtask(cars(spark, folder), setup=udx.open_count, teardown=udx.log_count)


def window_custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per car and 3 s arrival-time window: count, mean and maximum speed via a mergeable aggregate."""
    staged = cars(spark, folder).select("car_id", "speed",
                                        windows.tumble_start_ts(F.col("arrived_at"), 3.0).alias("window_start"))
    out = udx.aggregate_mergeable(staged, ["car_id", "window_start"], udx.SpeedStats())
    return out.select("car_id", "window_start",
                      (F.col("window_start") + F.expr("INTERVAL 3 SECONDS")).alias("window_end"),
                      "cnt", "avg_speed", "max_speed")


def labelled_console_print(spark: SparkSession, folder: str) -> DataFrame:
    """Print car records as labelled lines (``high> ...`` / ``low> ...``) where their tasks run; returns the lines."""
    tagged = routing.tag_routes(cars(spark, folder), F.col("speed") > 60, "high", "low")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null"))
              for c in ("seq", "monitor_id", "car_id", "time_str", "speed")]
    lines = tagged.select("route", F.concat(F.col("route"), F.lit("> "), F.concat_ws(",", *fields)).alias("line"))
    routing.print_rows(lines)
    return lines


def monitor_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Camera report: per monitor and pass hour, passes, distinct read plates and the unread share."""
    return aggregates.monitor_hourly_traffic(cars(spark, folder))


def car_pass_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Camera passes of the typed table, the raw export and the queue as one table below ``out``, each pass once.

    ``out`` also keeps the rows, lines and records that are no passes.
    """
    out = out or run_dir(spark, "car_pass_history")
    feeds = journeys.passes_of_feeds(cars(spark, folder), read_table(spark, folder, "camera_export"),
                                     on_topics(read_table(spark, folder, "frames"), ["traffic"]))
    history = run_folder(f"{out}/history")
    journeys.pass_history(both_sides(feeds, f"{out}/feeds")).write.parquet(history)
    return spark.read.parquet(history)


def cloned_plate_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Plates seen at two cameras within 10 seconds, which one car cannot do."""
    return journeys.cloned_plates(cars(spark, folder), 10)


def monitor_flow(spark: SparkSession, folder: str) -> DataFrame:
    """From which camera to which cars drive next, how many, how long and with what share."""
    return journeys.monitor_flow(cars(spark, folder))


# Each job's result stated in SQL (DuckDB, over the tables registered as views by name).

CAR_ROLLING_MAX_SQL = """
SELECT seq, car_id, first_value(monitor_id) OVER w AS monitor_id, first_value(time_str) OVER w AS time_str,
       max(speed) OVER w AS speed
FROM car_passes
WINDOW w AS (PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CAR_ROLLING_MAX_BY_SQL = """
SELECT seq, car_id, best.m AS monitor_id, -best.n AS best_seq FROM (
  SELECT seq, car_id, max({'m': monitor_id, 'n': -seq}) OVER (
      PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM car_passes)
"""

CAR_ROLLING_REDUCE_SQL = """
SELECT seq, car_id, first_value(monitor_id) OVER w AS monitor_id, time_str, max(speed) OVER w AS speed
FROM car_passes
WINDOW w AS (PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CAR_SPEED_PAIR_SQL = "SELECT car_id, speed::VARCHAR AS speed FROM car_passes"

CAR_SPEED_ROUTES_SQL = """
SELECT seq, monitor_id, car_id, time_str, speed, timezone('UTC', arrived_at) AS arrived_at,
       CASE WHEN speed > 60 THEN 'high' ELSE 'low' END AS route
FROM car_passes
"""

CAR_SPEED_UNION_SQL = """
WITH low AS (SELECT car_id, speed::VARCHAR AS speed FROM car_passes WHERE NOT speed > 50),
     high AS (SELECT car_id, speed::VARCHAR AS speed FROM car_passes WHERE speed > 50)
SELECT * FROM low UNION ALL SELECT * FROM high UNION ALL (SELECT * FROM low UNION ALL SELECT * FROM high)
"""

CAR_SPEED_STATUS_SQL = """
SELECT car_id, speed, CASE WHEN speed > 50 THEN 'high speed warning' ELSE 'normal' END AS status FROM car_passes
"""

ROUTE_WINDOW_COUNT_SQL = """
SELECT CASE WHEN speed > 60 THEN 'high' ELSE 'low' END AS route,
       make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end, count(*)::BIGINT AS cnt
FROM (SELECT *, (floor(epoch_us(arrived_at) / 3000000) * 3000000)::BIGINT AS s FROM car_passes)
GROUP BY 1, s
"""

CAR_WINDOW_COUNT_SQL = """
SELECT car_id, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(*)::BIGINT AS cnt
FROM (SELECT *, (floor(epoch_us(arrived_at) / 3000000) * 3000000)::BIGINT AS s FROM car_passes)
GROUP BY car_id, s
"""

CAR_WINDOW_APPLY_SQL = """
SELECT car_id, ((s + 4000000) / 1000)::BIGINT AS window_end_ms, count(*)::BIGINT AS cnt
FROM (SELECT *, (floor(epoch_us(arrived_at) / 4000000) * 4000000)::BIGINT AS s FROM car_passes)
GROUP BY car_id, s
"""

CAR_WINDOW_SUM_SQL = """
SELECT car_id, make_timestamp(s + 3000000) AS window_end, arg_min(monitor_id, seq) AS monitor_id,
       arg_min(time_str, seq) AS time_str, sum(speed)::BIGINT AS speed
FROM (SELECT *, (floor(epoch_us(arrived_at) / 3000000) * 3000000)::BIGINT AS s FROM car_passes)
GROUP BY car_id, s
"""

CAR_WINDOW_SLIDING_SQL = """
SELECT car_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*)::BIGINT AS cnt
FROM (
  SELECT car_id, (floor(epoch_us(arrived_at) / 5000000) * 5000000)::BIGINT AS s FROM car_passes
  UNION ALL
  SELECT car_id, (floor(epoch_us(arrived_at) / 5000000) * 5000000 - 5000000)::BIGINT AS s FROM car_passes
)
GROUP BY car_id, s
"""

CAR_COUNT_WINDOW_AVG_SQL = """
SELECT seq, car_id, avg_speed FROM (
  SELECT seq, car_id, row_number() OVER (PARTITION BY car_id ORDER BY seq) AS k,
         avg(speed) OVER (PARTITION BY car_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_speed
  FROM car_passes
) WHERE k % 2 = 0
"""

SPEED_STATS_WINDOW_SQL = """
SELECT car_id, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(speed)::BIGINT AS cnt, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM (SELECT *, (floor(epoch_us(arrived_at) / 3000000) * 3000000)::BIGINT AS s FROM car_passes)
GROUP BY car_id, s
"""

MONITOR_HOURLY_TRAFFIC_SQL = r"""
WITH passes AS (SELECT DISTINCT monitor_id, car_id, time_str, speed FROM car_passes),
timed AS (
  SELECT monitor_id, car_id,
         date_trunc('hour', CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                 THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END) AS hour
  FROM (SELECT *, regexp_replace(replace(time_str, '/', '-'), '\.0$', '') AS t FROM passes))
SELECT monitor_id, hour, count(*)::BIGINT AS passes,
       (count(DISTINCT car_id) FILTER (WHERE car_id <> '00000000'))::BIGINT AS cars,
       (count(*) FILTER (WHERE car_id = '00000000'))::BIGINT AS unread_passes,
       (count(*) FILTER (WHERE car_id = '00000000'))::DOUBLE / count(*) AS unread_share
FROM timed GROUP BY monitor_id, hour
"""

_DATED_PASSES = """
WITH passes AS (
  SELECT DISTINCT car_id, monitor_id, try_strptime(time_str, '%Y-%m-%d %H:%M:%S') AS t FROM car_passes
  WHERE car_id <> '00000000' AND regexp_full_match(time_str, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(time_str, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

CLONED_PLATES_SQL = f"""{_DATED_PASSES}
SELECT a.car_id, a.monitor_id AS first_monitor, a.t AS first_time, b.monitor_id AS second_monitor, b.t AS second_time
FROM passes a JOIN passes b ON a.car_id = b.car_id AND a.monitor_id <> b.monitor_id
 AND (b.t > a.t OR b.t = a.t AND b.monitor_id > a.monitor_id) AND b.t <= a.t + INTERVAL 10 SECOND
"""

MONITOR_FLOW_SQL = f"""{_DATED_PASSES}, moves AS (
  SELECT * FROM (SELECT car_id, monitor_id AS a, t, lead(monitor_id) OVER w AS b, lead(t) OVER w AS t2
                 FROM passes WINDOW w AS (PARTITION BY car_id ORDER BY t, monitor_id)) WHERE a <> b)
SELECT a AS from_monitor, b AS to_monitor, count(*) AS moves, count(DISTINCT car_id) AS cars,
       avg(epoch(t2) - epoch(t)) AS avg_seconds, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
FROM moves GROUP BY a, b
"""

_REAL_TIME = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"

CAR_PASS_HISTORY_SQL = f"""
WITH {TRAFFIC_CTE},
export_fields AS (SELECT string_split(replace(value, chr(39), ''), ',') AS f FROM camera_export),
feeds AS (
  SELECT 'table' AS feed, monitor_id, car_id, time_str, speed FROM car_passes
  UNION ALL
  SELECT 'export', TRY_CAST(f[1] AS BIGINT), f[3], f[5], TRY_CAST(f[7] AS INTEGER) FROM export_fields
  WHERE len(f) >= 7 AND {is_long('f[1]')} AND {is_int('f[7]')}
  UNION ALL
  SELECT 'queue', monitor_id, car_id, time_str, speed FROM traffic_valid
)
SELECT monitor_id, car_id, try_strptime(time_str, '%Y-%m-%d %H:%M:%S') AS passed_at, speed, bool_or(feed = 'table') AS in_table,
       bool_or(feed = 'export') AS in_export, bool_or(feed = 'queue') AS in_queue
FROM feeds WHERE {_REAL_TIME.format('time_str')} AND try_strptime(time_str, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

SQL = {
    "car_pass_history": CAR_PASS_HISTORY_SQL,
    "cloned_plate_alert": CLONED_PLATES_SQL,
    "monitor_flow": MONITOR_FLOW_SQL,
    "car_rolling_max": CAR_ROLLING_MAX_SQL,
    "car_rolling_max_by": CAR_ROLLING_MAX_BY_SQL,
    "car_rolling_reduce": CAR_ROLLING_REDUCE_SQL,
    "car_speed_pair": CAR_SPEED_PAIR_SQL,
    "car_speed_split": CAR_SPEED_ROUTES_SQL,
    "car_speed_union": CAR_SPEED_UNION_SQL,
    "car_speed_connect_status": CAR_SPEED_STATUS_SQL,
    "car_split_window_count": ROUTE_WINDOW_COUNT_SQL,
    "car_window_count": CAR_WINDOW_COUNT_SQL,
    "car_window_apply": CAR_WINDOW_APPLY_SQL,
    "car_window_sum": CAR_WINDOW_SUM_SQL,
    "car_window_sliding": CAR_WINDOW_SLIDING_SQL,
    "car_count_window_avg": CAR_COUNT_WINDOW_AVG_SQL,
    "window_custom_aggregate": SPEED_STATS_WINDOW_SQL,
    "monitor_hourly_traffic": MONITOR_HOURLY_TRAFFIC_SQL,
}
