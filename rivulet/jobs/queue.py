"""Jobs over message-queue records (``frames``, in the queue source schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import long_text
from rivulet.jobs.sqlparts import SENSOR_TOPIC_CTE, TRAFFIC_CTE, seconds_ts, tumble_end
from rivulet.operators import ingest, windows
from rivulet.operators.udx import SpeedPercentile
from rivulet.plans.prefix import Scan, running
from rivulet.sinks import queue as queue_sink
from rivulet.sinks import upserts
from rivulet.session import run_dir
from rivulet.sinks.files import both_sides
from rivulet.sources import queue
from rivulet.sources.tables import read_table
from rivulet.streaming import keyed
from rivulet.streaming import traffic as live_traffic
from rivulet.streaming.io import read_table_stream


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frames")


def kafka_value_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return queue.decode_values(records(spark, folder))


def kafka_key_value_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return queue.decode_key_values(records(spark, folder))


def kafka_metadata_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return queue.decode_with_metadata(records(spark, folder))


def kafka_copy_topic(spark: SparkSession, folder: str) -> DataFrame:
    return queue_sink.copy_messages(records(spark, folder), "sink")


def traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_car_messages(queue.on_topics(records(spark, folder), ["traffic"]))


def traffic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of the traffic topic; all, accepted and rejected, stay in the shared folder, each by themselves."""
    return both_sides(traffic(spark, folder), run_dir(spark, "traffic_messages")).where("valid")


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records of the sensor topic; accepted and rejected ones stay in the shared folder, each by themselves."""
    parsed = ingest.parse_sensor_messages(queue.on_topics(records(spark, folder), ["sensor"]))
    return both_sides(parsed, run_dir(spark, "sensor_messages"))


def car_line_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed car messages of the traffic topic, written below ``out`` beside the rejected records."""
    return ingest.accepted(both_sides(traffic(spark, folder), out or run_dir(spark, "car_line_ingest")),
                           ["monitor_id", "car_id", "time_str", "speed", "partition", "offset"])


def car_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic records that are not valid car messages: partition, offset and raw bytes."""
    return ingest.quarantined(traffic(spark, folder), ["partition", "offset", "value"])


def kafka_sensor_csv_table(spark: SparkSession, folder: str, view: str = "sensor_topic") -> DataFrame:
    table = ingest.accepted(sensor_messages(spark, folder), ["id", "ts", "temperature"])
    table.createOrReplaceTempView(view)
    return spark.table(view)


def kafka_sensor_filter_relay(spark: SparkSession, folder: str) -> DataFrame:
    valid = ingest.accepted(sensor_messages(spark, folder), ["id", "temperature"])
    picked = valid.where(F.col("id") == "sensor_6")
    return queue_sink.csv_messages(picked, ["id", "temperature"])


def kafka_sensor_tumble(spark: SparkSession, folder: str) -> DataFrame:
    valid = ingest.accepted(sensor_messages(spark, folder), ["id", "ts", "temperature"])
    return windows.tumble_count_avg(valid, 10)


def traffic_frames_window_count(spark: SparkSession, folder: str) -> DataFrame:
    valid = traffic_messages(spark, folder)
    return windows.window_count(valid, ["car_id"], "timestamp", 3.0)


def _distinct_cars(spark: SparkSession, folder: str) -> DataFrame:
    return queue.distinct_records(traffic_messages(spark, folder))


def traffic_frames_rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum speed per car over distinct traffic records in (time, partition, offset) order."""
    distinct = _distinct_cars(spark, folder)
    staged = distinct.select("partition", "offset", "car_id", "monitor_id", "time_str", "speed",
                             F.unix_micros("timestamp").alias("_t"))
    out = running(staged, ["car_id"], ["_t", "partition", "offset"], [
        Scan("_max", "max", F.col("speed")),
        Scan("_first", "first", F.struct("monitor_id", "time_str")),
    ])
    return out.select("partition", "offset", "car_id", F.col("_first.monitor_id").alias("monitor_id"),
                      F.col("_first.time_str").alias("time_str"), F.col("_max").alias("speed"))


def traffic_recent_speed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed of a car's last ten messages on every second one, from the traffic topic read as a stream."""
    stream = queue.on_topics(read_table_stream(spark, folder, "frames"), ["traffic"])
    return keyed.recent_speeds(stream, run_dir(spark, "traffic_recent_speed_stream"))


def car_last_seen_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when each car was last seen, from the traffic topic read as a stream; old records never win."""
    stream = queue.on_topics(read_table_stream(spark, folder, "frames"), ["traffic"])
    return live_traffic.last_seen(stream, run_dir(spark, "car_last_seen_stream"))


def monitor_v85_stream(spark: SparkSession, folder: str, share: str = "0.85") -> DataFrame:
    """The speed that ``share`` of each camera's passes of a quarter of an hour don't exceed, from the topic as a stream."""
    stream = queue.on_topics(read_table_stream(spark, folder, "frames"), ["traffic"])
    return live_traffic.window_aggregates(stream, run_dir(spark, "monitor_v85_stream"), SpeedPercentile(share))


def _latest_speeds(spark: SparkSession, folder: str) -> DataFrame:
    distinct = _distinct_cars(spark, folder)
    return upserts.latest_per_key(distinct, "car_id", "speed", ["timestamp", "partition", "offset"])


def car_speed_jdbc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The speed board after merging each car's latest speed from the traffic topic."""
    return upserts.merge_into(read_table(spark, folder, "speed_board"), _latest_speeds(spark, folder),
                              "car_id", "speed")


def car_speed_hash_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the hash ``sensor_speed``: car id -> latest speed as text."""
    return upserts.hash_entries(_latest_speeds(spark, folder), "car_id", "speed", "sensor_speed")


def car_speed_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """One all-string document per valid traffic record delivered, for index ``sensor``."""
    valid = traffic_messages(spark, folder).withColumn("speed", long_text(F.col("speed")))
    return upserts.search_documents(valid, "sensor", {"id": "car_id", "speed": "speed", "ts": "time_str"})



# Each job's result stated in SQL (DuckDB, over the tables registered as views by name).

CAR_MESSAGES_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT monitor_id, car_id, time_str, speed, "partition", "offset" FROM traffic_valid
"""

SENSOR_TOPIC_TABLE_SQL = f"WITH {SENSOR_TOPIC_CTE} SELECT id, ts, temperature FROM sensor_msg_valid"

SENSOR_6_RELAY_SQL = f"""
WITH {SENSOR_TOPIC_CTE}
SELECT id, temperature, id || ',' || temperature::VARCHAR AS value FROM sensor_msg_valid WHERE id = 'sensor_6'
"""

SENSOR_TOPIC_TUMBLE_SQL = f"""
WITH {SENSOR_TOPIC_CTE}
SELECT id, count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp, {seconds_ts('e')} AS window_end
FROM (SELECT *, {tumble_end('ts', 10)} AS e FROM sensor_msg_valid)
GROUP BY id, e
"""

TRAFFIC_WINDOW_COUNT_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT car_id, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(*)::BIGINT AS cnt
FROM (SELECT *, (floor(epoch_us("timestamp") / 3000000) * 3000000)::BIGINT AS s FROM traffic_valid)
GROUP BY car_id, s
"""

_DISTINCT_TRAFFIC = """
distinct_traffic AS (
  SELECT * FROM traffic_valid QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

TRAFFIC_ROLLING_MAX_SQL = f"""
WITH {TRAFFIC_CTE}, {_DISTINCT_TRAFFIC}
SELECT "partition", "offset", car_id, first_value(monitor_id) OVER w AS monitor_id,
       first_value(time_str) OVER w AS time_str, max(speed) OVER w AS speed
FROM distinct_traffic
WINDOW w AS (PARTITION BY car_id ORDER BY "timestamp", "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_LATEST_SPEEDS = """
latest AS (
  SELECT car_id, max({'t': "timestamp", 'p': "partition", 'o': "offset", 's': speed}).s AS speed
  FROM distinct_traffic GROUP BY car_id
)"""

TRAFFIC_SPEED_BOARD_SQL = f"""
WITH {TRAFFIC_CTE}, {_DISTINCT_TRAFFIC}, {_LATEST_SPEEDS}
SELECT b.car_id, CASE WHEN l.car_id IS NOT NULL THEN l.speed::DOUBLE ELSE b.speed END AS speed
FROM speed_board b LEFT JOIN latest l ON b.car_id = l.car_id
UNION ALL
SELECT l.car_id, l.speed::DOUBLE FROM latest l WHERE l.car_id NOT IN (SELECT car_id FROM speed_board)
"""

TRAFFIC_SPEED_HASH_SQL = f"""
WITH {TRAFFIC_CTE}, {_DISTINCT_TRAFFIC}, {_LATEST_SPEEDS}
SELECT 'sensor_speed' AS hash, car_id AS field, speed::VARCHAR AS value FROM latest
"""

TRAFFIC_DOCUMENTS_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT 'sensor' AS "index", car_id AS id, speed::VARCHAR AS speed, time_str AS ts FROM traffic_valid
"""

_TIMED_PASSES = f"""
WITH {TRAFFIC_CTE}, {_DISTINCT_TRAFFIC},
timed AS (
  SELECT *, try_strptime(time_str, '%Y-%m-%d %H:%M:%S') AS passed_at FROM distinct_traffic
  WHERE regexp_full_match(time_str, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)"""

CAR_LAST_SEEN_SQL = f"""
{_TIMED_PASSES}
SELECT car_id, monitor_id, passed_at, speed, "partition", "offset" FROM timed
WHERE passed_at IS NOT NULL AND car_id <> '00000000'
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY passed_at DESC, "partition" DESC, "offset" DESC) = 1
"""

MONITOR_V85_SQL = f"""
{_TIMED_PASSES},
ranked AS (
  SELECT monitor_id, time_bucket(INTERVAL 15 MINUTE, passed_at, TIMESTAMP '1970-01-01') AS window_start, speed,
         count(*) OVER (PARTITION BY monitor_id, window_start) AS cnt,
         count(*) OVER (PARTITION BY monitor_id, window_start ORDER BY speed) AS slower
  FROM timed WHERE passed_at IS NOT NULL
)
SELECT monitor_id, window_start, count(*) AS cnt, avg(speed) AS avg_speed,
       min(CASE WHEN slower * 20 >= cnt * 17 THEN speed END) AS v85
FROM ranked GROUP BY monitor_id, window_start
"""

CAR_QUARANTINE_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT "partition", "offset", value FROM frames f WHERE topic = 'traffic'
  AND NOT EXISTS (SELECT 1 FROM traffic_valid v WHERE v.topic = f.topic AND v."partition" = f."partition"
                  AND v."offset" = f."offset")
"""

SQL = {
    "car_last_seen_stream": CAR_LAST_SEEN_SQL,
    "monitor_v85_stream": MONITOR_V85_SQL,
    "car_line_quarantine": CAR_QUARANTINE_SQL,
    "car_line_ingest": CAR_MESSAGES_SQL,
    "kafka_sensor_csv_table": SENSOR_TOPIC_TABLE_SQL,
    "kafka_sensor_filter_relay": SENSOR_6_RELAY_SQL,
    "kafka_sensor_tumble": SENSOR_TOPIC_TUMBLE_SQL,
    "traffic_frames_window_count": TRAFFIC_WINDOW_COUNT_SQL,
    "traffic_frames_rolling_max": TRAFFIC_ROLLING_MAX_SQL,
    "car_speed_jdbc_upsert": TRAFFIC_SPEED_BOARD_SQL,
    "car_speed_hash_upsert": TRAFFIC_SPEED_HASH_SQL,
    "car_speed_search_index": TRAFFIC_DOCUMENTS_SQL,
}
