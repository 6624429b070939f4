"""Jobs over raw text tables: ``text_lines``, ``sensor_log`` and ``camera_export``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_fields
from rivulet.jobs.sqlparts import SENSOR_LINES_CTE, is_decimal, is_int, is_long, split_dropping_trailing
from rivulet.operators import aggregates, alerts, ingest, lateness, rolling
from rivulet.session import run_dir
from rivulet.sinks import files, upserts
from rivulet.sources.tables import read_lines, read_table


class MalformedInputError(ValueError):
    """Raised when a fail-fast reader meets a malformed line."""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.word_count(read_table(spark, folder, "text_lines"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.running_word_count(read_lines(spark, folder, "text_lines"))


def line_token_count(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "text_lines")
    return lines.select("value", F.size(split_fields(F.col("value"), " ")).cast("int").alias("n_tokens"))


def line_field_explode(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "sensor_log")
    exploded = lines.select(F.posexplode(split_fields(F.col("value"), ",")).alias("p", "field"))
    return exploded.select("field", (F.col("p") + 1).cast("int").alias("pos"))


def line_suffix_filter(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_log").where(F.col("value").endswith("0"))


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_sensor_lines(read_table(spark, folder, "sensor_log"))


def sensor_line_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings from raw sensor lines, written below ``out`` beside the rejected lines."""
    kept = files.both_sides(sensor_lines(spark, folder), out or run_dir(spark, "sensor_line_ingest"))
    return ingest.accepted(kept, ["id", "ts", "temperature"])


def sensor_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor lines that are not valid readings, with their text as written."""
    return ingest.quarantined(sensor_lines(spark, folder), ["value"])


def sensor_csv_table(spark: SparkSession, folder: str, view: str = "sensor_csv") -> DataFrame:
    """Headerless sensor CSV as the named table ``view``; fails on the first malformed line."""
    lines = read_table(spark, folder, "sensor_log")
    bad = ingest.csv_table_violations(lines).limit(1).collect()
    if bad:
        raise MalformedInputError(f"malformed CSV line: {bad[0]['value']!r}")
    table = ingest.typed_csv_rows(lines)
    table.createOrReplaceTempView(view)
    return spark.table(view)


def sensor_csv_filter_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """sensor_6's valid readings appended as headerless CSV to the folder ``out``, read back; all lines are kept by side."""
    rows = files.both_sides(sensor_lines(spark, folder), run_dir(spark, "sensor_csv_export_lines"))
    picked = ingest.accepted(rows, ["id", "temperature"]).where(F.col("id") == "sensor_6")
    own = files.append_csv(picked, out or run_dir(spark, "sensor_csv_export"))
    return spark.read.schema("id string, temperature double").csv(own)


def sensor_log_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps of at least 10 degrees between consecutive valid lines of a sensor, in line order; rejected lines are kept."""
    parsed = files.both_sides(ingest.parse_sensor_lines(read_lines(spark, folder, "sensor_log")), run_dir(spark, "sensor_log_jumps"))
    valid = ingest.accepted(parsed, ["line_no", "id", "temperature"])
    return alerts.jump_alerts(valid, 10.0, order="line_no").select("id", "temperature", "prev_temperature")


def sensor_log_tumble_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to 10 s tumbling count/mean with a 2 s watermark, as insert-only changes.

    Lines whose time has more than ten digits are no readings: they are kept aside and don't move the watermark.
    """
    lines = ingest.parse_epoch_lines(read_lines(spark, folder, "sensor_log"), negative=True)
    parsed = files.both_sides(lines, run_dir(spark, "sensor_log_windows"))
    valid = ingest.accepted(parsed, ["line_no", "id", "ts", "temperature"])
    counted = lateness.tumble_dropping_late(valid, size=10, bound=2, order="line_no")
    return counted.select(F.lit(True).alias("is_add"), "id", "cnt", "avg_temp", "window_end")


def raw_traffic_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Camera export lines reduced to tab-separated messages, written below ``out`` beside the rejected lines."""
    parsed = ingest.parse_camera_export(read_table(spark, folder, "camera_export"))
    kept = files.both_sides(parsed, out or run_dir(spark, "raw_traffic_ingest"))
    return kept.where("valid").select(F.col("message").alias("value"))


def raw_traffic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Camera export lines with fewer than seven fields, as written."""
    parsed = ingest.parse_camera_export(read_table(spark, folder, "camera_export"))
    return parsed.where(~F.col("valid")).select("value")


def raw_export_speed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The speed board after merging each car's latest speed from the camera export."""
    parsed = ingest.parse_camera_speeds(read_table(spark, folder, "camera_export"))
    good = files.both_sides(parsed, run_dir(spark, "camera_speeds")).where("valid")
    latest = upserts.latest_per_key(good, "car_id", "speed", ["pass_time", "speed"])
    return upserts.merge_into(read_table(spark, folder, "speed_board"), latest, "car_id", "speed")


# Each job's result stated in SQL (DuckDB, over the tables registered as views by name).

_WORDS = f"SELECT unnest({split_dropping_trailing('value', chr(39) + ' ' + chr(39))}) AS word FROM text_lines"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({_WORDS}) GROUP BY word"

WORD_RUNNING_COUNTS_SQL = f"""
SELECT word, unnest(generate_series(1, n))::BIGINT AS cnt
FROM (SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word)
"""

LINE_TOKEN_COUNT_SQL = f"""
SELECT value, len({split_dropping_trailing('value', chr(39) + ' ' + chr(39))})::INTEGER AS n_tokens FROM text_lines
"""

LINE_FIELDS_SQL = f"""
SELECT unnest(f) AS field, unnest(generate_series(1, len(f)))::INTEGER AS pos
FROM (SELECT {split_dropping_trailing('value', chr(39) + ',' + chr(39))} AS f FROM sensor_log)
"""

LINES_ENDING_IN_ZERO_SQL = "SELECT value FROM sensor_log WHERE suffix(value, '0')"

SENSOR_LINES_SQL = f"WITH {SENSOR_LINES_CTE} SELECT id, ts, temperature FROM sensor_valid"

SENSOR_6_LINES_SQL = f"WITH {SENSOR_LINES_CTE} SELECT id, temperature FROM sensor_valid WHERE id = 'sensor_6'"

SENSOR_1_LINES_SQL = f"WITH {SENSOR_LINES_CTE} SELECT id, temperature FROM sensor_valid WHERE id = 'sensor_1'"

_CAMERA_FIELDS = f"""
camera_fields AS (
  SELECT value, {split_dropping_trailing('value', chr(39) + ',' + chr(39))} AS f FROM camera_export
)"""

RAW_TRAFFIC_MESSAGES_SQL = f"""
WITH {_CAMERA_FIELDS}
SELECT concat_ws(chr(9), replace(f[1], chr(39), ''), replace(f[3], chr(39), ''), replace(f[5], chr(39), ''),
                 replace(f[7], chr(39), '')) AS value
FROM camera_fields WHERE len(f) >= 7
"""

CAMERA_SPEED_BOARD_SQL = f"""
WITH {_CAMERA_FIELDS},
cleaned AS (
  SELECT replace(f[1], chr(39), '') AS m, replace(f[3], chr(39), '') AS car_id,
         replace(f[5], chr(39), '') AS t, replace(f[7], chr(39), '') AS sp
  FROM camera_fields WHERE len(f) >= 7
),
usable AS (
  SELECT car_id, strptime(t, '%Y-%m-%d %H:%M:%S') AS pass_time, TRY_CAST(sp AS INTEGER) AS speed FROM cleaned
  WHERE {is_long('m')} AND {is_int('sp')}
    AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
latest AS (
  SELECT car_id, max({{'t': pass_time, 's': speed}}).s AS speed FROM usable GROUP BY car_id
)
SELECT b.car_id, CASE WHEN l.car_id IS NOT NULL THEN l.speed::DOUBLE ELSE b.speed END AS speed
FROM speed_board b LEFT JOIN latest l ON b.car_id = l.car_id
UNION ALL
SELECT l.car_id, l.speed::DOUBLE FROM latest l WHERE l.car_id NOT IN (SELECT car_id FROM speed_board)
"""

SENSOR_LINE_QUARANTINE_SQL = f"""
WITH {SENSOR_LINES_CTE}
SELECT value FROM sensor_fields
WHERE NOT coalesce(len(f) >= 3 AND {is_long('f[2]')} AND {is_decimal("trim(f[3], ' ')", True)}, false)
"""

RAW_TRAFFIC_QUARANTINE_SQL = f"WITH {_CAMERA_FIELDS} SELECT value FROM camera_fields WHERE len(f) < 7"

SQL = {
    "sensor_line_quarantine": SENSOR_LINE_QUARANTINE_SQL,
    "raw_traffic_quarantine": RAW_TRAFFIC_QUARANTINE_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_running": WORD_RUNNING_COUNTS_SQL,
    "word_count_stream": WORD_COUNT_SQL,
    "file_monitor_word_count": WORD_COUNT_SQL,
    "line_token_count": LINE_TOKEN_COUNT_SQL,
    "line_field_explode": LINE_FIELDS_SQL,
    "line_suffix_filter": LINES_ENDING_IN_ZERO_SQL,
    "sensor_line_ingest": SENSOR_LINES_SQL,
    "sensor_csv_filter_export": SENSOR_6_LINES_SQL,
    "sensor_append_stream": SENSOR_1_LINES_SQL,
    "raw_traffic_ingest": RAW_TRAFFIC_MESSAGES_SQL,
    "raw_export_speed_upsert": CAMERA_SPEED_BOARD_SQL,
}
