"""DuckDB SQL fragments shared by the result queries of the jobs.

The result queries restate, in plain SQL over the same tables, what each
job must return; tests run them with DuckDB and compare.
"""

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = "-?[0-9]+"


def split_dropping_trailing(expr: str, sep: str) -> str:
    """Split at every ``sep`` (a SQL expression for one character); trailing empty fields dropped."""
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, {sep}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, {sep}), {sep}) END)")


def is_long(expr: str) -> str:
    return f"(regexp_full_match({expr}, '{INTEGER_RE}') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


def is_int(expr: str) -> str:
    return f"(regexp_full_match({expr}, '{INTEGER_RE}') AND TRY_CAST({expr} AS INTEGER) IS NOT NULL)"


def is_decimal(expr: str, nan: bool) -> str:
    extra = f" OR {expr} = 'NaN'" if nan else ""
    return f"(regexp_full_match({expr}, '{DECIMAL_RE}'){extra})"


def seconds_ts(expr: str) -> str:
    """Epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({expr})::BIGINT * 1000000)"


def tumble_end(ts: str, size: int) -> str:
    return f"((floor(({ts}) / {size}) + 1) * {size})::BIGINT"


def micros_window_start(time_expr: str, size_us: int) -> str:
    return f"make_timestamp((floor(epoch_us({time_expr}) / {size_us}) * {size_us})::BIGINT)"


SENSOR_LINES_CTE = f"""
sensor_fields AS (
  SELECT value, {split_dropping_trailing('value', "','")} AS f FROM sensor_log
),
sensor_valid AS (
  SELECT value, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS temperature
  FROM sensor_fields
  WHERE len(f) >= 3 AND {is_long('f[2]')} AND {is_decimal("trim(f[3], ' ')", True)}
)"""

TRAFFIC_CTE = f"""
traffic_text AS (
  SELECT *, try(decode(value)) AS txt FROM frames WHERE topic = 'traffic'
),
traffic_fields AS (
  SELECT *, {split_dropping_trailing('txt', 'chr(9)')} AS f FROM traffic_text WHERE txt IS NOT NULL
),
traffic_valid AS (
  SELECT topic, "partition", "offset", "timestamp", TRY_CAST(f[1] AS BIGINT) AS monitor_id, f[2] AS car_id,
         f[3] AS time_str, TRY_CAST(f[4] AS INTEGER) AS speed
  FROM traffic_fields
  WHERE len(f) >= 4 AND {is_long('f[1]')} AND {is_int('f[4]')}
)"""

SENSOR_TOPIC_CTE = f"""
sensor_text AS (
  SELECT *, try(decode(value)) AS txt FROM frames WHERE topic = 'sensor'
),
sensor_msg_fields AS (
  SELECT *, string_split(txt, ',') AS f FROM sensor_text WHERE txt IS NOT NULL
),
sensor_msg_valid AS (
  SELECT f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS DOUBLE) AS temperature
  FROM sensor_msg_fields
  WHERE len(f) = 3 AND {is_long('f[2]')} AND {is_decimal('f[3]', False)}
)"""

WATERMARK_CTE = """
watermarked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_s
  FROM readings
)"""
