"""Parse raw lines and queue records into typed rows, setting bad input aside.

Each parser returns the input with a boolean ``valid`` column and the typed
fields (null where invalid). ``accepted`` and ``quarantined`` split the two
sides, so one parse feeds both outputs and bad input never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import (decode_utf8, field, is_decimal_text, is_int_text,
                                    is_long_text, is_valid_utf8, split_all, split_fields,
                                    trim_spaces)

TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Compute the split once per row; every field test then reads the same array.

    The array comes out of a one-element ``explode``. A filter on the parse
    result (``valid``) cannot be pushed below a generator, so the optimizer
    does not inline the split into the filter at each of its references;
    the row count is unchanged.
    """
    return df.select("*", F.explode(F.array(fields)).alias("_fields"))


def _finish(staged: DataFrame, original: DataFrame, valid: Column, typed: list[Column]) -> DataFrame:
    flagged = staged.select("*", valid.alias("valid"))
    return flagged.select(*original.columns, "valid", *typed)


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("valid")).select(*columns)


def quarantined(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*columns)


def parse_sensor_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``id,ts,temperature`` lines.

    Split at every comma, trailing empty fields dropped. Valid with at least
    three fields, ts an integer (optional minus, digits, 64-bit) and the
    temperature, spaces trimmed, a decimal number or NaN. Extra fields are
    ignored; the id is kept exactly as written.
    """
    staged = _with_fields(lines, split_fields(F.col(text_col), ","))
    fields = F.col("_fields")
    ts_text = field(fields, 1)
    temp_text = trim_spaces(field(fields, 2))
    valid = F.coalesce((F.size(fields) >= 3) & is_long_text(ts_text) & is_decimal_text(temp_text),
                       F.lit(False))
    return _finish(staged, lines, valid, [
        F.when(F.col("valid"), field(fields, 0)).alias("id"),
        F.when(F.col("valid"), ts_text.try_cast("bigint")).alias("ts"),
        F.when(F.col("valid"), temp_text.try_cast("double")).alias("temperature"),
    ])


def parse_epoch_lines(lines: DataFrame, text_col: str = "value", negative: bool = False) -> DataFrame:
    """``parse_sensor_lines`` whose ts also has one to ten digits: epoch seconds, not milliseconds.

    A minus before them is valid only where ``negative`` times are.
    """
    parsed = parse_sensor_lines(lines, text_col)
    in_seconds = F.coalesce(F.split(text_col, ",")[1].rlike(rf"\A{'-?' if negative else ''}[0-9]{{1,10}}\z"), F.lit(False))
    return parsed.withColumn("valid", F.col("valid") & in_seconds)


def parse_car_messages(records: DataFrame) -> DataFrame:
    """Queue records whose value is ``monitor<TAB>car<TAB>time<TAB>speed`` in UTF-8.

    Valid when the value is present and valid UTF-8 and, split at every tab
    with trailing empty fields dropped, has at least four fields with the
    monitor a 64-bit and the speed a 32-bit integer. Car id and time are kept
    as written.
    """
    staged = _with_fields(records, split_fields(F.col("value").cast("string"), "\t"))
    fields = F.col("_fields")
    valid = F.coalesce(F.col("value").isNotNull() & is_valid_utf8(F.col("value"))
                       & (F.size(fields) >= 4) & is_long_text(field(fields, 0))
                       & is_int_text(field(fields, 3)), F.lit(False))
    return _finish(staged, records, valid, [
        F.when(F.col("valid"), field(fields, 0).try_cast("bigint")).alias("monitor_id"),
        F.when(F.col("valid"), field(fields, 1)).alias("car_id"),
        F.when(F.col("valid"), field(fields, 2)).alias("time_str"),
        F.when(F.col("valid"), field(fields, 3).try_cast("int")).alias("speed"),
    ])


def parse_timed_passes(records: DataFrame) -> DataFrame:
    """``parse_car_messages`` whose time is also real and written ``yyyy-MM-dd HH:mm:ss``: ``passed_at``, in UTC."""
    parsed = parse_car_messages(records)
    timed = parsed.withColumn("passed_at", real_time(F.col("time_str")))
    return timed.withColumn("valid", F.col("valid") & F.col("passed_at").isNotNull())


def real_time(text: Column) -> Column:
    """The time that ``text`` states, null unless it is real and written exactly ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_sensor_messages(records: DataFrame, allow_nan: bool = False) -> DataFrame:
    """Queue records whose value is a CSV reading ``id,ts,temperature`` in UTF-8.

    Valid when the value is present, valid UTF-8 and has exactly three
    comma-separated fields (every comma counts), ts an integer fitting 64
    bits and the temperature a decimal number, with no surrounding spaces.
    """
    staged = _with_fields(records, split_all(F.col("value").cast("string"), ","))
    fields = F.col("_fields")
    valid = F.coalesce(F.col("value").isNotNull() & is_valid_utf8(F.col("value"))
                       & (F.size(fields) == 3) & is_long_text(field(fields, 1))
                       & is_decimal_text(field(fields, 2), allow_nan=allow_nan), F.lit(False))
    return _finish(staged, records, valid, [
        F.when(F.col("valid"), field(fields, 0)).alias("id"),
        F.when(F.col("valid"), field(fields, 1).try_cast("bigint")).alias("ts"),
        F.when(F.col("valid"), field(fields, 2).try_cast("double")).alias("temperature"),
    ])


def _strip_quotes(c: Column) -> Column:
    return F.regexp_replace(c, "'", "")


def parse_camera_export(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Raw 27-field camera export lines.

    Split at every comma (trailing empty fields dropped); lines with at least
    seven fields are usable. Fields 0, 2, 4 and 6 (monitor, plate, pass time,
    speed) lose their apostrophes and are kept otherwise as written. The
    ``message`` column joins them with tabs.
    """
    staged = _with_fields(lines, split_fields(F.col(text_col), ","))
    fields = F.col("_fields")
    usable = F.coalesce(F.size(fields) >= 7, F.lit(False))
    picked = staged.select("*", usable.alias("valid"),
                           *[_strip_quotes(field(fields, i)).alias(f"_p{i}") for i in (0, 2, 4, 6)])
    p = [F.col(f"_p{i}") for i in (0, 2, 4, 6)]
    return picked.select(
        *lines.columns,
        "valid",
        F.when(F.col("valid"), p[0]).alias("monitor_text"),
        F.when(F.col("valid"), p[1]).alias("car_id"),
        F.when(F.col("valid"), p[2]).alias("time_str"),
        F.when(F.col("valid"), p[3]).alias("speed_text"),
        F.when(F.col("valid"), F.concat_ws("\t", *p)).alias("message"),
    )


def parse_camera_speeds(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Camera export lines typed as speed records.

    On top of ``parse_camera_export``: the monitor must be a 64-bit integer,
    the speed a 32-bit integer and the pass time ``yyyy-MM-dd HH:mm:ss``,
    all without surrounding spaces.
    """
    raw = parse_camera_export(lines, text_col)
    timed = raw.select("*", F.when(F.col("time_str").rlike(TIME_TEXT),
                                   F.try_to_timestamp(F.col("time_str"), F.lit("yyyy-MM-dd HH:mm:ss")))
                       .alias("_time"))
    ok = F.coalesce(F.col("valid") & is_long_text(F.col("monitor_text")) & is_int_text(F.col("speed_text"))
                    & F.col("_time").isNotNull(), F.lit(False))
    return timed.select(*lines.columns, ok.alias("_ok"), "monitor_text", "car_id", "time_str", "_time",
                        "speed_text").select(
        *lines.columns,
        F.col("_ok").alias("valid"),
        F.when(F.col("_ok"), F.col("monitor_text").try_cast("bigint")).alias("monitor_id"),
        F.when(F.col("_ok"), F.col("car_id")).alias("car_id"),
        F.when(F.col("_ok"), F.col("time_str")).alias("time_str"),
        F.when(F.col("_ok"), F.col("_time")).alias("pass_time"),
        F.when(F.col("_ok"), F.col("speed_text").try_cast("int")).alias("speed"),
    )


def csv_table_violations(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Nonblank lines that are not well-formed ``id,ts,temperature`` CSV.

    Well formed: exactly three fields, ts an integer and temperature a
    decimal number, no surrounding spaces.
    """
    fields = split_all(F.col(text_col), ",")
    good = ((F.size(fields) == 3) & is_long_text(field(fields, 1))
            & is_decimal_text(field(fields, 2), allow_nan=False))
    blank = F.trim(F.col(text_col)) == ""
    return lines.where(~blank & ~F.coalesce(good, F.lit(False)))


def typed_csv_rows(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The declared (id string, ts bigint, temperature double) rows of nonblank lines."""
    fields = split_all(F.col(text_col), ",")
    return (lines.where(F.trim(F.col(text_col)) != "")
            .select(field(fields, 0).alias("id"),
                    field(fields, 1).try_cast("bigint").alias("ts"),
                    field(fields, 2).try_cast("double").alias("temperature")))
