"""Streaming forms of the jobs: the batch operators applied to streams, plus sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.aggregates import count_avg, word_count
from rivulet.operators.ingest import parse_sensor_lines


def word_counts(lines: DataFrame) -> DataFrame:
    """Running word counts of a stream of lines (update mode emits changed words per batch)."""
    return word_count(lines, "value")


def sensor_count_avg(readings: DataFrame) -> DataFrame:
    """Running per-sensor count and mean temperature of a stream."""
    return count_avg(readings)


def sensor_lines_of(lines: DataFrame, sensor: str) -> DataFrame:
    """Valid readings of one sensor from a stream of raw lines, and lines that are no readings: (id, temperature, value, valid)."""
    rejected = ~F.col("valid")
    return (parse_sensor_lines(lines).where(rejected | (F.col("id") == sensor))
            .select("id", "temperature", F.when(rejected, F.col("value")).alias("value"), "valid"))


def tumble_stream(readings: DataFrame, size: int = 10, bound: int = 2) -> DataFrame:
    """Streaming tumbling count and mean per sensor with Spark's watermark, emitted once per window.

    Spark moves the watermark between micro-batches, so which late rows are
    dropped depends on batch boundaries; ``lateness.tumble_dropping_late``
    gives the row-exact answer for stored data.
    """
    staged = readings.select("id", "temperature", F.timestamp_seconds("ts").alias("rt"))
    w = F.window("rt", f"{size} seconds")
    return (staged.withWatermark("rt", f"{bound} seconds").groupBy("id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select("id", "cnt", "avg_temp", F.col("w.end").alias("window_end")))

