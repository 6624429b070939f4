"""Streaming jobs over the tables of a folder, run until their input is consumed.

Each job starts a Structured Streaming query with ``availableNow`` and a
checkpoint below the shared folder, waits for it, and returns what its sink
holds. Live deployments pass a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import READINGS
from rivulet.session import run_dir
from rivulet.streaming import io
from rivulet.streaming.jobs import sensor_count_avg, sensor_lines_of, word_counts


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over a stream of text lines, updated per batch; the final table."""
    lines = io.read_table_stream(spark, folder, "text_lines")
    base = run_dir(spark, "word_count_stream")
    io.run_to_end(io.start_update_log(word_counts(lines), f"{base}/out", f"{base}/checkpoint", ["word"]))
    return io.read_update_log(spark, f"{base}/out", ["word"])


def sensor_append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1's readings from a stream of raw lines, appended once each; lines that are no readings are kept aside."""
    lines = io.read_table_stream(spark, folder, "sensor_log")
    base = run_dir(spark, "sensor_append_stream")
    io.run_to_end(io.start_append(sensor_lines_of(lines, "sensor_1"), f"{base}/out", f"{base}/checkpoint", split_by=("valid",)))
    return spark.read.parquet(f"{base}/out").where("valid = 'true'").select("id", "temperature")


def watched_word_counts(spark: SparkSession, watch_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts over the text files that have appeared in ``watch_dir`` (each read once).

    Runs until the files present are consumed; running it again with the same
    ``state_dir`` resumes from the checkpoint and only reads new files.
    """
    lines = io.watch_text_folder(spark, watch_dir, max_files_per_trigger)
    io.run_to_end(io.start_update_log(word_counts(lines), f"{state_dir}/out", f"{state_dir}/checkpoint", ["word"]))
    return io.read_update_log(spark, f"{state_dir}/out", ["word"])


def resumable_count_avg(spark: SparkSession, source_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor count and mean over the reading files in ``source_dir``, resumable.

    A run consumes the files present and stops; a later run with the same
    ``state_dir`` continues from the checkpoint, so stopping and restarting
    neither loses nor double-counts rows.
    """
    stream = io.read_parquet_stream(spark, source_dir, READINGS, max_files_per_trigger)
    io.run_to_end(io.start_update_log(sensor_count_avg(stream), f"{state_dir}/out", f"{state_dir}/checkpoint", ["id"]))
    return io.read_update_log(spark, f"{state_dir}/out", ["id"])


def queue_values_to_table(spark: SparkSession, servers: str, topics: list[str], out: str, checkpoint: str, *,
                          starting_offsets: str = "latest", trigger: str | None = "availableNow",
                          options: dict[str, str] | None = None):
    """Live job: decode message values of ``topics`` and append them to a Parquet table.

    The checkpoint keeps the consumed offsets, so a restart continues where
    the last run stopped; ``starting_offsets`` only applies to the first run.
    Returns the running query.
    """
    from rivulet.sources.queue import decode_values, read_queue

    records = read_queue(spark, servers, topics, starting_offsets=starting_offsets, options=options)
    return io.start_append(decode_values(records), out, checkpoint, trigger)
