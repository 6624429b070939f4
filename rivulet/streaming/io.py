"""Streaming sources and sinks with checkpoints.

Sinks here are idempotent per micro-batch, so a query restarted from its
checkpoint neither loses nor double-counts a batch:

* the update log keeps each batch's changed rows in ``streaming.levels``: a
  replayed batch replaces its own output, and readers take each key's row
  from the latest batch;
* the append sink is Spark's file sink, which commits files through its own
  metadata log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.schemas import LINES, TABLES
from rivulet.streaming.levels import Merge, add_batch, read_levels


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: Parquet files, or folders of them, named ``<name>.parquet`` or ``<name>*.parquet``."""
    return read_parquet_stream(spark, f"{folder.rstrip('/')}/{name}*.parquet", TABLES[name], max_files_per_trigger)


def read_parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def watch_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they appear in ``folder``; each new file is read once."""
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint. Not replayable: a restart cannot re-read lost lines."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_update_log(updates: DataFrame, out: str, checkpoint: str, keys: list[str], trigger: str | None = "availableNow",
                     name: str | None = None) -> StreamingQuery:
    """Run an ``update``-mode query whose batches change the table below ``out``, one row for each value of ``keys``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.withColumn("_batch", F.lit(batch_id)), out, batch_id, latest_rows(keys))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.foreachBatch(write_batch), trigger).start()


def latest_rows(keys: list[str]) -> Merge:
    """Each key's row from its latest batch."""
    def merge(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in (*keys, "_batch")]
        row = F.max_by(F.struct(*values), "_batch").alias("_row")
        return log.groupBy(*keys).agg(row, F.max("_batch").alias("_batch")).select(*keys, *[f"_row.{c}" for c in values], "_batch")

    return merge


def read_update_log(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current table of an update log."""
    return read_levels(spark, out, latest_rows(keys)).drop("_batch")


def start_append(rows: DataFrame, out: str, checkpoint: str, trigger: str | None = "availableNow",
                 fmt: str = "parquet", split_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append-only output: each row is written once and never updated, in a folder for each value of ``split_by``."""
    writer = rows.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint).partitionBy(*split_by)
    return _trigger(writer, trigger).start(out)


def start_console(rows: DataFrame, label: str | None = None, mode: str = "append",
                  trigger: str | None = None) -> StreamingQuery:
    """Print a stream's rows on the driver's console, optionally prefixed by a label column."""
    out = rows.select(F.lit(label).alias("label"), "*") if label else rows
    writer = out.writeStream.outputMode(mode).format("console").option("truncate", "false")
    return (_trigger(writer, trigger) if trigger else writer).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any.

    There is no time limit by default. If a given one passes, the query is
    stopped and ``TimeoutError`` raised: what it wrote so far is not its result.
    """
    try:
        ended = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if not ended:
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")


def run_batches(stream: DataFrame, base: str, on_batch: Callable[[DataFrame, int], None]) -> SparkSession:
    """Run ``on_batch`` over the micro-batches of the input present, from where the last run stopped."""
    run_to_end(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
               .foreachBatch(on_batch).start())
    return stream.sparkSession
