"""Live tables over the traffic topic: where each car was last seen, and how fast each camera's road is driven.

Records may arrive late, twice, or again long after they were handled; the tables end up the same. ``rejected`` below a
stream's folder keeps the records that are no car passes, with their raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ingest import parse_timed_passes
from rivulet.operators.udx import MergeableAggregate, accumulate, finish_accumulators, merge_accumulators
from rivulet.sources.offsets import RANGES, add_offsets, first_deliveries
from rivulet.streaming.io import run_batches
from rivulet.streaming.keyed import UNREAD_PLATE
from rivulet.streaming.levels import add_batch, read_levels

MONITOR_WINDOW = ["monitor_id", "window_start"]


def keep_rejected(parsed: DataFrame, base: str, batch_id: int) -> None:
    (parsed.where("NOT valid").select("topic", "partition", "offset", "value")
     .write.mode("overwrite").parquet(f"{base}/rejected/batch_id={batch_id}"))


def newest_passes(rows: DataFrame) -> DataFrame:
    """Of each car the pass with the greatest time, then partition, then offset: its version."""
    newest = F.max(F.struct("passed_at", "partition", "offset", "monitor_id", "speed")).alias("newest")
    return rows.groupBy("car_id").agg(newest).select(
        "car_id", *[f"newest.{c}" for c in ("monitor_id", "passed_at", "speed", "partition", "offset")])


def last_seen(records: DataFrame, base: str) -> DataFrame:
    """(car_id, monitor_id, passed_at, speed, partition, offset) of each car's last pass; unread plates are left out.

    Every row keeps its version, so an older record never replaces a newer one, whenever it is handled.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_timed_passes(batch)
        keep_rejected(parsed, base, batch_id)
        add_batch(newest_passes(parsed.where(F.col("valid") & (F.col("car_id") != UNREAD_PLATE))), f"{base}/table", batch_id, newest_passes)

    spark = run_batches(records, base, on_batch)
    return read_levels(spark, f"{base}/table", newest_passes,
                       "car_id string, monitor_id bigint, passed_at timestamp, speed int, partition int, offset bigint")


def window_aggregates(records: DataFrame, base: str, aggregate: MergeableAggregate, minutes: int = 15) -> DataFrame:
    """(monitor_id, window_start) and what the caller's ``aggregate`` makes of each window's passes, by pass time.

    A record counts once, however late it is delivered again. Kept are the aggregate's accumulators and the ranges of
    offsets seen, so late records correct windows that were published long ago.
    """
    seconds = 60 * minutes

    def merge(rows: DataFrame) -> DataFrame:
        return merge_accumulators(rows, MONITOR_WINDOW, aggregate)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.schema(RANGES).parquet(f"{base}/seen/{batch_id - 1}") if batch_id else spark.createDataFrame([], RANGES)
        parsed = parse_timed_passes(first_deliveries(batch, seen))
        keep_rejected(parsed, base, batch_id)
        start = F.timestamp_seconds(F.floor(F.unix_seconds("passed_at") / seconds) * seconds)
        passes = parsed.where("valid").select("monitor_id", start.alias("window_start"), "speed")
        add_batch(accumulate(passes, MONITOR_WINDOW, aggregate), f"{base}/windows", batch_id, merge)
        add_offsets(seen, batch).coalesce(1).write.mode("overwrite").parquet(f"{base}/seen/{batch_id}")

    spark = run_batches(records, base, on_batch)
    kept = read_levels(spark, f"{base}/windows", lambda rows: rows, f"monitor_id bigint, window_start timestamp, {aggregate.accumulator_schema}")
    return finish_accumulators(kept, MONITOR_WINDOW, aggregate)
