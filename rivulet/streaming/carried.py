"""Streams whose result depends on row order, not on how the stream is cut into micro-batches.

Spark moves its own watermark between micro-batches. Here every row is judged by the
watermark right before it, as in the batch operators: a micro-batch is an ordinary
table, scanned in arrival order, and what later batches need is carried in a table.

Batch ``n`` writes ``out/batch_id=n`` and ``state/batch_id=n`` and reads only what batch
``n - 1`` left. A batch that is repeated after a restart replaces its own output. What
the end of input releases is added when the result is read, so a later run can go on.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.windows import tumble_end_seconds
from rivulet.plans.prefix import BucketPlan, plan_each, trailing
from rivulet.plans.watermark import with_watermark_before
from rivulet.streaming.io import run_to_end


class Batch(NamedTuple):
    """A micro-batch as it came, which is cheaper to read than its rows with their watermarks."""

    rows: DataFrame
    # Ranges of event time; None for streams without a ``bound`` that don't ask for them.
    times: BucketPlan | None


# What to carry may be made from the output as it was written, instead of reading the batch again.
Carry = DataFrame | Callable[[DataFrame], DataFrame]
# (rows of the batch with ``wm_s``, carried rows, watermark after the batch, the batch) -> (output, rows to carry)
Step = Callable[[DataFrame, DataFrame | None, int | None, Batch], tuple[DataFrame, Carry]]


def run_carried(stream: DataFrame, base: str, step: Step, bound: int | None = 2, order: str = "seq",
                event_time: str = "ts", split_by: tuple[str, ...] = (), plan_times: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run ``step`` over every micro-batch until the input is consumed; all output, and the rows still carried.

    Without a ``bound`` rows get no watermark of their own, and ``step`` gets the largest ``event_time`` so far. Output
    that differs in ``split_by`` lies in folders of its own.
    """
    spark = stream.sparkSession

    def before(batch_id: int, part: str) -> DataFrame | None:
        return spark.read.parquet(f"{base}/{part}/batch_id={batch_id - 1}") if batch_id else None

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        clock = before(batch_id, "clock")
        seen = clock.first()["latest"] if clock is not None else None
        if bound is None and not plan_times:
            rows, times, newest = batch, None, batch.agg(F.max(event_time)).first()[0]
        else:
            places, times = plan_each(batch, [event_time if bound is None else order, event_time])
            rows = batch if bound is None else with_watermark_before(batch, order, event_time, bound, plan=places)
            newest = None if times.empty else times.high
        latest = max((t for t in (seen, newest) if t is not None), default=None)
        if seen is not None and bound is not None:
            rows = rows.withColumn("wm_s", F.greatest("wm_s", F.lit(seen - bound)))
        out, carry = step(rows, before(batch_id, "state"), None if latest is None else latest - (bound or 0), Batch(batch, times))
        written = f"{base}/out/batch_id={batch_id}"
        out.write.mode("overwrite").partitionBy(*split_by).parquet(written)
        if callable(carry):
            carry = carry(spark.read.schema(out.schema).parquet(written))
        carry.write.mode("overwrite").parquet(f"{base}/state/batch_id={batch_id}")
        spark.createDataFrame([(latest,)], "latest bigint").write.mode("overwrite").parquet(f"{base}/clock/batch_id={batch_id}")

    run_to_end(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
               .foreachBatch(on_batch).start())
    last = spark.read.parquet(f"{base}/clock").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{base}/out").drop("batch_id"), spark.read.parquet(f"{base}/state/batch_id={last}")


def closed_windows(readings: DataFrame, base: str, size: int = 10, bound: int = 2) -> DataFrame:
    """Count and mean per sensor and window, each appended once when the watermark closes the window."""
    def result(windows: DataFrame) -> DataFrame:
        return windows.select("id", "cnt", F.try_divide("total", "n").alias("avg_temp"),
                              F.timestamp_seconds("end").alias("window_end"))

    def step(rows: DataFrame, carried: DataFrame | None, watermark: int | None, _batch: Batch) -> tuple[DataFrame, DataFrame]:
        ended = rows.withColumn("end", tumble_end_seconds(F.col("ts"), size))
        parts = (ended.where(F.col("wm_s").isNull() | (F.col("end") > F.col("wm_s"))).groupBy("id", "end")
                 .agg(F.count("*").alias("cnt"), F.sum("temperature").alias("total"), F.count("temperature").alias("n")))
        if carried is not None:
            parts = (parts.unionByName(carried).groupBy("id", "end")
                     .agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total"), F.sum("n").alias("n")))
        closed = F.coalesce(F.col("end") <= F.lit(watermark), F.lit(False))
        return result(parts.where(closed)), parts.where(~closed)

    out, still_open = run_carried(readings, base, step, bound)
    return out.unionByName(result(still_open))


def moving_rows(readings: DataFrame, base: str, preceding: int = 2, bound: int = 2) -> DataFrame:
    """Count and mean over each reading and those before it, by event time; a row is appended once none can precede it.

    Readings at or before their watermark are dropped. Carried are the rows still held back and, for their frames, the
    last ``preceding`` released rows of each sensor. ``base/out`` also keeps the rows held back after each batch, with
    ``final`` false.
    """
    columns = ["seq", "id", "ts", "temperature"]

    def step(rows: DataFrame, carried: DataFrame | None, watermark: int | None, batch: Batch) -> tuple[DataFrame, Carry]:
        every = (rows.where(F.col("wm_s").isNull() | (F.col("ts") > F.col("wm_s")))
                 .select(*columns, F.lit(False).alias("released")))
        if carried is not None:
            every = every.unionByName(carried)
        final = F.coalesce(F.col("ts") <= F.lit(watermark), F.lit(False))

        def carry(written: DataFrame) -> DataFrame:
            # A row held back is a group of its own, so that it is never left out.
            ranked = written.select(*columns, F.col("final").alias("released"),
                                    F.when(~F.col("final"), F.monotonically_increasing_id()).alias("_alone"))
            if carried is not None:
                ranked = ranked.unionByName(carried.where("released"), allowMissingColumns=True)
            newest = Window.partitionBy("id", "_alone").orderBy(F.desc("ts"), F.desc("seq"))
            return (ranked.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= max(preceding, 1))
                    .select(*columns, "released"))

        return frames(every, batch).withColumn("final", final), carry

    def frames(rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Frames of the rows that have not been released."""
        framed = trailing(rows, ["id"], ["ts", "seq"], preceding + 1,
                          {"cnt": F.count("*"), "avg_temp": F.avg("temperature")}, carry_cols=["seq", "ts", "temperature", "released"],
                          plan=batch and batch.times, counted=batch and batch.rows)
        return framed.where(~F.col("released")).select(*columns, "cnt", "avg_temp")

    out, left = run_carried(readings, base, step, bound)
    return out.where("final").drop("final").unionByName(frames(left)).drop("temperature")


def coldest_readings(readings: DataFrame, base: str, size: int = 15, bound: int = 2, lateness: int = 60) -> DataFrame:
    """Coldest reading per sensor and window, corrected by late readings; too late ones as rows of kind ``late``.

    Each batch publishes the coldest of its own readings. The current table takes the coldest of what was published. Late
    readings and windows lie in folders of their own.
    """
    columns = ["kind", "id", "window_end", "seq", "ts", "temperature"]

    def step(rows: DataFrame, carried: DataFrame | None, watermark: int | None, _batch: Batch) -> tuple[DataFrame, DataFrame]:
        end = tumble_end_seconds(F.col("ts"), size)
        judged = rows.withColumn("window_end", F.timestamp_seconds(end)).withColumn(
            "kind", F.when(F.col("wm_s") >= end + lateness, "late").otherwise("window"))
        return coldest(judged.select(*columns)), rows.select("seq").limit(0)

    def coldest(rows: DataFrame) -> DataFrame:
        real = rows.where((F.col("kind") == "window") & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
        best = real.groupBy("kind", "id", "window_end").agg(F.min(F.struct("temperature", "seq", "ts")).alias("_best"))
        return rows.where(F.col("kind") == "late").unionByName(best.select("kind", "id", "window_end", "_best.*"))

    out, _ = run_carried(readings, base, step, bound, split_by=("kind",))
    return coldest(out.select(*columns))
