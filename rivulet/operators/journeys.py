"""Where cars go: passes of one car compared with each other, by the time the cameras recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.aggregates import UNREAD_PLATE
from rivulet.operators.ingest import parse_camera_speeds, parse_timed_passes, real_time
from rivulet.plans.prefix import Scan, plan_buckets, running


def dated_passes(records: DataFrame, unread: str = UNREAD_PLATE) -> DataFrame:
    """(car_id, monitor_id, t) of passes with a read plate and a real time, in epoch seconds; copies stay."""
    time = real_time(F.col("time_str"))
    return (records.where(F.col("car_id") != unread)
            .select("car_id", "monitor_id", F.unix_timestamp(time).alias("t")).where(F.col("t").isNotNull()))


def cloned_plates(records: DataFrame, limit: int = 10) -> DataFrame:
    """Pairs of passes of one plate at different monitors at most ``limit`` seconds apart.

    Time is cut into slots of ``limit`` seconds, so a partner is in the same or the next slot. The join is on plate
    and slot: a plate with very many passes is spread over its slots.
    """
    width = max(limit, 1)
    passes = dated_passes(records).distinct()
    slot = F.floor(F.col("t") / width)
    first = passes.select("car_id", F.col("monitor_id").alias("first_monitor"), F.col("t").alias("_t1"),
                          F.explode(F.array(slot, slot + 1)).alias("_slot"))
    second = passes.select("car_id", F.col("monitor_id").alias("second_monitor"), F.col("t").alias("_t2"),
                           slot.alias("_slot"))
    after = (F.col("_t2") > F.col("_t1")) | ((F.col("_t2") == F.col("_t1"))
                                             & (F.col("second_monitor") > F.col("first_monitor")))
    pairs = first.join(second, ["car_id", "_slot"]).where(
        after & (F.col("_t2") - F.col("_t1") <= limit) & (F.col("first_monitor") != F.col("second_monitor")))
    return pairs.select("car_id", "first_monitor", F.timestamp_seconds("_t1").alias("first_time"),
                        "second_monitor", F.timestamp_seconds("_t2").alias("second_time"))


def monitor_flow(records: DataFrame) -> DataFrame:
    """Moves from one monitor to the next: their number, cars, mean seconds and share of all moves that leave it."""
    dated = dated_passes(records)
    following = running(dated.distinct(), ["car_id"], ["t", "monitor_id"],
                        [Scan("_next", "last", F.struct("t", "monitor_id"), inclusive=False)],
                        descending=True, plan=plan_buckets(dated, "t"))
    moves = following.where(F.col("_next.monitor_id") != F.col("monitor_id")).select(
        "car_id", F.col("monitor_id").alias("from_monitor"), F.col("_next.monitor_id").alias("to_monitor"),
        (F.col("_next.t") - F.col("t")).alias("_s"))
    per_car = moves.groupBy("from_monitor", "to_monitor", "car_id").agg(F.count("*").alias("_n"), F.sum("_s").alias("_s"))
    pairs = per_car.groupBy("from_monitor", "to_monitor").agg(
        F.sum("_n").alias("moves"), F.count("*").alias("cars"), (F.sum("_s") / F.sum("_n")).alias("avg_seconds"))
    leaving = pairs.groupBy("from_monitor").agg(F.sum("moves").alias("_all"))
    return pairs.join(leaving, "from_monitor").select(
        "from_monitor", "to_monitor", "moves", "cars", "avg_seconds", (F.col("moves") / F.col("_all")).alias("share"))


FEEDS = ("table", "export", "queue")
PASS = ["monitor_id", "car_id", "passed_at", "speed"]


def passes_of_feeds(table: DataFrame, export: DataFrame, records: DataFrame) -> DataFrame:
    """Passes of the typed table, raw export lines and queue records alike: ``feed``, ``valid``, the pass, and its ``raw`` text.

    Valid passes have whole numbers as monitor and speed and a real time written ``yyyy-MM-dd HH:mm:ss``.
    """
    typed = table.withColumn("passed_at", real_time(F.col("time_str")))
    known = F.col("monitor_id").isNotNull() & F.col("speed").isNotNull() & F.col("passed_at").isNotNull()
    parts = (typed.withColumn("valid", known).withColumn("value", F.to_json(F.struct("monitor_id", "car_id", "time_str", "speed")).cast("binary")),
             parse_camera_speeds(export).withColumnRenamed("pass_time", "passed_at").withColumn("value", F.col("value").cast("binary")),
             parse_timed_passes(records))
    columns = [part.select(F.lit(feed).alias("feed"), "valid", *PASS, F.when(~F.col("valid"), F.col("value")).alias("raw"))
               for feed, part in zip(FEEDS, parts, strict=True)]
    return columns[0].unionByName(columns[1]).unionByName(columns[2])


def pass_history(passes: DataFrame) -> DataFrame:
    """Each valid pass of ``passes_of_feeds`` once, with the feeds that hold it."""
    held = [F.bool_or(F.col("feed") == feed).alias(f"in_{feed}") for feed in FEEDS]
    return passes.where("valid").groupBy(*PASS).agg(*held)
