"""Streams that follow each key in arrival order: changes of a top n, trips, and means of the last messages.

They keep little between micro-batches: a key's n best rows, the rows of its open trip, or its last few messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ingest import parse_car_messages
from rivulet.plans.prefix import Scan, plan_buckets, running, trailing
from rivulet.sources.queue import distinct_records
from rivulet.streaming.carried import Batch, Carry, run_carried

UNREAD_PLATE = "00000000"


def top_changes(readings: DataFrame, n: int = 2) -> DataFrame:
    """What each row changes in its sensor's ``n`` highest temperatures: retractions, then additions.

    Rank 1 is a running maximum. What a row leaves for the next rank is the smaller of its temperature and the old
    maximum, so each further rank is a running maximum too.
    """
    plan = plan_buckets(readings, "seq")
    rows, gone, added = readings.withColumn("_left", F.col("temperature")), [], []
    for rank in range(1, n + 1):
        rows = running(rows, ["id"], ["seq"], [Scan(f"_old{rank}", "max", F.col("_left"), inclusive=False)], plan=plan)
        left, old = F.col("_left"), F.col(f"_old{rank}")
        rows = rows.withColumn(f"_new{rank}", F.when(old.isNull() | (left > old), left)).withColumn(
            "_left", F.when(left.isNotNull() & old.isNotNull(), F.least(left, old)))
        new = F.col(f"_new{rank}")
        for changes, is_add, temp in ((gone, False, F.when(new.isNotNull(), old)), (added, True, new)):
            changes.append(F.struct(F.lit(is_add).alias("is_add"), F.lit(rank).alias("rank"), temp.alias("temp")))
    changed = F.filter(F.array(*gone, *added), lambda change: change["temp"].isNotNull())
    return (rows.select(*readings.columns, F.explode(changed).alias("_change"))
            .select(*readings.columns, "_change.*"))


def top_changelog(readings: DataFrame, base: str, n: int = 2) -> DataFrame:
    """``top_changes`` of a stream. Null and NaN temperatures never count."""
    def step(rows: DataFrame, carried: DataFrame | None, _: int | None, _batch: Batch) -> tuple[DataFrame, DataFrame]:
        every = (rows.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
                 .select("seq", "id", "temperature", F.lit(True).alias("new")))
        if carried is not None:
            every = every.unionByName(carried)
        best = Window.partitionBy("id").orderBy(F.desc("temperature"), "seq")
        top = every.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= n)
        return (top_changes(every, n).where("new").select("seq", "is_add", "id", "rank", "temp"),
                top.select("seq", "id", "temperature", F.lit(False).alias("new")))

    return run_carried(readings, base, step, bound=None, event_time="seq")[0]


def with_trips(cars: DataFrame, gap_us: int) -> DataFrame:
    """Add ``first_seq``, the first row of the trip that a row belongs to; ``at`` is its arrival in microseconds."""
    plan = plan_buckets(cars, "seq")
    rows = running(cars, ["car_id"], ["seq"], [Scan("_before", "max", F.col("at"), inclusive=False)], plan=plan)
    starts = F.when(F.col("_before").isNull() | (F.col("at") - F.col("_before") > gap_us), F.col("seq"))
    return running(rows.withColumn("_starts", starts), ["car_id"], ["seq"], [Scan("first_seq", "max", F.col("_starts"))],
                   plan=plan).drop("_before", "_starts")


def trips(rows: DataFrame) -> DataFrame:
    """One row per trip of ``with_trips``; re-sent copies of a pass count once."""
    passes = rows.groupBy("car_id", "first_seq", "monitor_id", "time_str", "speed").agg(
        F.min("seq").alias("seq"), F.max("seq").alias("last"), F.min("at").alias("at"), F.max("at").alias("until"))
    return passes.groupBy("car_id", "first_seq").agg(
        F.timestamp_micros(F.min("at")).alias("started_at"), F.timestamp_micros(F.max("until")).alias("ended_at"),
        F.min_by("monitor_id", "seq").alias("first_monitor"), F.max_by("time_str", "last").alias("last_time_str"),
        F.count("*").alias("passes"), F.max("speed").alias("max_speed"),
        F.max_by("monitor_id", F.struct("speed", -F.col("seq"))).alias("max_speed_monitor"))


def closed_trips(cars: DataFrame, base: str, gap: int = 1800) -> DataFrame:
    """Trips of a stream, each appended once its car has not been seen for ``gap`` seconds; the end closes all.

    Unread plates belong to no trip. Only rows of open trips are carried, so a car that stays away is forgotten.
    """
    gap_us = gap * 1_000_000
    columns = ["seq", "car_id", "monitor_id", "time_str", "speed", "at"]

    def step(rows: DataFrame, carried: DataFrame | None, latest: int | None, _batch: Batch) -> tuple[DataFrame, DataFrame]:
        every = rows.where(F.col("car_id") != UNREAD_PLATE).select(*columns)
        if carried is not None:
            every = every.unionByName(carried)
        tagged = with_trips(every, gap_us)
        is_open = F.unix_micros("ended_at") + gap_us >= F.lit(latest)
        found = trips(tagged)
        return found.where(~is_open), tagged.join(found.where(is_open), ["car_id", "first_seq"], "left_semi").select(*columns)

    out, still_open = run_carried(cars.withColumn("at", F.unix_micros("arrived_at")), base, step, bound=None, event_time="at")
    return out.unionByName(trips(with_trips(still_open, gap_us)))


def recent_speeds(records: DataFrame, base: str, size: int = 10) -> DataFrame:
    """On every second message of a car, the mean speed of its last ``size`` (an even number), from a stream of queue records.

    Each record counts once, however often it is delivered. ``base/out`` has the means with ``counts`` true. It also keeps
    the messages that later means need, and with ``valid`` false and their raw ``value`` the records that are no car messages.
    """
    order = ["at", "partition", "offset"]
    columns = [*order, "car_id", "speed"]

    def step(rows: DataFrame, carried: DataFrame | None, _: int | None, batch: Batch) -> tuple[DataFrame, Carry]:
        every = rows.where("valid").select(*columns, F.lit(True).alias("new"))
        if carried is not None:
            every = every.unionByName(carried)
        means = trailing(every, ["car_id"], order, size, {"avg_speed": F.avg(F.col("speed").cast("double"))},
                         carry_cols=[*order, "speed", "new"], plan=batch.times, places=True)
        counts = F.col("new") & (F.col("rank") % 2 == 0)
        # An even number of messages is left out, so that a car's second messages stay its second ones.
        last = F.col("later") < size - (F.col("rank") + F.col("later")) % 2
        out = means.where(counts | last).select(*columns, "avg_speed", counts.alias("counts"), last.alias("last"), F.lit(True).alias("valid"))
        bad = rows.where("NOT valid").select("partition", "offset", "value", "valid")
        return (out.unionByName(bad, allowMissingColumns=True),
                lambda written: written.where("last").select(*columns, F.lit(False).alias("new")))

    # Parsed first, so that only what is needed of a record is moved to where its copies are.
    parsed = parse_car_messages(records).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at"), "car_id", "speed",
                                                "valid", F.when(~F.col("valid"), F.col("value")).alias("value"))
    return run_carried(distinct_records(parsed), base, step, bound=None, event_time="at", plan_times=True)[0].where("counts").select(
        "partition", "offset", "car_id", "avg_speed")
