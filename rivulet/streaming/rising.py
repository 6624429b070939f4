"""Live alerts on sensors whose temperature has not dropped for a while after a rise."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.lineage import checkpoint_dir
from rivulet.plans.machines import run_machine
from rivulet.plans.prefix import Scan, plan_buckets, running
from rivulet.streaming.carried import Batch, run_carried

COLUMNS = ["seq", "at", "temperature", "falls", "armed_seq", "armed_at", "carried"]
YIELDS = "seq bigint, at bigint, temperature double, armed_seq bigint, armed_at bigint, fired boolean"


def deadlines(wait: int) -> Callable[[Iterable[tuple]], Iterator[tuple]]:
    """The machine of one sensor: a rise sets a deadline, a fall cancels it, a row at or after it makes it fire.

    Yields each deadline that fires, and at the end the state to carry on from.
    """
    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        last, armed = None, None
        for seq, at, temperature, falls, armed_seq, armed_at, carried in rows:
            if carried:
                last, armed = temperature, None if armed_seq is None else (armed_seq, armed_at)
                continue
            if armed and armed[1] + wait <= at:
                yield None, None, None, *armed, True
                armed = None
            if temperature is None or math.isnan(temperature):
                continue
            armed = None if falls else armed or (seq, at)
            last = temperature
        yield seq, at, last, *(armed or (None, None)), False

    return run


def rising_alerts(readings: DataFrame, base: str, interval: float = 10.0) -> DataFrame:
    """(seq, id, armed_at, fired_at): a deadline ``interval`` seconds after a rise that no fall has cancelled, each once.

    Time is ``arrived_at``, which does not decrease in ``seq``. A sensor's first reading is a rise. Null and NaN
    temperatures are neither a rise nor a fall. Deadlines that are open when the input ends fire, in the result only, so a
    later run goes on from them. Between batches each sensor has one row: its last temperature and its open deadline.
    """
    wait = int(interval * 1_000_000)

    def alerts(found: DataFrame) -> DataFrame:
        return found.select(F.col("armed_seq").alias("seq"), "id", F.timestamp_micros("armed_at").alias("armed_at"),
                            F.timestamp_micros(F.col("armed_at") + wait).alias("fired_at"))

    def step(rows: DataFrame, carried: DataFrame | None, _: int | None, _batch: Batch) -> tuple[DataFrame, DataFrame]:
        every = rows.select("seq", "id", F.unix_micros("arrived_at").alias("at"), "temperature", F.lit(False).alias("carried"))
        if carried is not None:
            every = every.unionByName(carried.withColumn("carried", F.lit(True)), allowMissingColumns=True)
        else:
            every = every.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("armed_seq", "armed_at")])
        plan = plan_buckets(every, "seq")
        real = F.when(~F.isnan("temperature"), F.col("temperature"))
        judged = running(every, ["id"], ["seq"], [Scan("_last", "last", real, inclusive=False)], plan=plan)
        falls = F.coalesce(~F.col("carried") & (real <= F.coalesce("_last", F.lit(float("-inf")))), F.lit(False))
        found = run_machine(judged.withColumn("falls", falls), "id", "seq", F.col("falls") | F.col("carried"), COLUMNS,
                            deadlines(wait), YIELDS, plan)
        checkpoint_dir(rows.sparkSession)
        found = found.checkpoint()  # few rows, read for the alerts and for the states
        newest = F.max_by(F.struct("at", "temperature", "armed_seq", "armed_at"), "seq").alias("state")
        states = found.where("NOT fired AND temperature IS NOT NULL").groupBy("id").agg(F.max("seq").alias("seq"), newest)
        return alerts(found.where("fired")), states.select("seq", "id", "state.*")

    out, states = run_carried(readings, base, step, bound=None, event_time="seq")
    return out.unionByName(alerts(states.where("armed_seq IS NOT NULL")))
