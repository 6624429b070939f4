"""The event-time watermark each row sees on arrival.

Rows arrive in ``order`` (for example ``seq``). The watermark before a row is
the largest event time among all earlier rows, of any key, minus the
out-of-order bound; before the first row there is none (null). It never
decreases. This is a global running maximum, computed with the bucketed scan
so that it never runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.prefix import BucketPlan, Scan, plan_buckets, running


def with_watermark_before(df: DataFrame, order: str = "seq", event_time: str = "ts",
                          bound: int = 2, name: str = "wm_s",
                          plan: BucketPlan | None = None) -> DataFrame:
    """Add ``name``: the watermark before each row, in the unit of ``event_time``."""
    scanned = running(df, [], [order], [Scan("_max_before", "max", F.col(event_time), inclusive=False)],
                      plan=plan)
    return scanned.withColumn(name, F.col("_max_before") - F.lit(bound)).drop("_max_before")


def first_arrival_reaching(df: DataFrame, thresholds: DataFrame, threshold_col: str,
                           order: str = "seq", event_time: str = "ts",
                           name: str = "first_seq") -> DataFrame:
    """For each threshold, the first row (smallest ``order``) whose event time is at least it.

    Because the watermark is a running maximum, this is also the row whose
    arrival first lifts the watermark to ``threshold - bound``. Computed as a
    suffix minimum over event time: per distinct time the smallest arrival,
    unioned with the thresholds, scanned from the latest time backwards. Pass
    the raw rows (only arrival and event time are read), not a frame carrying
    other scans. Its
    input has one row per distinct event time, not per row; its buckets are
    cut over event time.
    """
    per_time = df.groupBy(F.col(event_time).alias("_t")).agg(F.min(order).alias("_s"))
    marks = (thresholds.select(F.col(threshold_col).alias("_t")).distinct()
             .select("_t", F.lit(None).cast("bigint").alias("_s")))
    both = (per_time.select("_t", "_s", F.lit(1).alias("_kind"))
            .unionByName(marks.select("_t", "_s", F.lit(0).alias("_kind"))))
    # Sized from the input's event times; its row count bounds the distinct times.
    plan = plan_buckets(df.select(F.col(event_time).alias("_t")), "_t")
    scanned = running(both, [], ["_t", "_kind"], [Scan("_first", "min", F.col("_s"))], descending=True, plan=plan)
    found = scanned.where(F.col("_kind") == 0).select(F.col("_t").alias("_threshold"), F.col("_first").alias(name))
    return thresholds.join(found, thresholds[threshold_col] == found["_threshold"], "left").drop("_threshold")
