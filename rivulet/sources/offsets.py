"""Which queue records have been seen, as ranges of offsets, so that each record counts once on an endless stream.

Offsets follow each other, so the records seen so far are few ranges for each topic and partition, however many there
were. A gap splits a range until the missing records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.prefix import Scan, running

FEED = ["topic", "partition"]
RANGES = "topic string, partition int, low bigint, high bigint"


def first_deliveries(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Each record of ``records`` once, without those in the ranges ``seen``.

    A record is a range of one offset. Ordered by their starts, it is new if no earlier range reaches it.
    """
    marks = seen.select(*FEED, F.col("low").alias("offset"), F.col("high").alias("_high"), F.lit(0).alias("_kind"))
    both = (records.withColumn("_high", F.col("offset")).withColumn("_kind", F.lit(1))
            .unionByName(marks, allowMissingColumns=True))
    reached = running(both, FEED, ["offset", "_kind"], [Scan("_reached", "max", F.col("_high"), inclusive=False)])
    new = F.col("_reached").isNull() | (F.col("_reached") < F.col("offset"))
    return reached.where((F.col("_kind") == 1) & new).select(*records.columns)


def add_offsets(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of ``seen`` and of the offsets of ``records`` together, joined where they meet or overlap."""
    every = seen.select(*FEED, "low", "high").unionByName(records.select(*FEED, F.col("offset").alias("low"), F.col("offset").alias("high")))
    reached = running(every, FEED, ["low", "high"], [Scan("_reached", "max", F.col("high"), inclusive=False)])
    start = F.when(F.col("_reached").isNull() | (F.col("low") > F.col("_reached") + 1), F.col("low"))
    grouped = running(reached.withColumn("_start", start), FEED, ["low", "high"], [Scan("_range", "max", F.col("_start"))])
    return grouped.groupBy(*FEED, "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range")
