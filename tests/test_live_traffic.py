"""Live traffic tables don't depend on arrival order, batch cuts, restarts or repeated deliveries."""

import pytest
from pyspark.sql import functions as F

import compare
from rivulet.jobs.queue import SQL
from rivulet.operators.udx import SpeedPercentile
from rivulet.schemas import QUEUE_RECORDS
from rivulet.sources.offsets import RANGES, add_offsets, first_deliveries
from rivulet.sources.queue import on_topics
from rivulet.sources.tables import read_table
from rivulet.streaming import traffic
from rivulet.streaming.io import read_parquet_stream

STREAMS = {"car_last_seen_stream": traffic.last_seen,
           "monitor_v85_stream": lambda records, base: traffic.window_aggregates(records, base, SpeedPercentile())}


@pytest.mark.parametrize("name", STREAMS)
def test_newest_first_and_again(spark, sf0001, tmp_path, name):
    records = on_topics(read_table(spark, sf0001, "frames"), ["traffic"])
    source, base = str(tmp_path / "source"), str(tmp_path / "base")
    part = F.pmod(F.xxhash64("offset"), F.lit(5))
    for i in (4, 2, 0, 4, 1, 3, 2):  # two parts are delivered again, long after they were handled
        records.where(part == i).coalesce(1).write.mode("append").parquet(source)
        if i in (0, 2):  # stopped and started again
            result = STREAMS[name](read_parquet_stream(spark, source, QUEUE_RECORDS, max_files_per_trigger=1), base)
    problem = compare.diff(result, compare.duckdb_views(sf0001), SQL[name])
    assert problem is None, problem
    rejected = spark.read.parquet(f"{base}/rejected")
    assert rejected.count() > 0 and rejected.where("value = encode('x', 'UTF-8')").count() == 0


def test_ranges_of_offsets(spark, small_buckets):
    def records(offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")

    seen, handled = spark.createDataFrame([], RANGES), set()
    for offsets in ([3, 4, 5, 5], list(range(10, 60)), [6, 7, 9, 5, 12], [8, 0], [1, 2, 70]):
        new = sorted(r["offset"] for r in first_deliveries(records(offsets), seen).collect())
        assert new == sorted(set(offsets) - handled)
        handled |= set(offsets)
        seen = spark.createDataFrame(add_offsets(seen, records(offsets)).collect(), RANGES)
    assert sorted((r["low"], r["high"]) for r in seen.collect()) == [(0, 59), (70, 70)]
