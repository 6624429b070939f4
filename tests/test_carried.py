"""Order-exact streams give the same result however the input is cut, and after a restart."""

import pytest
from pyspark.sql import functions as F

import compare
from rivulet.jobs.sensors import SQL
from rivulet.operators import alerts
from rivulet.schemas import READINGS
from rivulet.sources.tables import read_table
from rivulet.streaming import carried, silence
from rivulet.streaming.io import read_parquet_stream

STREAMS = {
    "sensor_tumble_stream": carried.closed_windows,
    "sensor_over_rows_stream": carried.moving_rows,
    "sensor_coldest_stream": carried.coldest_readings,
    "sensor_silence_stream": silence.silences,
}


@pytest.mark.parametrize("name", STREAMS)
def test_batches_and_restart_change_nothing(spark, sf0001, tmp_path, name):
    readings = read_table(spark, sf0001, "readings").where("seq IS NOT NULL")
    low, high = readings.selectExpr("min(seq)", "max(seq)").first()
    source, base, parts = str(tmp_path / "source"), str(tmp_path / "base"), 4
    cuts = [low + (high + 1 - low) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        readings.where(f"seq >= {cuts[i]} AND seq < {cuts[i + 1]}").coalesce(1).write.mode("append").parquet(source)
        if i % 2:
            result = STREAMS[name](read_parquet_stream(spark, source, READINGS, max_files_per_trigger=1), base)
    problem = compare.diff(result, compare.duckdb_views(sf0001), SQL[name])
    assert problem is None, problem


def test_moving_rows_read_a_batch_three_times(spark, tmp_path):
    """For its size, for the watermarks and for the frames; what is carried comes from the written output."""
    source, seen = str(tmp_path / "source"), spark.sparkContext.accumulator(0)
    spark.createDataFrame([(i, f"s{i % 3}", 100 + i, float(i), None) for i in range(60)], READINGS).coalesce(1).write.parquet(source)
    counted = F.udf(lambda ts: seen.add(1) or ts, "bigint").asNondeterministic()
    readings = read_parquet_stream(spark, source, READINGS).withColumn("ts", counted("ts"))
    assert carried.moving_rows(readings, str(tmp_path / "base")).count() == 60
    assert seen.value <= 3 * 60


def test_odd_rows_keep_their_places(spark, tmp_path):
    """Rows without a time are kept until the first time is known, and come first; copies and null sensors are ordinary rows."""
    source, base = str(tmp_path / "source"), str(tmp_path / "base")
    first = [(1, "a", None, 1.0), (2, None, 50, 2.0), (3, "a", 50, None), (3, "a", 50, None), (3, "a", 50, None), (4, "a", None, 9.0)]
    second = [(5, None, 60, 4.0), (6, "a", 58, 5.0), (7, "a", 57, 7.0), (8, "a", None, 9.0)]
    for rows in (first, second):
        spark.createDataFrame([(*r, None) for r in rows], READINGS).coalesce(1).write.mode("append").parquet(source)
        result = carried.moving_rows(read_parquet_stream(spark, source, READINGS, max_files_per_trigger=1), base)
    assert sorted(map(tuple, result.collect()), key=str) == sorted([
        (1, "a", None, 1, 1.0), (2, None, 50, 1, 2.0), (3, "a", 50, 2, 1.0), (3, "a", 50, 3, 1.0), (3, "a", 50, 3, None),
        (5, None, 60, 2, 3.0)], key=str)


def test_long_rise_is_not_gathered(spark):
    rows = spark.range(60_000).selectExpr("id AS seq", "'s' AS id", "id AS ts", "CAST(id AS DOUBLE) AS temperature")
    # Armed at 0; each deadline fires 12 rows later, when the watermark reaches it, and that row arms anew.
    fired = sorted(r["armed_at"] for r in alerts.rising_alerts(rows).collect())
    assert fired[:3] == [0, 13, 26] and len(fired) == len(range(0, 60_000, 13))
