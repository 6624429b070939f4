"""Sensor hours over three sources, on rows made up for the test."""

from datetime import datetime

from rivulet.jobs.sensors import sensor_hourly_report
from rivulet.schemas import TABLES


def test_copies_count_once_and_rejects_are_kept(spark, tmp_path):
    nan = float("nan")
    at = datetime(2026, 1, 1)
    readings = [(1, "a", 3600, 1.0, at), (2, "a", 3600, 1.0, at), (3, "a", 3700, nan, at), (4, "a", 3700, None, at), (5, "b", 10, 5.0, at)]
    log = [("a,3600, 1.0 ,more",), ("a,7199,3",), ("a,1772409830000,3",), ("-a,-5,3",), ("",), (None,), ("b,10,NaN",)]
    frames = [(None, v, t, 0, i, at, 0) for i, (v, t) in enumerate([
        (b"a,3600,1", "sensor"), (b"b,11,7", "sensor"), (b"b\xff,11,7", "sensor"), (b"b,11,9", "traffic"), (None, "sensor")])]
    for name, rows in (("readings", readings), ("sensor_log", log), ("frames", frames)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(tuple(r)[:1] + (r["hour_start"].minute,) + tuple(r)[2:] for r in
                 sensor_hourly_report(spark, str(tmp_path), str(tmp_path / "kept")).collect())
    assert got == [("a", 0, 3, 1, 1.0, 2.0, 3.0), ("b", 0, 3, 1, 5.0, 6.0, 7.0)]
    assert spark.read.parquet(str(tmp_path / "kept")).where("NOT valid").count() == 6
