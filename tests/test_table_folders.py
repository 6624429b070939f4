"""Streams read a table that is a folder of Parquet files like one that is a single file."""

import datetime
import glob
import random
import shutil

import pytest

from rivulet.jobs import cars, queue, sensors, streams
from rivulet.schemas import TABLES

JOBS = [
    (cars.car_trip_stream, "car_passes"),
    (streams.sensor_append_stream, "sensor_log"),
    (sensors.rising_temperature_alert_stream, "readings"),
    (sensors.sensor_coldest_stream, "readings"),
    (sensors.sensor_over_rows_stream, "readings"),
    (sensors.sensor_silence_stream, "readings"),
    (sensors.sensor_top2_changelog, "readings"),
    (sensors.sensor_tumble_stream, "readings"),
    (streams.word_count_stream, "text_lines"),
    (queue.traffic_recent_speed_stream, "frames"),
]


def made_up(name):
    """Rows made up for the test."""
    rng = random.Random(7)
    start = datetime.datetime(2026, 3, 2, 8)
    times = [start + datetime.timedelta(seconds=7 * i) for i in range(300)]
    if name == "readings":
        return [(i, f"sensor_{rng.randint(1, 3)}", 1772438400 + 3 * i + rng.randint(-5, 5), float(rng.randint(10, 40)), t)
                for i, t in enumerate(times)]
    passes = [(i, rng.randint(1, 5), f"car{rng.randint(1, 4)}", f"{t:%Y-%m-%d %H:%M:%S}", rng.randint(30, 90), t)
              for i, t in enumerate(times)]
    if name == "car_passes":
        return passes
    if name == "frames":
        return [(None, "\t".join(map(str, p[1:5])).encode(), "traffic", 0, p[0], p[5], 0) for p in passes]
    return [(f"sensor_{rng.randint(1, 3)},{1772438400 + i},{rng.randint(10, 40)}.5",) for i in range(300)]


@pytest.mark.parametrize("job, table", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_folder_of_files(spark, tmp_path, job, table):
    rows = spark.createDataFrame(made_up(table), TABLES[table])
    (tmp_path / "file").mkdir()
    rows.coalesce(1).write.parquet(f"{tmp_path}/written")
    shutil.copy(glob.glob(f"{tmp_path}/written/*.parquet")[0], f"{tmp_path}/file/{table}.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/folder/{table}.parquet")
    one, many = (sorted(map(str, job(spark, f"{tmp_path}/{kind}").collect())) for kind in ("file", "folder"))
    assert one == many and one
