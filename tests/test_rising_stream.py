"""The live rising alert equals a row-by-row simulation, however the stream is cut, and after a restart."""

import math
from datetime import timedelta

import pytest

from rivulet.plans import prefix
from rivulet.schemas import READINGS
from rivulet.sources.tables import read_table
from rivulet.streaming.io import read_parquet_stream
from rivulet.streaming.rising import rising_alerts


def simulated(rows, wait=timedelta(seconds=10)):
    last, armed, out = {}, {}, []

    def fire(sensor):
        seq, at = armed.pop(sensor)
        out.append((seq, sensor, at, at + wait))

    for r in rows:
        sensor, temperature = r["id"], r["temperature"]
        if sensor in armed and armed[sensor][1] + wait <= r["arrived_at"]:
            fire(sensor)
        if temperature is None or math.isnan(temperature):
            continue
        if temperature > last.get(sensor, -math.inf):
            armed.setdefault(sensor, (r["seq"], r["arrived_at"]))
        else:
            armed.pop(sensor, None)
        last[sensor] = temperature
    for sensor in list(armed):
        fire(sensor)
    return sorted(out, key=str)


@pytest.mark.parametrize("parts, rows_per_range", [(1, prefix.DEFAULT_ROWS_PER_BUCKET), (3, 40), (10, prefix.DEFAULT_ROWS_PER_BUCKET)])
def test_equals_simulation(spark, sf0001, tmp_path, monkeypatch, parts, rows_per_range):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", rows_per_range)
    rows = read_table(spark, sf0001, "readings")
    low, high = rows.selectExpr("min(seq)", "max(seq)").first()
    source, base = str(tmp_path / "source"), str(tmp_path / "base")
    cuts = [low + (high + 1 - low) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        rows.where(f"seq >= {cuts[i]} AND seq < {cuts[i + 1]}").coalesce(1).write.mode("append").parquet(source)
        if i in (parts // 2, parts - 1):  # stopped halfway and started again
            result = rising_alerts(read_parquet_stream(spark, source, READINGS, max_files_per_trigger=1), base)
    wanted = simulated(rows.orderBy("seq").collect())
    assert sorted((tuple(r) for r in result.collect()), key=str) == wanted
    assert len(wanted) > 100


def test_a_busy_sensor_runs_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 20_000)
    rows = spark.range(200_000).selectExpr(
        "id AS seq", "'s' AS id", "id AS ts", "CAST(id % 50 AS DOUBLE) AS temperature", "timestamp_seconds(id) AS arrived_at")
    rows.write.parquet(str(tmp_path / "source"))
    got = rising_alerts(read_parquet_stream(spark, str(tmp_path / "source"), READINGS), str(tmp_path / "base"))
    # 50 rows of a rise: armed at its second row (a fall comes first), then at each row that makes a deadline fire.
    seqs = sorted(r["seq"] for r in got.collect())
    assert seqs[:6] == [0, 10, 20, 30, 40, 51] and len(seqs) == 5 + 3999 * 4 + 1
