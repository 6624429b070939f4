"""Streams that follow each key equal a row-by-row simulation, however they are cut, and after a restart."""

import math

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from rivulet.plans import prefix
from rivulet.jobs.queue import traffic
from rivulet.schemas import CAR_PASSES, QUEUE_RECORDS, READINGS
from rivulet.sources.queue import distinct_records, on_topics
from rivulet.sources.tables import read_table
from rivulet.streaming import keyed
from rivulet.streaming.io import read_parquet_stream


def changes(rows, n=2):
    best, out = {}, []
    for r in rows:
        if r["temperature"] is None or math.isnan(r["temperature"]):
            continue
        old = best.get(r["id"], [])
        new = best[r["id"]] = sorted([*old, r["temperature"]], reverse=True)[:n]
        for rank, temp in enumerate(new, 1):
            before = old[rank - 1] if rank <= len(old) else None
            if before != temp:
                out += [(r["seq"], False, r["id"], rank, before)] * (before is not None) + [(r["seq"], True, r["id"], rank, temp)]
    return out


def trips(rows, gap=1800):
    groups, latest = [], {}
    for r in rows:
        if r["car_id"] == "00000000":
            continue
        own = latest.get(r["car_id"])
        if own is None or (r["arrived_at"] - own[-1]["arrived_at"]).total_seconds() > gap:
            own = latest[r["car_id"]] = []
            groups.append(own)
        own.append(r)
    out = []
    for own in groups:
        top = max(own, key=lambda r: (r["speed"], -r["seq"]))
        out.append((own[0]["car_id"], own[0]["seq"], own[0]["arrived_at"], own[-1]["arrived_at"], own[0]["monitor_id"],
                    own[-1]["time_str"], len({(r["monitor_id"], r["time_str"], r["speed"]) for r in own}), top["speed"],
                    top["monitor_id"]))
    return out


CASES = {"top": ("readings", READINGS, keyed.top_changelog, changes), "trips": ("car_passes", CAR_PASSES, keyed.closed_trips, trips)}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("rows_per_range", [prefix.DEFAULT_ROWS_PER_BUCKET, 300])
def test_equals_simulation(spark, sf0001, tmp_path, monkeypatch, name, rows_per_range):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", rows_per_range)
    table, schema, stream, simulated = CASES[name]
    rows = read_table(spark, sf0001, table)
    low, high = rows.selectExpr("min(seq)", "max(seq)").first()
    source, base, parts = str(tmp_path / "source"), str(tmp_path / "base"), 3
    cuts = [low + (high + 1 - low) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        rows.where(f"seq >= {cuts[i]} AND seq < {cuts[i + 1]}").coalesce(1).write.mode("append").parquet(source)
        if i:
            result = stream(read_parquet_stream(spark, source, schema, max_files_per_trigger=1), base)
    wanted = simulated(rows.orderBy("seq").collect())
    assert sorted(tuple(r) for r in result.collect()) == sorted(wanted)
    assert len(wanted) > 100


def test_recent_speeds_equal_simulation(spark, sf0001, tmp_path):
    records = on_topics(read_table(spark, sf0001, "frames"), ["traffic"])
    middle = records.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    source, base = str(tmp_path / "source"), str(tmp_path / "base")
    again = records.orderBy("timestamp").limit(20)  # delivered a second time, with the later half
    for part in (records.where(records["timestamp"] <= middle), records.where(records["timestamp"] > middle).union(again)):
        part.coalesce(1).write.mode("append").parquet(source)
        result = keyed.recent_speeds(read_parquet_stream(spark, source, QUEUE_RECORDS, max_files_per_trigger=1), base)
    speeds, wanted = {}, {}
    for r in distinct_records(traffic(spark, sf0001).where("valid")).orderBy("timestamp", "partition", "offset").collect():
        own = speeds.setdefault(r["car_id"], [])
        own.append(r["speed"])
        if len(own) % 2 == 0:
            wanted[r["partition"], r["offset"]] = r["car_id"], pytest.approx(sum(own[-10:]) / len(own[-10:]))
    assert {(r[0], r[1]): (r[2], r[3]) for r in result.collect()} == wanted
    assert result.count() == len(wanted) > 10


def test_recent_speeds_move_records_and_messages_once(spark, tmp_path, monkeypatch):
    """Values stay where they were read, copies meet once, and a car's messages meet once. Records made up for the test."""
    made = [(None, f"{i % 4}\tcar{i % 7}\t2026-03-02 08:00:00\t{40 + i}".encode(), "traffic", 0, i, None, 0) for i in range(80)]
    made += [(None, value, "traffic", 0, 100 + i, None, 0) for i, value in enumerate([b"no message", None, b"1\t\t\t50"])]
    source, base, plans, write = str(tmp_path / "source"), str(tmp_path / "base"), [], DataFrameWriter.parquet
    spark.createDataFrame(made + made[:5], QUEUE_RECORDS).coalesce(1).write.parquet(source)

    def noted(writer, path, *args, **options):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    result = keyed.recent_speeds(read_parquet_stream(spark, source, QUEUE_RECORDS), base)
    output, carry = (next(plan for path, plan in plans if f"/{part}/" in path) for part in ("out", "state"))
    assert output.count("Exchange hashpartitioning(car_id") == 1 and "Exchange" not in carry
    assert result.count() == sum(len(range(car, 80, 7)) // 2 for car in range(7))
    bad = spark.read.parquet(f"{base}/out").where("NOT valid").select("offset", "value").collect()
    assert {(r[0], r[1] and bytes(r[1])) for r in bad} == {(100, b"no message"), (101, None)}
