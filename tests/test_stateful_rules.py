"""Stateful jobs against a literal row-by-row simulation of their rules."""

import collections
import math

import duckdb
import pandas as pd
import pytest

from conftest import data_root
from rivulet.jobs import lines, sensors
from rivulet.operators import alerts


def readings_in_order(folder):
    return duckdb.sql(f"SELECT * FROM '{folder}/readings.parquet' ORDER BY seq").df()


def simulate_rising(rows, interval=10, bound=2, initial=-math.inf):
    out, state, top = [], {}, None
    for r in rows.itertuples():
        wm = None if top is None else top - bound
        st = state.setdefault(r.id, {"last": initial, "deadline": None, "armed": None})
        if st["deadline"] is not None and wm is not None and st["deadline"] <= wm:
            out.append((r.id, st["armed"], st["deadline"]))
            st["deadline"] = st["armed"] = None
        if not pd.isna(r.temperature):
            if r.temperature > st["last"]:
                if st["deadline"] is None:
                    st["deadline"], st["armed"] = r.ts + interval, r.ts
            else:
                st["deadline"] = st["armed"] = None
            st["last"] = r.temperature
        top = r.ts if top is None else max(top, r.ts)
    out += [(k, st["armed"], st["deadline"]) for k, st in state.items() if st["deadline"] is not None]
    return collections.Counter(out)


def simulate_lateness(rows, size=15, bound=2, lateness=60):
    out, top, windows = [], None, {}

    def coldest(members):
        present = [m for m in members if not pd.isna(m[2])]
        return min(present, key=lambda m: (m[2], m[0])) if present else (None, None, None)

    for r in rows.itertuples():
        wm = None if top is None else top - bound
        end = (r.ts // size) * size + size
        temp = None if pd.isna(r.temperature) else r.temperature
        if wm is not None and wm >= end + lateness:
            out.append(("late", r.id, end, r.seq, r.seq, r.ts, temp))
        else:
            w = windows.setdefault((r.id, end), {"rows": [], "fired": False})
            w["rows"].append((r.seq, r.ts, temp))
            if wm is not None and wm >= end:
                w["fired"] = True
                out.append(("refire", r.id, end, r.seq) + coldest(w["rows"]))
        top = r.ts if top is None else max(top, r.ts)
        for (k, e), w in windows.items():
            if not w["fired"] and e <= top - bound:
                w["fired"] = True
                out.append(("fire", k, e, r.seq) + coldest(w["rows"]))
    for (k, e), w in windows.items():
        if not w["fired"]:
            out.append(("fire", k, e, None) + coldest(w["rows"]))
    return collections.Counter(out)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_rising_alert_matches_simulation(spark, folder, small_buckets):
    got = collections.Counter((r.id, r.armed_at, r.fired_at)
                              for r in sensors.rising_temperature_alert(spark, folder).collect())
    assert got == simulate_rising(readings_in_order(folder))


@pytest.mark.parametrize("rows_per_bucket", ["1", "1000"])
def test_rising_alert_on_odd_rows(spark, rows_per_bucket):
    """Null sensors are one sensor, rises without a time arm nothing, missing temperatures are skipped, NaN is above all."""
    rows = [(1, None, 100, 5.0), (2, "a", None, 1.0), (3, "a", 101, 2.0), (4, "a", 105, None), (5, None, 112, 4.0), (6, "a", 113, 3.0),
            (7, "a", 114, 3.0), (8, None, 115, math.nan), (9, "b", 116, 1.0), (10, "a", 117, None)]
    spark.conf.set("spark.rivulet.scan.rowsPerBucket", rows_per_bucket)
    try:
        found = alerts.rising_alerts(spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")).collect()
    finally:
        spark.conf.unset("spark.rivulet.scan.rowsPerBucket")
    assert {tuple(r) for r in found} == {("a", 101, 111), (None, 115, 125), ("b", 116, 126)} and len(found) == 3


def test_window_lateness_matches_simulation(spark, small_buckets):
    folder = f"{data_root()}/sf0.001"
    got = collections.Counter(
        (r.kind, r.id, int(r.window_end.timestamp()), r.trigger_seq, r.seq, r.ts, r.temperature)
        for r in sensors.sensor_window_lateness(spark, folder).collect())
    assert got == simulate_lateness(readings_in_order(folder))


def table_lines(folder, name):
    return duckdb.sql(f"SELECT value FROM read_parquet('{folder}/{name}.parquet', file_row_number = true) "
                      "ORDER BY file_row_number").df()["value"].tolist()


def java_split(text, sep):
    if text == "":
        return [""]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse_sensor_line(text):
    import re
    f = java_split(text, ",")
    if len(f) < 3 or not re.fullmatch(r"-?[0-9]+", f[1]) or not -2**63 <= int(f[1]) < 2**63:
        return None
    t = f[2].strip(" ")
    if not (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or t == "NaN"):
        return None
    return f[0], int(f[1]), float(t)


def test_log_jump_alert_in_line_order(spark, folder, small_buckets):
    last, want = {}, collections.Counter()
    for text in table_lines(folder, "sensor_log"):
        parsed = parse_sensor_line(text)
        if parsed is None:
            continue
        sid, _, temp = parsed
        if sid in last and not math.isnan(abs(temp - last[sid])) and abs(temp - last[sid]) >= 10.0:
            want[(sid, temp, last[sid])] += 1
        last[sid] = temp
    got = collections.Counter((r.id, r.temperature, r.prev_temperature)
                              for r in lines.sensor_log_jump_alert(spark, folder).collect())
    assert got == want


def test_log_tumble_job_in_line_order(spark, folder, small_buckets):
    top, kept = None, collections.defaultdict(list)
    for text in table_lines(folder, "sensor_log"):
        parsed = parse_sensor_line(text)
        if parsed is None:
            continue
        sid, ts, temp = parsed
        if len(str(abs(ts))) > 10:  # no epoch seconds: the line is set aside
            continue
        end = (ts // 10) * 10 + 10
        if top is None or end > top - 2:
            kept[(sid, end)].append(temp)
        top = ts if top is None else max(top, ts)
    from pyspark.sql import functions as F

    out = lines.sensor_log_tumble_job(spark, folder).withColumn("end_s", F.unix_seconds("window_end"))
    got = {(r.id, r.end_s): (r.is_add, r.cnt, r.avg_temp) for r in out.drop("window_end").collect()}
    assert got.keys() == kept.keys()
    for k, temps in kept.items():
        is_add, cnt, avg = got[k]
        mean = sum(temps) / len(temps)
        assert is_add and cnt == len(temps)
        assert (math.isnan(mean) and math.isnan(avg)) or math.isclose(avg, mean, rel_tol=1e-9)


def long_rising_rows():
    """Made-up readings: sensor "a" rises over long stretches (a few drops, some nulls, late arrivals)."""
    import random
    rng = random.Random(7)
    rows = []
    for seq in range(1, 401):
        key = "a" if rng.random() < 0.8 else "b"
        ts = seq // 2 + rng.randint(-6, 3)
        if seq % 13 == 0:
            temp = None
        elif key == "a":
            temp = seq * 0.1 - (50.0 if seq % 97 == 0 else 0.0)
        else:
            temp = float(rng.randint(0, 5))
        rows.append((seq, key, ts, temp))
    return rows


@pytest.mark.parametrize("buckets", ["1", "5", "40"])
def test_rising_alert_long_segments_match_simulation(spark, buckets):
    from rivulet.operators.alerts import rising_alerts
    rows = long_rising_rows()
    frame = pd.DataFrame(rows, columns=["seq", "id", "ts", "temperature"])
    spark.conf.set("spark.rivulet.scan.rowsPerBucket", buckets)
    try:
        df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")
        got = collections.Counter((r.id, r.armed_at, r.fired_at) for r in rising_alerts(df, 10, 2).collect())
    finally:
        spark.conf.unset("spark.rivulet.scan.rowsPerBucket")
    want = simulate_rising(frame)
    assert sum(want.values()) > 20
    assert got == want


@pytest.mark.parametrize("buckets", [None, "5"])
def test_rising_alert_initial_reading(spark, buckets):
    from rivulet.operators.alerts import rising_alerts
    # Made-up readings: first readings at, below and above the initial value 20.
    rows = [(1, "a", 100, 20.0), (2, "b", 101, 19.0), (3, "c", 102, 25.0), (4, "a", 103, 21.0),
            (5, "b", 104, 18.0), (6, "c", 130, 26.0), (7, "a", 131, 22.0), (8, "b", 132, 30.0)]
    frame = pd.DataFrame(rows, columns=["seq", "id", "ts", "temperature"])
    if buckets:
        spark.conf.set("spark.rivulet.scan.rowsPerBucket", buckets)
    try:
        df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")
        for initial in (None, 20.0):
            got = collections.Counter((r.id, r.armed_at, r.fired_at)
                                      for r in rising_alerts(df, 10, 2, initial=initial).collect())
            want = simulate_rising(frame, initial=-math.inf if initial is None else initial)
            assert got == want
        assert ("a", 100, 110) not in simulate_rising(frame, initial=20.0)
    finally:
        spark.conf.unset("spark.rivulet.scan.rowsPerBucket")
