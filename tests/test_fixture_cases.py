"""Small hand-checked cases: the seven-row sensor sample, the five-row car sample, the lateness script."""

import math

import pytest
from pyspark.sql import functions as F

from rivulet.operators import aggregates, alerts, lateness, rolling, routing, udx, windows

BASE = 1547718000
SENSOR_ROWS = [(1, "sensor_1", 199, 35.8), (2, "sensor_6", 201, 15.4), (3, "sensor_7", 202, 6.7),
               (4, "sensor_10", 205, 38.1), (5, "sensor_1", 207, 36.3), (6, "sensor_1", 209, 32.8),
               (7, "sensor_1", 212, 37.1)]
CAR_SPEEDS = [5, 58, 7, 2, 38]


@pytest.fixture(params=[None, "2"], ids=["one-bucket", "buckets"])
def readings(request, spark):
    if request.param:
        spark.conf.set("spark.rivulet.scan.rowsPerBucket", request.param)
    rows = [(s, i, BASE + t, v) for s, i, t, v in SENSOR_ROWS]
    yield spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")
    spark.conf.unset("spark.rivulet.scan.rowsPerBucket")


@pytest.fixture()
def car_rows(spark):
    rows = [(i, 310999000000 + m, "00000000", f"2014-08-20 14:10:0{i}", s)
            for i, (m, s) in enumerate(zip([2204, 14801, 3001, 14801, 5], CAR_SPEEDS), start=1)]
    return spark.createDataFrame(rows, "seq bigint, monitor_id bigint, car_id string, time_str string, speed int")


def test_count_avg_and_udaf(spark, readings):
    got = {r.id: (r.cnt, round(r.avg_temp, 6)) for r in aggregates.count_avg(readings).collect()}
    assert got["sensor_1"] == (4, 35.5) and got["sensor_6"] == (1, 15.4)
    acc = udx.MeanAccumulator()
    native = {r.id: r.avg_temp for r in acc.aggregate(readings, ["id"], "temperature", "avg_temp").collect()}
    readings.createOrReplaceTempView("fixture_readings")
    fn = acc.register(spark, "fixture_mean")
    sql = {r.id: r.a for r in spark.sql(f"SELECT id, {fn}(temperature) a FROM fixture_readings GROUP BY id").collect()}
    assert native.keys() == sql.keys()
    assert all(math.isclose(native[k], sql[k]) for k in native)


def test_changelog_counts(readings):
    changes = rolling.count_avg_changelog(readings).collect()
    assert len(changes) == 10 and sum(r.is_add for r in changes) == 7


def test_tumble_and_window_min(spark, readings):
    got = sorted((r.id, int(r.window_end.timestamp()) - BASE, r.cnt, round(r.avg_temp, 4))
                 for r in windows.tumble_count_avg(readings, 10).collect())
    assert [g for g in got if g[0] == "sensor_1"] == [("sensor_1", 200, 1, 35.8), ("sensor_1", 210, 2, 34.55),
                                                      ("sensor_1", 220, 1, 37.1)]
    assert len(got) == 6
    readings.createOrReplaceTempView("fixture_tumble")
    sql = sorted((r.id, int(r.window_end.timestamp()) - BASE, r.cnt, round(r.avg_temp, 4))
                 for r in windows.tumble_count_avg_sql(spark, "fixture_tumble", 10).collect())
    assert sql == got
    mins = windows.window_min(readings, 15).collect()
    assert len(mins) == 5
    assert sorted(r.temperature for r in mins if r.id == "sensor_1") == [32.8, 37.1]


def test_over_rows_api_and_sql(spark, readings):
    got = sorted((r.seq, r.cnt, round(r.avg_temp, 4)) for r in windows.over_rows(readings).collect()
                 if r.id == "sensor_1")
    assert got == [(1, 1, 35.8), (5, 2, 36.05), (6, 3, 34.9667), (7, 3, 35.4)]
    readings.createOrReplaceTempView("fixture_over")
    for named in (True, False):
        sql = sorted((r.seq, r.cnt, round(r.avg_temp, 4)) for r in
                     windows.over_rows_sql(spark, "fixture_over", named).collect() if r.id == "sensor_1")
        assert sql == got


def test_running_count_and_jumps(readings):
    counts = [r.cnt for r in rolling.running_count(readings, ["id"]).orderBy("seq").collect()]
    assert counts == [1, 1, 1, 1, 2, 3, 4]
    assert alerts.jump_alerts(readings, 10.0).count() == 0
    got = sorted((r.temperature, r.prev_temperature) for r in alerts.jump_alerts(readings, 3.0).collect())
    assert got == [(32.8, 36.3), (37.1, 32.8)]


def test_rising_alert_event_time(readings):
    got = sorted((r.id, r.fired_at - BASE) for r in alerts.rising_alerts(readings, 10, 2).collect())
    assert got == [("sensor_1", 222), ("sensor_10", 215), ("sensor_6", 211), ("sensor_7", 212)]


def test_side_output_and_select(spark, readings):
    routes = [r.output for r in routing.side_output(readings).collect()]
    assert routes.count("main") == 5 and routes.count("lowTemp") == 2
    readings.createOrReplaceTempView("fixture_select")
    api = sorted(routing.select_sensor(readings, "sensor_6").collect())
    assert api == sorted(routing.select_sensor_sql(spark, "fixture_select", "sensor_6").collect())
    assert [(r.id, r.temperature) for r in api] == [("sensor_6", 15.4)]


def test_hash_lateral_and_top2(spark, readings):
    hashes = {r.id: r.hash_code for r in udx.with_id_hash(readings).collect()}
    assert hashes == {"sensor_1": -1036124876, "sensor_6": -1036124761, "sensor_7": -1036124738,
                      "sensor_10": -2055098980}
    pieces = udx.lateral_split(readings)
    assert pieces.count() == 14
    assert sorted((r.word, r.length) for r in pieces.where("id = 'sensor_10'").collect()) == [("10", 2),
                                                                                               ("sensor", 6)]
    readings.createOrReplaceTempView("fixture_lateral")
    assert sorted(udx.lateral_split_sql(spark, "fixture_lateral").collect()) == sorted(pieces.collect())
    top = sorted((r.rank, r.temp) for r in aggregates.top_n(readings, ["id"]).collect() if r.id == "sensor_1")
    assert top == [(1, 37.1), (2, 36.3)]
    slot = aggregates.top_n_single_slot(readings, ["id"]).where("id = 'sensor_1'").first()
    assert slot.temp == 37.1


def test_car_rolling_forms(car_rows):
    mx = rolling.rolling_max(car_rows).orderBy("seq").collect()
    assert [r.speed for r in mx] == [5, 58, 58, 58, 58]
    assert {(r.monitor_id, r.time_str) for r in mx} == {(310999002204, "2014-08-20 14:10:01")}
    by = rolling.rolling_max_by(car_rows).orderBy("seq").collect()[-1]
    assert (by.car_id, by.monitor_id, by.best_seq) == ("00000000", 310999014801, 2)
    red = rolling.rolling_reduce(car_rows).orderBy("seq").collect()[-1]
    assert (red.monitor_id, red.time_str, red.speed) == (310999002204, "2014-08-20 14:10:05", 58)


def test_connect_merges_different_shapes(spark):
    high = spark.createDataFrame([("a", 70)], "car_id string, speed int")
    low = spark.createDataFrame([(1, "b", "t", 20)], "seq bigint, car_id string, time_str string, speed int")
    merged = routing.connect(high, low, [F.col("car_id"), F.col("speed"), F.lit("high speed warning").alias("status")],
                             [F.col("car_id"), F.col("speed"), F.lit("normal").alias("status")])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 70, "high speed warning"), ("b", 20, "normal")]


def test_union_keeps_null_speeds(spark):
    cars = spark.createDataFrame([("a", None), ("b", 50), ("c", 51)], "car_id string, speed int")
    assert sorted((r.car_id, r.speed) for r in routing.speed_union(cars).collect()) == [
        ("a", None), ("a", None), ("b", "50"), ("b", "50"), ("c", "51"), ("c", "51")]


def test_car_routes(car_rows):
    assert routing.split_by_speed(car_rows, 60, ("high",)).count() == 0
    assert routing.speed_union(car_rows, 50).count() == 10
    status = [r.status for r in routing.connect_status(car_rows, 50).collect()]
    assert status.count("high speed warning") == 1 and status.count("normal") == 4


def test_count_window_avg(car_rows):
    got = sorted((r.seq, r.avg_speed) for r in windows.count_window_avg(car_rows, 10, 2).collect())
    assert got == [(2, 31.5), (4, 18.0)]


LATENESS_SCRIPT = [(1, 1000, 9.0), (2, 1050, 8.0), (3, 1051, 8.5), (4, 1001, 1.0), (5, 1100, 7.0),
                   (6, 1002, 0.7), (7, 1036, 2.0)]


@pytest.mark.parametrize("buckets", [None, "2"])
def test_lateness_script(spark, buckets):
    if buckets:
        spark.conf.set("spark.rivulet.scan.rowsPerBucket", buckets)
    try:
        df = spark.createDataFrame([(s, "s", t, v) for s, t, v in LATENESS_SCRIPT],
                                   "seq bigint, id string, ts bigint, temperature double")
        out = lateness.window_min_with_lateness(df, 15, 2, 60).collect()
        got = sorted((r.kind, int(r.window_end.timestamp()), r.trigger_seq, r.temperature) for r in out)
        assert got == sorted([
            ("fire", 1005, 2, 9.0), ("refire", 1005, 4, 1.0), ("fire", 1065, 5, 8.0),
            ("late", 1005, 6, 0.7), ("refire", 1050, 7, 2.0), ("fire", 1110, None, 7.0)])
        late = lateness.late_rows(df, 15, 2, 60).collect()
        assert [(r.seq, r.temperature) for r in late] == [(6, 0.7)]
    finally:
        spark.conf.unset("spark.rivulet.scan.rowsPerBucket")


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "seq bigint, id string, ts bigint, temperature double")
    assert alerts.rising_alerts(empty).count() == 0
    assert lateness.window_min_with_lateness(empty).count() == 0
    assert rolling.running_count(empty, ["id"]).count() == 0
    assert windows.over_rows(empty).count() == 0
    assert aggregates.word_count(spark.createDataFrame([], "value string")).count() == 0


def test_boundaries(spark):
    df = spark.createDataFrame([(1, "a", 10, 30.0), (2, "a", 15, 40.0), (3, "a", 20, None), (4, "a", 25, 50.0)],
                               "seq bigint, id string, ts bigint, temperature double")
    assert [r.output for r in routing.side_output(df).orderBy("seq").collect()] == ["lowTemp", "main", "lowTemp",
                                                                                   "main"]
    jumps = sorted((r.seq, r.prev_temperature) for r in alerts.jump_alerts(df, 10.0).collect())
    assert jumps == [(2, 30.0), (4, 40.0)]
    cars = spark.createDataFrame([(1, "c", 50), (2, "c", 60), (3, "c", 61)], "seq bigint, car_id string, speed int")
    assert [r.route for r in routing.split_by_speed(cars).orderBy("seq").collect()] == ["low", "low", "high"]
    assert [r.status for r in routing.connect_status(cars).orderBy("speed").collect()][0] == "normal"
    edge = spark.createDataFrame([(1, "w", 9, 1.0), (2, "w", 10, 2.0)], "seq bigint, id string, ts bigint, temperature double")
    ends = sorted(int(r.window_end.timestamp()) for r in windows.tumble_count_avg(edge, 10).collect())
    assert ends == [10, 20]


def test_ingest_quarantine_law(spark):
    from rivulet.operators import ingest

    lines = spark.createDataFrame([(v,) for v in [
        "s,1,2.5", "s,1,2.5,", "s,1", "", ",,,", "s,-3, 7 ", "s,,1", "s,1,NaN", "s,1,--", " s ,1,1e2,x",
        "s,99999999999999999999,1"]], "value string")
    parsed = ingest.parse_sensor_lines(lines)
    ok = ingest.accepted(parsed, ["id", "ts", "temperature"]).collect()
    bad = ingest.quarantined(parsed, ["value"]).collect()
    assert len(ok) + len(bad) == lines.count()
    assert [(r.id, r.ts) for r in ok] == [("s", 1), ("s", 1), ("s", -3), ("s", 1), (" s ", 1)]
    assert math.isnan(ok[3].temperature) and ok[4].temperature == 100.0
    assert {r.value for r in bad} == {"s,1", "", ",,,", "s,,1", "s,1,--", "s,99999999999999999999,1"}


def test_token_and_field_counts(spark):
    lines = spark.createDataFrame([(v,) for v in ["a b", "a  b", " a", "a ", "", " "]], "value string")
    from rivulet.functions.text import split_fields

    sizes = [r.n for r in lines.select(F.size(split_fields(F.col("value"), " ")).alias("n")).collect()]
    assert sizes == [2, 3, 2, 1, 1, 0]


def test_monitor_hourly_traffic_small(spark):
    from rivulet.operators.aggregates import monitor_hourly_traffic
    # Made-up camera passes: a re-sent copy, '/' and '.0' time forms, a date without clock, an empty time.
    rows = [(1, 7, "A1", "2026-03-02 01:10:00", 40), (2, 7, "A1", "2026-03-02 01:10:00", 40),
            (3, 7, "00000000", "2026/03/02 01:20:00", 0), (4, 7, "B2", "2026-03-02 01:59:59.0", 90),
            (5, 7, "A1", "2026-03-02 01:30:00", 41), (6, 7, "00000000", "2026-03-02 02:00:00", 10),
            (7, 8, "C3", "2026-03-02", 50), (8, 8, "00000000", "", 5), (9, 8, "C3", "2026-03-02 03:00:01", 50)]
    df = spark.createDataFrame(rows, "seq bigint, monitor_id bigint, car_id string, time_str string, speed int")
    got = {(r.monitor_id, None if r.hour is None else r.hour.hour): (r.passes, r.cars, r.unread_passes,
                                                                     round(r.unread_share, 6))
           for r in monitor_hourly_traffic(df).collect()}
    assert got == {(7, 1): (4, 2, 1, 0.25), (7, 2): (1, 0, 1, 1.0), (8, None): (2, 1, 1, 0.5),
                   (8, 3): (1, 1, 0, 0.0)}
