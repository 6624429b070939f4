"""Sinks with injected clients and embedded JDBC, user functions and per-task setup."""

import glob
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators import routing, udx
from rivulet.sinks import upserts


def test_merge_into_updates_duplicates_and_adds_new_keys(spark):
    board = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), ("c", 5.0)], "car_id string, speed double")
    latest = spark.createDataFrame([("a", 9), ("b", 7), ("d", 3)], "car_id string, speed int")
    got = sorted(tuple(r) for r in upserts.merge_into(board, latest, "car_id", "speed").collect())
    assert got == [("a", 9.0), ("a", 9.0), ("b", 7.0), ("c", 5.0), ("d", 3.0)]
    again = upserts.merge_into(upserts.merge_into(board, latest, "car_id", "speed"), latest, "car_id", "speed")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_latest_per_key_orders_by_all_columns(spark):
    recs = spark.createDataFrame([("a", 1, 10, 0, 5), ("a", 2, 10, 1, 7), ("a", 3, 9, 5, 9)],
                                 "car_id string, speed int, t int, p int, o int")
    assert upserts.latest_per_key(recs, "car_id", "speed", ["t", "p", "o"]).first().speed == 2


def test_client_writer_sends_every_row_once(spark):
    class ListClient:
        """A stand-in client made up for the test: it appends what it is sent to a file per task."""

        def __init__(self, folder):
            import os as _os

            self.file = open(_os.path.join(folder, f"part-{_os.getpid()}-{id(self)}.txt"), "a", encoding="utf-8")

        def close(self):
            self.file.close()

    out = tempfile.mkdtemp(prefix="rivulet-client-")
    df = spark.range(0, 1234, numPartitions=5).select(F.col("id").cast("string").alias("field"))

    def send(client, batch):
        client.file.write("".join(f"{r.field}\n" for r in batch))

    upserts.write_with_client(df, lambda: ListClient(out), send, batch_size=100)
    written = [line.strip() for p in glob.glob(os.path.join(out, "*.txt")) for line in open(p, encoding="utf-8")]
    assert sorted(map(int, written)) == list(range(1234))


def test_jdbc_upsert_on_embedded_derby(spark):
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("embedded Derby is not on the classpath")
    db = os.path.join(tempfile.mkdtemp(prefix="rivulet-derby-"), "speeds")
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    board = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "car_id string, speed double")
    board.write.option("createTableColumnTypes", "car_id VARCHAR(64), speed DOUBLE").jdbc(url, "speed_board",
                                                                                        properties=props)
    latest = spark.createDataFrame([("a", 9.0), ("c", 3.0)], "car_id string, speed double")
    for _ in range(2):
        upserts.jdbc_upsert(latest, url, "speed_board", "car_id", "speed", props,
                            staging_column_types="car_id VARCHAR(64), speed DOUBLE")
    got = sorted(tuple(r) for r in spark.read.jdbc(url, "speed_board", properties=props).collect())
    assert got == [("a", 9.0), ("b", 2.0), ("c", 3.0)]


def test_mergeable_aggregate_matches_pandas(spark):
    rows = [(f"c{i % 7}", i % 3, (i * 37) % 101) for i in range(3000)] + [("hot", 0, i % 50) for i in range(5000)]
    df = spark.createDataFrame(rows, "car_id string, w int, speed int").repartition(6)
    got = udx.aggregate_mergeable(df, ["car_id", "w"], udx.SpeedStats(), flush_rows=3)
    want = pd.DataFrame(rows, columns=["car_id", "w", "speed"]).groupby(["car_id", "w"])["speed"]
    exp = {k: (len(g), g.mean(), g.max()) for k, g in want}
    res = {(r.car_id, r.w): (r.cnt, r.avg_speed, r.max_speed) for r in got.collect()}
    assert res.keys() == exp.keys()
    for k, (n, mean, mx) in exp.items():
        assert res[k][0] == n and abs(res[k][1] - mean) < 1e-9 and res[k][2] == mx


def test_rich_map_runs_setup_and_teardown_once_per_task(spark):
    marks = tempfile.mkdtemp(prefix="rivulet-rich-")
    df = spark.range(0, 500, numPartitions=4).select(F.col("id").cast("string").alias("car_id"))

    def setup(index):
        with open(os.path.join(marks, f"setup-{index}"), "a") as f:
            f.write("x")
        return index

    def teardown(index, resource):
        with open(os.path.join(marks, f"teardown-{index}"), "a") as f:
            f.write("x")

    def tag(batch, index, resource):
        return pd.DataFrame({"car_id": batch["car_id"], "subtask": pd.Series([resource] * len(batch), dtype="int32")})

    out = udx.rich_map(df, tag, "car_id string, subtask int", setup, teardown).collect()
    assert len(out) == 500 and {r.subtask for r in out} <= {0, 1, 2, 3}
    for kind in ("setup", "teardown"):
        files = glob.glob(os.path.join(marks, f"{kind}-*"))
        assert len(files) == 4 and all(open(f).read() == "x" for f in files)


def test_labelled_lines(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert routing.labelled_lines(df, "high").first().line == "high> 1,null"


def test_written_routes_come_from_one_pass(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rivulet-routes-"), "routes")
    df = spark.createDataFrame([(1, 31.0), (2, 30.0), (3, None)], "seq bigint, temperature double")
    routing.write_routes(routing.side_output(df), out)
    back = spark.read.parquet(out)
    assert sorted((r.seq, r.output) for r in back.collect()) == [(1, "main"), (2, "lowTemp"), (3, "lowTemp")]


def test_sources_and_rolling_sum(spark):
    from rivulet.operators.rolling import rolling_sum
    from rivulet.sources.files import from_values, read_csv_table, read_text

    nums = from_values(spark, [(i, "k", i) for i in range(1, 6)], "seq bigint, key string, v int")
    assert [r.sum_v for r in rolling_sum(nums, ["key"], "v").orderBy("seq").collect()] == [1, 3, 6, 10, 15]
    folder = tempfile.mkdtemp(prefix="rivulet-text-")
    with open(os.path.join(folder, "hello.txt"), "w", encoding="utf-8") as f:
        f.write("hello you\nhello\n")
    assert [r.value for r in read_text(spark, folder).collect()] == ["hello you", "hello"]
    csv = os.path.join(folder, "sensor.csv")
    with open(csv, "w", encoding="utf-8") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n")
    table = read_csv_table(spark, csv, "id string, ts bigint, temperature double", view="csv_sensors")
    assert spark.sql("SELECT id FROM csv_sensors WHERE temperature < 20").first().id == "sensor_6"
    assert table.count() == 2


def test_renamed_view_schema(spark):
    from rivulet.operators.routing import renamed_view, schema_text

    df = spark.createDataFrame([("a", 1, 2.0)], "id string, ts bigint, temperature double")
    text = schema_text(renamed_view(df, "renamed_probe"))
    assert "temp: double" in text and "ts: long" in text


def test_sensor_jobs_leave_functions_and_views_for_sql(spark, sf0001):
    from rivulet.jobs import sensors

    for job in (sensors.sensor_udaf_avg, sensors.sensor_id_hash, sensors.sensor_lateral_join, sensors.sensor_select_where):
        job(spark, sf0001)
    assert spark.sql("SELECT scaled_hash('sensor_1', 23)").first()[0] == -1036124876
    assert spark.sql("SELECT mean_of(temperature) FROM sensor_readings WHERE id = 'sensor_1'").first()[0] is not None
    pieces = spark.sql("SELECT t, p.* FROM VALUES ('a_b__'), (''), ('__'), ('_c'), (null) AS v(t), LATERAL split_pieces(t) p")
    assert sorted(tuple(r) for r in pieces.collect()) == [("", "", 0), ("_c", "", 0), ("_c", "c", 1), ("a_b__", "a", 1), ("a_b__", "b", 1)]
