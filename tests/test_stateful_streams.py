"""Per-key stateful stream processors equal the batch operators over several micro-batches."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from rivulet.operators import alerts, rolling
from rivulet.schemas import CAR_PASSES, READINGS
from rivulet.sources.tables import read_table
from rivulet.streaming import io
from rivulet.streaming.stateful import jump_alert_stream, rolling_max_stream, running_count_stream


def staged(spark, df, parts, base):
    """Write ``df`` as ``parts`` folders in arrival order, one per micro-batch."""
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        df.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).write.parquet(os.path.join(base, "src", f"p{i}"))
    return os.path.join(base, "src")


def run(spark, stream, base, name):
    out = os.path.join(base, name)
    io.run_to_end(io.start_append(stream, out, os.path.join(base, f"ck-{name}")), 300)
    return spark.read.parquet(out)


def test_streams_equal_batch(spark):
    folder = f"{data_root()}/sf0.001"
    base = tempfile.mkdtemp(prefix="rivulet-tws-")
    readings = read_table(spark, folder, "readings")
    src = staged(spark, readings, 3, os.path.join(base, "r"))
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    counts = run(spark, running_count_stream(stream), base, "counts")
    assert sorted(tuple(r) for r in counts.select("seq", "id", "cnt").collect()) == \
        sorted(tuple(r) for r in rolling.running_count(readings.select("seq", "id"), ["id"]).collect())
    jumps = run(spark, jump_alert_stream(stream), base, "jumps")
    want = alerts.jump_alerts(readings.select("seq", "id", "temperature"), 10.0)
    assert sorted(tuple(r) for r in jumps.select("seq", "id", "temperature", "prev_temperature").collect()) == \
        sorted(tuple(r) for r in want.collect())

    cars = read_table(spark, folder, "car_passes")
    csrc = staged(spark, cars, 3, os.path.join(base, "c"))
    cstream = spark.readStream.schema(CAR_PASSES).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(csrc)
    got = run(spark, rolling_max_stream(cstream), base, "rolling")
    assert sorted(tuple(r) for r in got.select("seq", "car_id", "monitor_id", "time_str", "speed").collect()) == \
        sorted(tuple(r) for r in rolling.rolling_max(cars).collect())


def test_rising_alert_stream_one_row_per_batch(spark):
    """Scripted stream: one reading per micro-batch, then a far-future sentinel that closes the input."""
    from rivulet.operators.alerts import rising_alerts
    from rivulet.streaming.stateful import rising_alert_stream

    base = tempfile.mkdtemp(prefix="rivulet-rising-")
    rows = [(1, "sensor_1", 199, 35.8), (2, "sensor_6", 201, 15.4), (3, "sensor_7", 202, 6.7),
            (4, "sensor_10", 205, 38.1), (5, "sensor_1", 207, 36.3), (6, "sensor_1", 209, 32.8),
            (7, "sensor_1", 212, 37.1)]
    schema = "seq bigint, id string, ts bigint, temperature double"
    sentinel = (8, "end-of-input", 10 ** 9, None)
    for r in rows + [sentinel]:
        spark.createDataFrame([r], schema).write.parquet(os.path.join(base, "src", f"b{r[0]:03d}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(os.path.join(base, "src"))
    got = run(spark, rising_alert_stream(stream), base, "alerts").where("id != 'end-of-input'")
    want = rising_alerts(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert got.count() == 4
