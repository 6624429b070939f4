"""Streaming jobs: stream equals batch, and stop/restart from a checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from rivulet.jobs import lines, sensors, streams
from rivulet.operators.aggregates import count_avg
from rivulet.sources.tables import read_table
from rivulet.streaming import io
from rivulet.streaming.jobs import tumble_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_stream_equals_batch(spark):
    folder = f"{data_root()}/sf0.001"
    assert rows(streams.word_count_stream(spark, folder)) == rows(lines.word_count(spark, folder))


def test_append_stream_equals_batch(spark):
    folder = f"{data_root()}/sf0.001"
    batch = lines.sensor_line_ingest(spark, folder).where("id = 'sensor_1'").select("id", "temperature")
    assert rows(streams.sensor_append_stream(spark, folder)) == rows(batch)


def test_watched_folder_reads_new_files_once(spark):
    folder = f"{data_root()}/sf0.001"
    base = tempfile.mkdtemp(prefix="rivulet-watch-")
    text = read_table(spark, folder, "text_lines")
    parts = text.withColumn("_p", F.pmod(F.xxhash64("value"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_p") == i).select("value").write.text(os.path.join(base, "watch", f"b{i}"))
        got = streams.watched_word_counts(spark, os.path.join(base, "watch", "b*"), os.path.join(base, "state"))
    again = streams.watched_word_counts(spark, os.path.join(base, "watch", "b*"), os.path.join(base, "state"))
    assert rows(got) == rows(again) == rows(lines.word_count(spark, folder))


def test_count_avg_resumes_from_checkpoint(spark):
    folder = f"{data_root()}/sf0.001"
    base = tempfile.mkdtemp(prefix="rivulet-resume-")
    source = os.path.join(base, "source")
    readings = read_table(spark, folder, "readings").withColumn("_p", F.pmod(F.xxhash64("seq"), F.lit(4)))
    for i in range(2):
        readings.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(source)
    first = streams.resumable_count_avg(spark, source, os.path.join(base, "state"))
    for i in range(2, 4):
        readings.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(source)
    final = streams.resumable_count_avg(spark, source, os.path.join(base, "state"))
    want = count_avg(read_table(spark, folder, "readings"))
    assert first.count() > 0
    got = {r.id: (r.cnt, r.avg_temp) for r in final.collect()}
    exp = {r.id: (r.cnt, r.avg_temp) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k, (cnt, avg) in exp.items():
        assert got[k][0] == cnt
        assert (avg is None and got[k][1] is None) or abs(got[k][1] - avg) < 1e-9


def test_native_tumble_stream_closes_windows_in_order(spark):
    base = tempfile.mkdtemp(prefix="rivulet-tumble-")
    src = os.path.join(base, "src")
    spark.createDataFrame([(1, "a", 100, 1.0), (2, "a", 104, 3.0)], "seq bigint, id string, ts bigint, temperature double") \
        .write.parquet(os.path.join(src, "p1"))
    spark.createDataFrame([(3, "a", 130, 5.0)], "seq bigint, id string, ts bigint, temperature double") \
        .write.parquet(os.path.join(src, "p2"))
    stream = spark.readStream.schema("seq bigint, id string, ts bigint, temperature double") \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    q = io.start_append(tumble_stream(stream, 10, 2), os.path.join(base, "out"), os.path.join(base, "ck"))
    io.run_to_end(q)
    out = rows(spark.read.parquet(os.path.join(base, "out")))
    assert [(r[0], r[1], r[2]) for r in out] == [("a", 2, 2.0)]


def test_batch_tumble_drops_rows_behind_the_watermark(spark):
    df = spark.createDataFrame([(1, "a", 100, 1.0), (2, "a", 130, 2.0), (3, "a", 105, 9.0), (4, "a", 131, 4.0)],
                               "seq bigint, id string, ts bigint, temperature double")
    from rivulet.operators.lateness import tumble_dropping_late

    got = sorted((int(r.window_end.timestamp()), r.cnt, r.avg_temp) for r in tumble_dropping_late(df).collect())
    assert got == [(110, 1, 1.0), (140, 2, 3.0)]
    assert sensors.sensor_tumble_stream.__doc__


def test_queue_reader_needs_the_kafka_connector(spark):
    """The live reader is configured from caller options; without the connector Spark names the missing source."""
    from rivulet.sources.queue import read_queue

    try:
        df = read_queue(spark, "broker-a:9092,broker-b:9092", ["sensor", "traffic"], starting_offsets="earliest",
                        options={"kafka.security.protocol": "SASL_SSL"})
    except Exception as exc:
        assert "kafka" in str(exc).lower()
        return
    assert df.isStreaming
