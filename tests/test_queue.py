"""Queue record decoding and the message transforms of the queue jobs."""

import collections

import duckdb

from conftest import data_root
from rivulet.jobs import queue


def frames(folder):
    return duckdb.sql(f"SELECT * FROM '{folder}/frames.parquet'").fetchall()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_value_key_and_metadata_decoding(spark):
    folder = f"{data_root()}/odd"
    rows = frames(folder)
    want_values = collections.Counter((t, p, o, dec(v)) for k, v, t, p, o, ts, tt in rows)
    got = collections.Counter(tuple(r) for r in queue.kafka_value_ingest(spark, folder).collect())
    assert got == want_values
    want_kv = collections.Counter((dec(k), dec(v)) for k, v, *_ in rows)
    assert collections.Counter(tuple(r) for r in queue.kafka_key_value_ingest(spark, folder).collect()) == want_kv
    meta = queue.kafka_metadata_ingest(spark, folder)
    assert meta.columns == ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]
    assert meta.count() == len(rows)
    assert collections.Counter((r.topic, r.offset, r.key, r.value) for r in meta.collect()) == \
        collections.Counter((t, o, dec(k), dec(v)) for k, v, t, p, o, ts, tt in rows)


def test_copy_topic_keeps_every_record(spark):
    folder = f"{data_root()}/odd"
    rows = frames(folder)
    out = queue.kafka_copy_topic(spark, folder).collect()
    assert len(out) == len(rows)
    assert {r.topic for r in out} == {"sink"} and all(r.key is None for r in out)
    assert collections.Counter(r.value for r in out) == collections.Counter(dec(v) for _, v, *_ in rows)


def test_quarantine_partitions_traffic(spark):
    folder = f"{data_root()}/odd"
    traffic = [r for r in frames(folder) if r[2] == "traffic"]
    good = queue.car_line_ingest(spark, folder).count()
    bad = queue.car_line_quarantine(spark, folder).count()
    assert good + bad == len(traffic) and bad > 0


def test_relay_values_are_csv(spark):
    folder = f"{data_root()}/sf0.01"
    out = queue.kafka_sensor_filter_relay(spark, folder).collect()
    assert out and all(r.id == "sensor_6" for r in out)
    assert all(r.value == f"sensor_6,{r.temperature!r}" for r in out)
