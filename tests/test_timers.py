"""Event-time timers against a row-by-row simulation, and streams that outlast a limit."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.alerts import event_time_timers
from rivulet.streaming.io import run_to_end


def surviving(rows, delay):
    """Timers that are still set when their key's last reading has passed; no timer fires before the end."""
    live, last = set(), {}
    for _, key, ts in sorted(rows):
        if key in last and last[key] != ts + delay:
            live.discard((key, last[key]))
        live.add((key, ts + delay))
        last[key] = ts + delay
    return live


@pytest.mark.parametrize("small", [False, True])
def test_deleted_timers_do_not_fire(spark, request, small):
    if small:
        request.getfixturevalue("small_buckets")
    rng = random.Random(4)
    rows = [(i, rng.choice("abc"), rng.randint(0, 9)) for i in range(200)] + [(200, "d", 1), (201, "d", 1), (202, "d", 5)]
    out = event_time_timers(spark.createDataFrame(rows, "seq bigint, id string, ts bigint"), delay=10, delete_previous=True)
    fired = {(r["id"], r["t"]) for r in out.where("kind = 'fire'").select("id", F.unix_timestamp("timer_time").alias("t")).collect()}
    assert fired == surviving(rows, 10)


def test_a_passed_limit_is_an_error(spark, tmp_path):
    query = (spark.readStream.format("rate").load().writeStream.format("noop")
             .option("checkpointLocation", str(tmp_path)).start())
    with pytest.raises(TimeoutError):
        run_to_end(query, 0.5)
    assert not query.isActive
