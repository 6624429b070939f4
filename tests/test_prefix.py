"""The bucketed running scan against a direct Python computation."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.plans.prefix import Scan, _tag_hot, hot_keys, plan_buckets, plan_each, range_number, running, trailing
from rivulet.plans.watermark import first_arrival_reaching, with_watermark_before


def sample_rows(n=400, seed=7, hot="hot"):
    rng = random.Random(seed)
    rows = []
    seq = 1000
    for _ in range(n):
        seq += rng.choice([1, 3, 50, 900])
        key = hot if rng.random() < 0.4 else f"k{rng.randint(1, 12)}"
        val = None if rng.random() < 0.1 else rng.randint(-5, 30)
        rows.append((seq, key, val, rng.randint(0, 100)))
    return rows


@pytest.fixture(params=[None, "7", "53"])
def bucket_rows(request, spark):
    key = "spark.rivulet.scan.rowsPerBucket"
    if request.param:
        spark.conf.set(key, request.param)
    yield request.param
    spark.conf.unset(key)


def expected(rows, keyed=True, descending=False):
    ordered = sorted(rows, key=lambda r: r[0], reverse=descending)
    state, out = {}, {}
    for seq, key, val, ts in ordered:
        k = key if keyed else None
        st = state.setdefault(k, {"cnt": 0, "sum": None, "max": None, "first": None, "last": None, "n": 0})
        before = dict(st)
        st["cnt"] += 1
        if val is not None:
            st["sum"] = val if st["sum"] is None else st["sum"] + val
            st["max"] = val if st["max"] is None else max(st["max"], val)
            st["first"] = val if st["first"] is None else st["first"]
            st["last"] = val
            st["n"] += 1
        out[seq] = (st["cnt"], st["sum"], st["max"], st["first"], st["last"], before["last"], before["cnt"])
    return out


@pytest.mark.parametrize("hot", ["hot", None])
@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("descending", [False, True])
def test_running_matches_sequential_fold(spark, bucket_rows, keyed, descending, hot):
    rows = sample_rows(hot=hot)
    df = spark.createDataFrame(rows, "seq bigint, key string, val int, ts int")
    v = F.col("val")
    out = running(df, ["key"] if keyed else [], ["seq"], [
        Scan("cnt", "count"), Scan("sum", "sum", v), Scan("max", "max", v), Scan("first", "first", v),
        Scan("last", "last", v), Scan("prev_last", "last", v, inclusive=False),
        Scan("prev_cnt", "count", None, inclusive=False),
    ], descending=descending)
    got = {r.seq: (r.cnt, r.sum, r.max, r.first, r.last, r.prev_last, r.prev_cnt) for r in out.collect()}
    assert got == expected(rows, keyed, descending)
    assert out.count() == len(rows)


def test_struct_max_breaks_ties_by_earliest(spark, bucket_rows):
    rows = [(i, "c", v) for i, v in enumerate([3, 5, 5, 2, 5, 9, 9], start=1)]
    df = spark.createDataFrame(rows, "seq bigint, key string, m int")
    out = running(df, ["key"], ["seq"], [Scan("best", "max", F.struct(F.col("m").alias("m"),
                                                                        (-F.col("seq")).alias("ns")))])
    got = [(r.seq, r.best.m, -r.best.ns) for r in out.orderBy("seq").collect()]
    assert got == [(1, 3, 1), (2, 5, 2), (3, 5, 2), (4, 5, 2), (5, 5, 2), (6, 9, 6), (7, 9, 6)]


def test_null_key_can_be_hot(spark):
    df = spark.createDataFrame(sample_rows(hot=None), "seq bigint, key string, val int, ts int")
    plan = plan_buckets(df, "seq", target_rows=7)
    assert [r.key for r in hot_keys(df, ["key"], plan).collect()].count(None) == 1
    assert _tag_hot(df, ["key"], plan).where(F.col("key").isNull() & F.col("_hot")).count() > 100


def test_bucket_plan_bounds(spark):
    df = spark.createDataFrame([(i * 10,) for i in range(100)], "seq bigint")
    plan = plan_buckets(df, "seq", target_rows=10)
    assert plan.buckets >= 10 and plan.rows == 100
    assert plan_buckets(df.where("seq < 0"), "seq").rows == 0


@pytest.mark.parametrize("hot", ["hot", None])
def test_trailing_frames(spark, bucket_rows, hot):
    rows = sample_rows(300, seed=3, hot=hot)
    df = spark.createDataFrame(rows, "seq bigint, key string, val int, ts int")
    out = trailing(df, ["key"], ["seq"], 3, {"n": F.count(F.lit(1)), "avg": F.avg("val")},
                   emit=lambda rank: rank % 2 == 0, carry_cols=["seq"], places=True)
    found = out.collect()
    got = {r.seq: (r.n, r.avg) for r in found}
    own = {key: sorted(r[0] for r in rows if r[1] == key) for key in {r[1] for r in rows}}
    assert all(own[r.key][r["rank"] - 1] == r.seq and r["rank"] + r.later == len(own[r.key]) for r in found)
    want = {}
    for key in {r[1] for r in rows}:
        mine = sorted([r for r in rows if r[1] == key])
        for i, r in enumerate(mine, start=1):
            if i % 2 == 0:
                frame = mine[max(0, i - 3):i]
                vals = [x[2] for x in frame if x[2] is not None]
                want[r[0]] = (len(frame), sum(vals) / len(vals) if vals else None)
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and avg is None) or abs(got[k][1] - avg) < 1e-9


def test_watermark_and_first_arrival(spark, bucket_rows):
    rows = [(1, 1000), (2, 1050), (3, 1051), (4, 1001), (5, 1100), (6, 1002), (7, 1036)]
    df = spark.createDataFrame(rows, "seq bigint, ts bigint")
    wm = {r.seq: r.wm_s for r in with_watermark_before(df, "seq", "ts", 2).collect()}
    assert wm == {1: None, 2: 998, 3: 1048, 4: 1049, 5: 1049, 6: 1098, 7: 1098}
    marks = spark.createDataFrame([(1007,), (1067,), (1112,), (1049,)], "m bigint")
    got = {r.m: r.first_seq for r in first_arrival_reaching(df, marks, "m", "seq", "ts").collect()}
    assert got == {1007: 2, 1067: 5, 1112: None, 1049: 2}


def test_columns_are_planned_together(spark):
    df = spark.range(100).selectExpr("id AS seq", "id * id AS ts", "CAST(NULL AS bigint) AS nothing")
    for target in (7, 1000):
        plans = plan_each(df, ["seq", "ts", "nothing"], target)
        assert plans[:2] == [plan_buckets(df, "seq", target), plan_buckets(df, "ts", target)]
        assert [p.empty for p in plans] == [False, False, True] and {p.rows for p in plans} == {100}


def test_ranges_stay_even_when_a_clock_is_far_off(spark):
    df = spark.range(20_000).selectExpr("CASE WHEN id < 15000 THEN id DIV 3 ELSE id * id END AS seq").union(
        spark.createDataFrame([(10 ** 15,), (-10 ** 15,)], "seq bigint"))
    plan = plan_buckets(df, "seq", target_rows=500)
    number = range_number(df, "seq", plan)
    sizes = df.groupBy(number.alias("range")).agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
    assert max(r["n"] for r in sizes) <= 2 * 20_002 / plan.buckets and len(sizes) <= plan.buckets
    ordered = sorted(sizes, key=lambda r: r["range"])
    assert all(a["high"] < b["low"] for a, b in zip(ordered, ordered[1:]))
    finer = plan.at_least(4 * plan.buckets)
    assert finer.edges == plan.edges and finer.buckets >= 4 * plan.buckets
    cells = df.groupBy(range_number(df, "seq", finer).alias("range")).agg(F.min("seq").alias("low"), F.max("seq").alias("high")).orderBy("range").collect()
    assert len(cells) > 2 * len(sizes) and cells[-1]["range"] < finer.buckets
    assert all(a["high"] < b["low"] for a, b in zip(cells, cells[1:]))
    outside = spark.createDataFrame([(-2 ** 62,), (2 ** 62,)], "seq bigint").select(range_number(df, "seq", plan).alias("r")).collect()
    assert [r["r"] for r in outside] == [0, plan.buckets - 1]
