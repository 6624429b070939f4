import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import ann

SCHEMA = "vec_id bigint, embedding array<float>, part string, key int"


def exact(rows, own, k):
    away = [(float(np.sqrt(((np.array(v, np.float64) - np.array(rows[own][1], np.float64)) ** 2).sum())), i)
            for at, (i, v) in enumerate(rows) if at != own]
    return sorted(away)[:k]


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 2
    values = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    values[:400] = values[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {}
    for r in ann.search(docs, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for own, found in got.items():
        found.sort()
        assert [r for r, *_ in found] == list(range(1, 11))
        want = exact(rows, own, 10)
        hits += len({i for _, i in want} & {i for _, i, _ in found})
        assert [(s, i) for _, i, s in found] == sorted((s, i) for _, i, s in found)
        for _, i, s in found:
            assert abs(s - np.sqrt(((values[i].astype(float) - values[own]) ** 2).sum())) < 1e-12
    assert hits >= 0.9 * 10 * len(got)


def test_odd_vectors_and_few_rows(spark):
    good = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [1.0, 1.0])]
    bad = [(100, None), (200, [0.0, 0.0]), (300, [float("nan"), 1.0]), (400, [None, 1.0]), (500, [float("inf"), 0.0])]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in good + bad], SCHEMA)
    got = ann.search(docs, F.col("vec_id") % 100 == 0).collect()
    assert sorted((r["query_id"], r["rank"], str(r["vec_id"]), round(r["score"], 6)) for r in got) == sorted(
        [(0, 1, "0", 0.0), (0, 2, "None", 1.0), (0, 3, "1", 1.414214)] * 2)
    assert ann.search(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_one_longer_vector_excludes_no_others(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0, 1.0])]
    got = ann.search(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), F.col("vec_id").isin(0, 3)).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(0, 1, 2), (0, 2, 1)]
