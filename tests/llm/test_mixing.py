import random
from collections import defaultdict

import pytest

from rivulet.llm.mixing import mix, mixed, targets

SCHEMA = "doc_id bigint, text string, source string, size int, target string"


def plain_targets(sizes, total):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ones = {}, set(order)
    while open_ones:
        rest = total - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        open_ones -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_sharing_by_rounds(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 7, 300, 90_000]) + 1 for s in ["b", "a", None, "é", "Z", "zz", ""][: 2 + seed * 2]}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    got = {r["source"]: r["target"] for r in targets(rows).collect()}
    want = plain_targets(sizes, sum(sizes.values()))
    assert got.keys() == want.keys()
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_sources_come_to_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["hot", "hot", "hot", "b", "c", "d", None]), 1, "x") for i in range(900)]
    rows += [(5, None, "b", 1, "x"), (None, "a b", "c", 1, "x"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix(docs).collect()
    assert len(got) == len(rows)
    by_target = defaultdict(int)
    for r in got:
        by_target[r["target"], r["source_size"]] += r["size"] * r["times"]
        assert 0 <= r["times"] <= 3
    assert all(abs(taken - target) <= 80 for (target, _), taken in by_target.items())
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(5)).collect()))
    taken = mixed(docs)
    assert taken.columns == docs.columns
    assert abs(taken.count() - sum(r["times"] for r in got)) <= 6


def test_no_words(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
    got = mix(spark.createDataFrame([(1, None, "a", 1, ""), (2, " ", None, 1, "")], SCHEMA)).collect()
    assert [(r["size"], r["target"], r["times"]) for r in got] == [(0, 0.0, 0)] * 2
