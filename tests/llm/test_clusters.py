import hashlib
import math

import numpy as np
import pytest

from rivulet.llm.clusters import cluster, least_distances, nearest, pivots_of, squares

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, v int"


def by_hand(rows, k, rounds, width):
    """The same rule, one vector and one centroid at a time."""
    kept = [(i, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)]) for i, v, *_ in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    place = {i: hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "z" for i, _ in kept}
    centroids = [v for _, v in sorted(kept, key=lambda r: (place[r[0]], r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = [j for _, j in assign()]
        for j in set(own):
            members = [v for (_, v), at in zip(kept, own) if at == j]
            centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    sums, out = {}, []
    for d, j in assign():
        sums[j] = sums.get(j, 0) + d
    for (i, _), (d, j) in zip(kept, assign()):
        out.append((i, j, d, sums[j], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_the_rule_by_hand(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(9, 6))
    rows = [(i, [float(x) for x in middles[i % 9] + rng.normal(size=6) * 0.2], "x", i) for i in range(400)]
    rows += [(400 + i, rows[3][1], "same", i) for i in range(150)] + [rows[5]] * 3
    rows += [(None, rows[4][1], None, None), (900, None, "", 1), (901, [1.0] * 5, "", 1), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", 1),
             (903, [math.nan] * 6, "", 1), (904, [math.inf] * 6, "", 1), (905, [0.0] * 6, "", 1), (906, [], "", 1)]
    for k, rounds in ((7, 5), (1, 2), (1000, 1)):
        got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(4), k, rounds, width=6)
        assert sorted(map(tuple, got.collect()), key=str) == by_hand(rows, k, rounds, 6)


def test_bounds_hold_and_spare_most_measurements():
    rng = np.random.default_rng(2)
    middles = rng.integers(-5000, 5000, size=(40, 8))
    vectors = middles[rng.integers(0, 40, 3000)] + rng.integers(-60, 60, size=(3000, 8))
    pivots, pairs = pivots_of(middles)
    own, theirs = (np.sqrt(squares(x[:, None], pivots)) for x in (vectors, middles))
    exact = squares(vectors[:, None], middles)
    assert (least_distances(own, theirs, pivots, pairs) <= np.sqrt(exact)).all()
    cluster_no, distance, measured = nearest(vectors, own, middles, pivots, pairs)
    assert (cluster_no == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert measured < 3000 * 40 / 5


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.5] * 6, "", 0) for i in range(30)], SCHEMA)
    assert {tuple(r)[1:5] for r in cluster(same, 5, width=6).collect()} == {(0, 0, 0, 0)}
    assert cluster(same.where("false"), 5, width=6).count() == 0


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="too large"):
        cluster(spark.createDataFrame([(1, [1e20] * 6, "", 0)], SCHEMA), 5, width=6).collect()
