import random
from collections import Counter

import pytest

from rivulet.llm import repeats

SCHEMA = "doc_id bigint, text string, id int, row string, spans string"


def plain(texts, length):
    """Every string of ``length`` bytes counted; what is left of each text."""
    octets = [(t or "").encode() for t in texts]
    seen = Counter(o[i:i + length] for o in octets for i in range(len(o) - length + 1))
    out = []
    for o in octets:
        gone = [False] * len(o)
        for i in range(len(o) - length + 1):
            if seen[o[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(o, gone) if not g), len(o), sum(gone), runs))
    return out


def texts(rng):
    noise = lambda n: "".join(rng.choices("abcdefgh é漢", k=n))
    passages = [noise(n) for n in (30, 39, 40, 41, 60, 200, 500)]
    made = ["".join(rng.choice([noise(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    return [*made, made[3], made[3], None, "", "ab" * 300, "a" * 39, "a" * 40, "a" * 41, passages[-1][5:] + "x" + passages[-1]]


@pytest.mark.parametrize("most", [1024, 2])
def test_matches_counting_every_string(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)
    made = texts(random.Random(most))
    rows = [(i if i != 9 else None, t, 1, "x", "y") for i, t in enumerate(made)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length=40, gram=12).collect()
    want = sorted((str(r[0]), *w) for r, w in zip(rows, plain(made, 40)))
    assert sorted((str(r["doc_id"]), bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got) == want


def test_anchors_do_not_depend_on_chunks(monkeypatch):
    import numpy as np

    octets = np.frombuffer(random.Random(1).randbytes(9000), np.uint8)
    whole = repeats.anchors(octets)
    monkeypatch.setattr(repeats, "CHUNK", 1000)
    parts = repeats.anchors(octets)
    assert [w.tolist() for w in whole] == [p.tolist() for p in parts]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
