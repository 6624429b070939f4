import math
import random
import re
from collections import Counter

import pytest

from rivulet.llm import ranking
from rivulet.llm.ranking import rank

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, items, k):
    """Every document scored for every item, term by term."""
    counts = [(i, Counter(TERM.findall((t or "").translate(FOLD)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    documents, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(FOLD))) if c[t])
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, r + 1, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture()
def small_batches(spark):
    """Buckets are no larger than the batches that Spark hands over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("first_rows, block_terms", [(8192, 1 << 16), (60, 40)])
def test_equals_scores_by_hand(spark, monkeypatch, small_batches, first_rows, block_terms):
    monkeypatch.setattr(ranking, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block_terms)
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("The", "straße", "漢字", "x1", "Ärger", "of", "k") for b in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights, k=rng.choice([1, 8, 60, 300])))) for i in range(700)]
    docs += [(700 + i, docs[3][1]) for i in range(60)] + [docs[5]] * 3
    docs += [(None, docs[4][1]), (None, docs[4][1]), (900, None), (901, ""), (902, " -- "), (903, "The0 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30])))) for i in range(12)]
    items += [items[0], (None, "The0 of1"), (50, None), (51, "?"), (52, "unseen"), (53, docs[3][1])]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, length int, terms string").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, score int")
    got = rank(table, asked, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, items, 20)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), "item_id bigint, text string"
    assert rank(docs, spark.createDataFrame([], none)).count() == 0
    assert rank(docs.where("false"), spark.createDataFrame([(1, "a")], none)).count() == 0
