import hashlib
import random

from rivulet.llm.winnowing import edited_fingerprints, winnow


def test_kept_hashes_match_every_window(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdef", k=n)) for n in (1, 2, 3, 9, 10, 11, 200)] + ["", None, " \t", "a a a a a a a a a a a a a a"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in winnow(docs, "text", "kept", 3, 4).select("text", "kept").collect():
        words = (row["text"] or "").split()
        kept = [(x >> 32, 2 ** 32 - 2 - (x & (2 ** 32 - 1))) for x in row["kept"]]
        if not words:
            assert kept == []
            continue
        grams = [tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        named = {grams[at]: h for h, at in kept}
        assert all(named[grams[at]] == h for h, at in kept)
        places = [at for _, at in kept]
        assert places == sorted(set(places))
        for i in range(max(1, len(grams) - 3)):  # each window holds a kept place, its smallest kept hash rightmost
            inside = [(h, -at) for h, at in kept if i <= at < i + 4]
            assert inside
            best = -min(inside)[1]
            assert grams[best] not in grams[best + 1:i + 4]


def test_edited_texts_and_neighbours(spark, monkeypatch):
    monkeypatch.setattr("rivulet.llm.winnowing.ROWS_PER_RANGE", 7)
    rng = random.Random(2)
    words = ["émile", "b", "漢字", "x\n", "😀"] + [f"w{i}" for i in range(50)]
    rows = [(i * i, " ".join(rng.choices(words, k=rng.choice([0, 1, 30, 60]))), 1, "c") for i in range(60)]
    rows[8] = (64, None, 1, "c")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, kept string").repartition(4)
    got = {r["doc_id"]: r for r in edited_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: -r[0])
    for (own, text, *_), (after, following, *_) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[own]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["near_next"] == 1) == (r["fingerprint"] == got[after]["fingerprint"]) or text.split() == []
        assert 0 <= r["near_edited"] <= 1


def test_ties_nulls_and_few_rows(spark):
    schema = "doc_id bigint, text string"
    assert edited_fingerprints(spark.createDataFrame([], schema)).count() == 0
    one = edited_fingerprints(spark.createDataFrame([(1, "a b c d")], schema)).collect()
    assert [r["near_next"] for r in one] == [1.0]
    odd = [(1, "a"), (1, "a"), (None, "b"), (None, None), (2, "a")]
    assert edited_fingerprints(spark.createDataFrame(odd, schema)).count() == 5
