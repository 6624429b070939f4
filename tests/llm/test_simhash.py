import random

import xxhash
from pyspark.sql import types as T

from rivulet.llm.simhash import keep_one, near_groups, near_links, simhash

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("fp", T.StringType()), T.StructField("id", T.StringType())])


def plain_fingerprint(text):
    """Bit by bit, as the definition states it."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(points, distance):
    group = {p: p for p in points}
    for a in points:
        for b in points:
            if (a ^ b).bit_count() <= distance or ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def texts():
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(25)]
    edited = [t.replace(t.split()[rng.randrange(40)], "edited", 1) for t in base for _ in range(4)]
    return [*base, *edited, "", None, " \t\n", "one", "One", "one two", "a b c", "x " * 5000, base[0], base[0]]


def test_groups_match_brute_force(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts())] + [(3, None, None, None), (None, "one", None, None)]
    got = near_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_fingerprint(t) for _, t, _, _ in rows]
    assert sorted(r["fp"] for r in got) == sorted(prints)
    groups = plain_groups(sorted(set(prints)), 3)
    least = {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            least[groups[p]] = min(i, least.get(groups[p], i))
    want = sorted((str(i), least.get(groups[p])) for (i, *_), p in zip(rows, prints))
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in got) == want


def test_small_shards_lose_no_link(spark):
    rng = random.Random(9)
    points = {rng.getrandbits(64) for _ in range(150)}
    for p in list(points)[:80]:
        for _ in range(3):
            points.add(p ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))}))
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 3, shard_rows=8, sample_rows=512).collect()
    group = {p: p for p in signed}
    for a, b in ((r["a"], r["b"]) for r in links):
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    want = plain_groups(sorted(signed), 3)
    assert len(set(group.values())) == len(set(want.values()))
    assert all((group[a] == group[b]) == (want[a] == want[b]) for a in signed[:60] for b in signed)


def test_keep_one_per_group(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in near_groups(docs).collect()}


def test_keep_one_of_repeated_rows(spark):
    rows = [(own, text, "x", "y") for own, text in ((1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "q r s t u"), (None, "q r s t u"))]
    kept = keep_one(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [("1", "a b c d"), ("None", "q r s t u")]


def test_empty_table_and_null_text(spark):
    assert near_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert simhash(None, 3) == simhash("  ", 3) == 0
