import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.packing import best_fit, packed
from rivulet.llm.tokens import vocabulary_text


def test_plan_fills_sequences_without_gaps_or_overlap():
    rng = random.Random(3)
    for capacity in (10, 64):
        counts = {n: rng.randint(1, 400) for n in rng.sample(range(1, capacity + 1), capacity // 2)}
        runs, made = best_fit(counts, capacity)
        taken = defaultdict(list)
        seen = defaultdict(set)
        for length, low, high, each, first, at in runs:
            for rank in range(low, high + 1):
                seen[length].add(rank)
                place = rank - low
                taken[first + place // each].append((at + place % each * length, length))
        assert {k: len(v) for k, v in seen.items()} == counts
        assert len(taken) == made
        for slots in taken.values():
            end = 0
            for offset, length in sorted(slots):
                assert offset == end
                end += length
            assert end <= capacity
        assert made <= -(-sum(k * v for k, v in counts.items()) // capacity) * 1.25 + 1


def test_pieces_hold_the_tokens_of_each_document(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "béta", "漢字", "x1!", "\n", "don't", "<|endoftext|>"], k=rng.choice([0, 1, 5, 90, 700])))
             for _ in range(60)] + [None, "", "a" * 5000, "same", "same"]
    rows = [(i if i != 7 else None, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, piece int").repartition(3)
    got = packed(docs, vocabulary_text(), 128).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for own, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = got[got.doc_id.isna() if own is None else got.doc_id == own].sort_values("piece")
        assert list(mine.piece) == list(range(len(mine))) and mine.length.sum() == ids.size
        assert list(mine.length[1:]) == [128] * (len(mine) - 1)
        for r in mine.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, places in got.sort_values("offset").groupby("sequence_id"):
        assert list(places.offset) == [0, *places.length.cumsum()[:-1]]
        assert places.length.sum() <= 128
    assert got.sequence_id.nunique() <= got.length.sum() / 128 * 1.1 + 1


def test_wide_ids_beside_null_ids_and_a_million_blanks(spark):
    docs = spark.createDataFrame([(2 ** 60 + 1, "a" + " " * 2_000_000 + "b"), (None, "c")], "doc_id bigint, text string").coalesce(1)
    got = packed(docs, vocabulary_text()).groupBy("doc_id").agg({"length": "sum"}).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = len(tokenizer.encode("a" + " " * 2_000_000 + "b", add_special_tokens=False).ids) + 1
    assert sorted(map(tuple, got), key=str) == [(2 ** 60 + 1, size), (None, 2)]


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary_text()).count() == 0
