import os
import random
import zlib

import numpy as np
from pyarrow import orc
from tokenizers import Tokenizer

from rivulet.llm.token_files import checksums, read_tokens, write_tokens
from rivulet.llm.tokens import Encoder, vocabulary_text


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer():
    rng, coder, plain = random.Random(5), Encoder(vocabulary_text()), tokenizer()
    parts = [" ", "  ", "\n", "a", "Hello", "'s", "1", "<|endoftext|>", "　", "é", "漢", "\t", ".", "\r\n", "\x85", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + ["a" + " " * 2_000_000 + "b", "x" * 300_000]
    for text in texts:
        assert coder.document(text).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_files_hold_every_document_in_order(spark, tmp_path):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["alpha ", "béta ", "漢字", "x1! ", "\n"], k=rng.choice([0, 1, 5, 90]))) for _ in range(900)]
    texts += [None, "", "long " * 60_000, "same", "same", "same"]
    own = [2 ** 60 + 2 * i + 1 for i in range(len(texts))]
    own[-3:] = [own[-3]] * 3  # a repeated row
    own[7] = None
    rows = [(i, t, 1, "x") for i, t in zip(own, texts, strict=True)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, file int, ids string").repartition(5)
    write_tokens(docs, f"{tmp_path}/tokens", vocabulary_text())
    got = [tuple(r) for r in checksums(read_tokens(spark, f"{tmp_path}/tokens")).collect()]
    plain, start, want = tokenizer(), 0, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, ids.size, zlib.crc32(ids.tobytes())))
        start += ids.size
    assert sorted(got, key=lambda r: r[1]) == want


def test_a_search_for_a_document_skips_row_groups(spark, tmp_path):
    docs = spark.range(0, 60_000, 2, 4).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    write_tokens(docs, f"{tmp_path}/tokens", vocabulary_text())
    found = read_tokens(spark, f"{tmp_path}/tokens").where("doc_id = 31338")
    assert [r["doc_id"] for r in found.collect()] == [31338]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,31338)" in plan
    # An odd id lies between the smallest and largest of its row group: only the Bloom filter can tell.
    files = [f"{tmp_path}/tokens/{f}" for f in os.listdir(f"{tmp_path}/tokens") if f.endswith(".orc")]
    assert sum(orc.ORCFile(f).nrows for f in files) == 30_000

    def scanned(doc_id):
        rows = spark.read.orc(f"{tmp_path}/tokens").where(f"doc_id = {doc_id}")
        rows.collect()
        node = rows._jdf.queryExecution().executedPlan()
        while node.children().size():
            node = node.children().apply(0)
        return node.metrics().apply("numOutputRows").value()

    assert 1 <= scanned(31338) <= 2000
    assert scanned(31339) <= 1000


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), f"{tmp_path}/tokens", vocabulary_text())
    assert checksums(read_tokens(spark, f"{tmp_path}/tokens")).count() == 0
