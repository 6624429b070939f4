import random

import pytest
from pyspark.sql import functions as F

from rivulet.llm import lines as lines_module
from rivulet.llm.lines import CLASSES, drop_repeated_lines, meet, numbered, prefixes, split_lines

SCHEMA = "doc_id bigint, text string, n_lines string, key int, id int"


def plain(docs):
    """Lines in order; each compared with every earlier one."""
    earlier, out = [], []
    for own, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        left = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not words or not any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                left.append(line)
            if words:
                earlier.append(words)
        out.append((str(own), None if text is None else "\n".join(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("many_lines", [0, 3, 1024])
def test_matches_comparing_every_line(spark, many_lines):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.choice([1, 3, 5, 6, 12, 40, 80, 200])) for _ in range(60)]

    def line():
        own = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 9])):
            own[rng.randrange(len(own))] = rng.choice(words)
        return (" " if rng.random() < 0.8 else "  ").join(own)

    docs = [(i, "\n".join(line() for _ in range(rng.randint(0, 6)))) for i in range(120)] + [(None, line()), (500, None), (501, "\n\n")]
    frame = spark.createDataFrame([(*d, "clash", 1, 2) for d in docs], SCHEMA).repartition(4)
    got = drop_repeated_lines(frame, many_lines=many_lines).collect()
    assert sorted(((str(r["doc_id"]), r["text"]) for r in got), key=str) == plain(docs)
    assert sum(r["n_removed"] for r in got) > 50


def test_one_changed_word_in_twenty(spark):
    line = [f"word{i}" for i in range(20)]
    rows = [(1, " ".join(line), None, None, None), (2, " ".join([*line[:9], "other", *line[10:]]), None, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (2, 1)]


def test_very_long_line(spark):
    line = [f"w{i}" for i in range(300_000)]
    rows = [(1, " ".join(line), None, None, None), (2, "short\n" + " ".join([*line[1000:], "end"]), None, None, None)]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "short"}


def test_later_copies_of_short_lines_go(spark):
    rows = [(1, "All rights reserved.\n\nEnd", None, None, None), (2, "One two\nAll  rights reserved.\n\nAll rights", None, None, None),
            (3, "End\nAll rights reserved. Now", None, None, None)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("One two\n\nAll rights", 1), 3: ("All rights reserved. Now", 1)}


def test_different_texts_with_equal_or_null_ids(spark):
    same, near = "a b c d e f g h i j k l m n", "a b c d e f g h i j k l m x"
    rows = [(own, f"{line}\n{end} {own}", None, None, None) for own in (None, 7) for line, end in ((same, "p"), (same, "q"), (near, "r"))]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["n_removed"] for r in got) == 5 and sum(len(r["text"].split("\n")) for r in got) == 7


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f", None, None, None)] * 2 + [(2, "a b c d e f\nx", None, None, None)]
    got = sorted((r["doc_id"], r["text"]) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, "a b c d e f")] * 2 + [(2, "x")]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_lines_that_share_a_rare_word_are_told_apart_by_sketches(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["rare", *(f"w{rng.randrange(10 ** 6)}" for _ in range(159))])) for i in range(60)]
    texts = spark.createDataFrame(rows, "id bigint, text string").select(
        F.lit(False).alias("late"), "id", F.xxhash64("text").alias("mark"), "text")
    lines = prefixes(numbered(split_lines(texts), "@" * CLASSES), 0.8).select("key", "n", "sketch", "half", F.lit(0).alias("at"), F.lit(1).alias("gram"))
    assert meet(lines, lines, F.col("a.key") < F.col("b.key"), 0.8).count() == 0


def test_near_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    compared, alike = [], lines_module.alike
    monkeypatch.setattr(lines_module, "alike", lambda pairs, *rest: compared.append(pairs.count()) or alike(pairs, *rest))
    line = [f"word{i}" for i in range(40)]
    rows = [(i, " ".join([*line[:i], f"other{i}", *line[i + 1:]]), None, None, None) for i in range(40)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(r["doc_id"] for r in got if r["n_removed"]) == list(range(1, 40))
    assert 0 < sum(compared) < 2 * len(rows)


def test_most_near_copies_meet_only_the_first_of_their_group(spark, monkeypatch):
    met, similar = [], lines_module.similar
    monkeypatch.setattr(lines_module, "similar", lambda pairs, *rest: met.append(pairs.distinct().count()) or similar(pairs, *rest))
    line = [f"word{i}" for i in range(40)]
    rows = [(i, " ".join([*line[:i % 40], f"other{i}", *line[i % 40 + 1:]]), None, None, None) for i in range(120)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(r["doc_id"] for r in got if r["n_removed"]) == list(range(1, 120))
    assert 0 < sum(met) < 5 * len(rows)


def test_words_stand_between_ascii_blanks_of_any_kind(spark):
    texts = spark.createDataFrame([(1, " a  b c \na\tb\x0b\x0c c\r\n \t\n\na\u00a0b c")], "id bigint, text string").select(
        F.lit(False).alias("late"), "id", F.xxhash64("text").alias("mark"), "text")
    got = [(r["line_no"], r["words"]) for r in split_lines(texts).orderBy("line_no").collect()]
    assert got == [(0, ["a", "b", "c"]), (1, ["a", "b", "c"]), (4, ["a\u00a0b", "c"])]
