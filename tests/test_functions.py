import itertools
import random

import pytest
from pyspark.sql import functions as F

from rivulet.functions.hashing import register_scaled_hash, scaled_hash, string_hash
from rivulet.functions.text import (decode_utf8, is_decimal_text, is_int_text, is_long_text, split_fields,
                                    utf16_length)


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,pieces", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a ", ["a"]),
    ("", [""]), (" ", []), ("   ", []), ("a\tb c", ["a\tb", "c"]), (None, None),
])
def test_split_drops_trailing_empty_pieces(spark, text, pieces):
    assert one(spark, lambda c: split_fields(c, " "), text) == pieces


def test_split_with_regex_characters(spark):
    assert one(spark, lambda c: split_fields(c, "."), "a.b..") == ["a", "b"]
    assert one(spark, lambda c: split_fields(c, "|"), "|x") == ["", "x"]


@pytest.mark.parametrize("text,ok", [
    ("12", True), ("-7", True), ("0", True), ("+1", False), (" 1", False), ("1 ", False), ("", False),
    ("9223372036854775807", True), ("9223372036854775808", False), ("1.0", False), ("12\n", False), (None, False),
])
def test_long_text(spark, text, ok):
    assert one(spark, is_long_text, text) is ok


def test_int_text_bounds(spark):
    assert one(spark, is_int_text, "2147483647") is True
    assert one(spark, is_int_text, "2147483648") is False
    assert one(spark, is_int_text, "--") is False


@pytest.mark.parametrize("text,ok", [
    ("1", True), ("1.5", True), ("-0.5", True), (".5", True), ("5.", True), ("1e5", True), ("2.5E-3", True),
    ("NaN", True), ("--", False), ("", False), (" 1", False), ("1,2", False), ("Infinity", False),
])
def test_decimal_text(spark, text, ok):
    assert one(spark, is_decimal_text, text) is ok


def test_decimal_text_without_nan(spark):
    assert one(spark, lambda c: is_decimal_text(c, allow_nan=False), "NaN") is False


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, utf16_length, "abc") == 3
    assert one(spark, utf16_length, "森林") == 2
    assert one(spark, utf16_length, "a\U0001F600") == 3
    assert one(spark, utf16_length, "") == 0


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= 1 << 31 else h


def scaled(s: str, factor: int) -> int:
    h = (java_hash(s) % (1 << 32)) * factor % (1 << 32)
    return h - (1 << 32) if h >= 1 << 31 else h


@pytest.mark.parametrize("text,expected", [
    ("sensor_1", -1036124876), ("sensor_6", -1036124761), ("sensor_7", -1036124738),
    ("sensor_10", -2055098980),
])
def test_scaled_hash_known_values(spark, text, expected):
    assert one(spark, lambda c: scaled_hash(c, 23), text) == expected


def test_hash_matches_polynomial_definition(spark):
    texts = ["", "a", "SENSOR_7", "sensor_7 ", "森林川", "x\U0001F600y", "long" * 50]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    register_scaled_hash(spark, "test_scaled_hash")
    df.createOrReplaceTempView("hash_input")
    got = df.select("v", string_hash(F.col("v")).alias("h"), scaled_hash(F.col("v"), 23).alias("s")).collect()
    sql = {r.v: r.s for r in spark.sql("SELECT v, test_scaled_hash(v, 23) AS s FROM hash_input").collect()}
    for row in got:
        assert row.h == java_hash(row.v)
        assert row.s == scaled(row.v, 23) == sql[row.v]
    assert one(spark, lambda c: scaled_hash(c, 23), None) is None


def test_decode_utf8_replaces_invalid_bytes(spark):
    samples = [b"abc", b"sen\xff\xfesor", b"\xe4\xba\x91x", b"\xe4\xba", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r.d for r in df.select(decode_utf8(F.col("v")).alias("d")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]


def decoded(data: bytes) -> str:
    """The same rule, byte by byte."""
    out, at = [], 0
    while at < len(data):
        lead = data[at]
        size = 1 if lead < 0x80 else 2 if 0xC2 <= lead <= 0xDF else 3 if 0xE0 <= lead <= 0xEF else 4 if 0xF0 <= lead <= 0xF4 else 0
        low, high = {0xE0: (0xA0, 0xBF), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}.get(lead, (0x80, 0xBF))
        end = at + 1
        while end < min(at + size, len(data)) and low <= data[end] <= high:
            end, low, high = end + 1, 0x80, 0xBF
        surrogate = lead == 0xED and end - at > 1 and data[at + 1] >= 0xA0
        out.append(data[at:end].decode() if size == end - at and not surrogate else "\ufffd")
        at = end
    return "".join(out)


def test_invalid_bytes_are_replaced_one_by_one(spark):
    octets = [0x41, 0x80, 0x8F, 0x90, 0xA0, 0xBF, 0xC0, 0xC2, 0xE0, 0xE4, 0xED, 0xEF, 0xF0, 0xF4, 0xF5]
    cases = [bytes(case) for size in range(4) for case in itertools.product(octets, repeat=size)]
    cases += [bytes(random.Random(i).choices(octets, k=7)) for i in range(5000)] + ["é漢😀".encode()]
    got = spark.createDataFrame([(case,) for case in cases], "data binary").select("data", decode_utf8(F.col("data")).alias("text")).collect()
    assert [r["text"] for r in got] == [decoded(bytes(r["data"])) for r in got]
    assert decoded(b"\xe4\xbaA") == "\ufffdA" and decoded(b"\xed\xa0\x80") == "\ufffd"
