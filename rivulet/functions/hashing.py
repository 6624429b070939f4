"""The 32-bit polynomial string hash (h = 31*h + unit over UTF-16 units), as a column expression and a SQL function.

The text is walked once, character by character. The state stays in ``[0, 2^32)``, so nothing overflows a 64-bit long.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOW_32 = (1 << 32) - 1


def string_hash(text: Column) -> Column:
    """The string's 32-bit polynomial hash as a signed int (null for null)."""
    return scaled_hash(text, 1)


def scaled_hash(text: Column, factor: int = 23) -> Column:
    """``string_hash(text) * factor`` with 32-bit wrap-around."""
    def add(hashed: Column, unit: Column) -> Column:
        return (hashed * 31 + unit).bitwiseAND(F.lit(LOW_32))

    def character(i: Column) -> Column:
        return F.ascii(F.substring(text, i, 1))

    def any_character(hashed: Column, i: Column) -> Column:
        # Characters beyond 16 bits count as their two surrogates. A one-element array names the character, so that it is
        # looked up once.
        return F.aggregate(F.array(character(i)), hashed, lambda h, c: F.when(c < 1 << 16, add(h, c)).otherwise(
            add(add(h, 0xD800 + F.floor((c - (1 << 16)) / 1024)), 0xDC00 + (c - (1 << 16)) % 1024)))

    def signed(hashed: Column) -> Column:
        # The factor is multiplied in two halves, as the whole product may not fit.
        low, high = factor & 0xFFFF, factor >> 16 & 0xFFFF
        whole = hashed * low + (hashed * high).bitwiseAND(F.lit(0xFFFF)) * (1 << 16)
        return ((whole + (1 << 31)).bitwiseAND(F.lit(LOW_32)) - (1 << 31)).cast("int")

    size = F.char_length(text)
    places, start = F.sequence(F.lit(1), size), F.lit(0).cast("bigint")
    return (F.when(text == "", 0)
            .when(size == F.octet_length(text), F.aggregate(places, start, lambda h, i: add(h, character(i)), signed))
            .otherwise(F.aggregate(places, start, any_character, signed)))


SCALED_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT)
RETURNS INT
RETURN CASE WHEN s = '' THEN 0 ELSE aggregate(
  sequence(1, octet_length(encode(s, 'UTF-16BE')) DIV 2), struct(0L AS hash, hex(encode(s, 'UTF-16BE')) AS units),
  (h, i) -> struct((h.hash * 31 + CAST(conv(substring(h.units, i * 4 - 3, 4), 16, 10) AS BIGINT)) & 4294967295L AS hash, h.units AS units),
  h -> CAST(((h.hash * (factor & 65535) + ((h.hash * (shiftright(factor, 16) & 65535)) & 65535) * 65536 + 2147483648) & 4294967295L)
            - 2147483648 AS INT)) END
"""


def register_scaled_hash(spark: SparkSession, name: str = "scaled_hash") -> str:
    """Register ``name(s, factor)`` as a SQL function (evaluated in the JVM)."""
    spark.sql(SCALED_HASH_SQL.format(name=name))
    return name
