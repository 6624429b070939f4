"""String splitting, strict number checks and UTF-8/UTF-16 helpers as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns. \A and \z anchor at the true ends of the text, so a
# trailing newline is not silently accepted the way "$" would accept it.
INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"


def _quoted(sep: str) -> str:
    return r"\Q" + sep + r"\E"


def split_fields(text: Column, sep: str) -> Column:
    """Split at every ``sep``, dropping empty fields at the end.

    This is the classic Java ``String.split`` rule: inner and leading empty
    fields stay, trailing ones go. An empty string gives one empty field and
    a string made only of separators gives none.
    """
    stripped = F.regexp_replace(text, "(?:" + _quoted(sep) + ")+\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quoted(sep), -1)))


def split_all(text: Column, sep: str) -> Column:
    """Split at every ``sep`` and keep every field, trailing empty ones too."""
    return F.split(text, _quoted(sep), -1)


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields null past the end instead of failing."""
    return F.get(fields, index)


def is_long_text(text: Column) -> Column:
    """Digits with an optional minus, no spaces, fitting a signed 64-bit integer."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_int_text(text: Column) -> Column:
    """Digits with an optional minus, no spaces, fitting a signed 32-bit integer."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(text: Column, allow_nan: bool = True) -> Column:
    """A plain or exponent-form decimal number, or NaN when allowed."""
    ok = text.rlike(DECIMAL_TEXT)
    if allow_nan:
        ok = ok | (text == NAN_TEXT)
    return F.coalesce(ok, F.lit(False))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.trim(text)


def decode_utf8(data: Column) -> Column:
    """Bytes to text; null stays null.

    U+FFFD stands for each sequence that breaks off early, for each encoded surrogate, whole or broken off, and for every
    other invalid byte. That is how Java decodes, and Spark's regular expressions work on Java strings: replacing the
    empty match at the start changes nothing else.
    """
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.regexp_replace(text, r"\A", ""))


def is_valid_utf8(data: Column) -> Column:
    return F.coalesce(F.is_valid_utf8(data.cast("string")), F.lit(False))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def long_text(value: Column) -> Column:
    """An integer as decimal text without leading zeros or plus sign."""
    return value.cast("bigint").cast("string")
