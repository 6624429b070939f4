"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: drop poor documents, drop repeated
lines, keep one document of each near-duplicate group, mix the sources to their
target weights, and pack what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import lines, mixing, packing, quality, simhash
from rivulet.llm.common import stored, table
from rivulet.llm.tokens import vocabulary_text


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one, with ``n_chars`` brought up to date."""
    return lines.drop_repeated_lines(docs).selectExpr(
        *["CAST(char_length(text) AS BIGINT) AS n_chars" if c == "n_chars" else c for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.packed(docs, vocabulary_text())


STAGES = [
    ("quality", good_documents),
    ("line dedup", distinct_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
