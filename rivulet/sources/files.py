"""File and literal sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small literal input (tests, lookup lists) with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """A bounded scan of text lines (local, HDFS or object storage): one ``value`` row per line."""
    return spark.read.text(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str, view: str | None = None,
                   fail_fast: bool = True) -> DataFrame:
    """Headerless CSV files with a declared schema, optionally registered as a named view.

    ``fail_fast`` makes any malformed line fail the job instead of becoming nulls.
    """
    df = (spark.read.schema(schema).option("header", "false")
          .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE").csv(path))
    if view:
        df.createOrReplaceTempView(view)
    return df
