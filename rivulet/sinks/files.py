"""File sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def run_folder(path: str) -> str:
    """A new folder below ``path`` for what one run adds; Spark reads all runs together from ``path``."""
    return f"{path}/run={uuid.uuid4().hex[:12]}"


def append_csv(df: DataFrame, path: str) -> str:
    """Add rows as headerless CSV lines to a folder (insert-only data); returns the folder of this run's rows."""
    own = run_folder(path)
    df.write.option("header", "false").csv(own)
    return own


def both_sides(tagged: DataFrame, path: str, flag: str = "valid") -> DataFrame:
    """Write accepted and rejected rows in one pass, a folder for each value of ``flag``, and read this run's back.

    A filter on ``flag`` then reads only its own folder. Rows of earlier runs stay in ``path``, beside these.
    """
    own = run_folder(path)
    tagged.write.partitionBy(flag).parquet(own)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(own).select(tagged.columns)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)
