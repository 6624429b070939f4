"""Read the event tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import TABLES

# Tables of more files are joined with their line offsets by a shuffle.
MOST_FILES_SENT = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` and cast it to its declared schema.

    Only the declared columns are selected, so Parquet column pruning and
    filter pushdown reach the scan.
    """
    schema = TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a one-column text table with ``line_no``, its position in table order.

    Table order is file order, then row order inside each file. The row index
    comes from Parquet's hidden ``_metadata.row_index`` column; files are
    offset by the row counts of the files before them (a table of one row per
    file, so tiny), which gives a dense global 0-based line number without
    moving the lines through one task.
    """
    raw = spark.read.parquet(table_path(folder, name)).select(
        F.col("value").cast("string").alias("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn (value, _file, _row) into (value, line_no) with a global line number."""
    from pyspark.sql import Window

    per_file = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    few = len(raw.inputFiles()) <= MOST_FILES_SENT
    return (raw.join(F.broadcast(offsets) if few else offsets, "_file")
            .select("value", (F.col("_offset") + F.col("_row")).alias("line_no")))
