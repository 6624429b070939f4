"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.lineage import checkpoint_dir
from rivulet.session import run_dir

# Words are runs of anything but these ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``cut``, as a compressed table in the shared folder, for wide or repetitive rows."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_hashes(rows: DataFrame, by: str, many: int) -> DataFrame:
    """About the ``many`` rows with the smallest 64-bit hash ``by``, in its order, as a sample for Spark's driver.

    Rows above a bound that follows from the row count are left out first. Otherwise every task would send ``many`` rows.
    """
    share = min(1.0, 1.5 * many / max(1, rows.count()))
    bound = min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)
    return rows.where(F.col(by) <= F.lit(bound)).orderBy(by).limit(many)


def parallelism(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
