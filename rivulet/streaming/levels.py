"""Tables that a stream keeps up to date, in blocks that are merged level by level.

Every micro-batch writes what it changes to a block of its own. Every eighth batch also merges the last eight blocks into
one of the next level, every 64th merges eight of those, and so on, as a carry runs through a number. So a table of any
number of batches is read from at most seven blocks of each level, and a row is rewritten once a level.

Which blocks hold the first ``n`` batches follows from ``n`` alone, and a block counts once it is written whole. A batch
that is repeated after a crash writes the same blocks again; until then readers see the batches before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

FAN = 8
# Rows of several blocks -> at most one row for each key.
Merge = Callable[[DataFrame], DataFrame]


def blocks_of(batches: int, fan: int = FAN) -> list[tuple[int, int]]:
    """(level, last batch + 1) of the blocks that hold the first ``batches`` batches, oldest first."""
    size, level = 1, 0
    while size * fan <= batches:
        size, level = size * fan, level + 1
    found, end = [], 0
    while size:
        while end + size <= batches:
            end += size
            found.append((level, end))
        size, level = size // fan, level - 1
    return found


def block_path(base: str, level: int, end: int) -> str:
    return f"{base}/level-{level}/{end}"


def add_batch(rows: DataFrame, base: str, batch_id: int, merge: Merge, fan: int = FAN) -> None:
    """Write the rows of batch ``batch_id`` (0, 1, ...) and merge what it completes."""
    rows.write.mode("overwrite").parquet(block_path(base, 0, batch_id + 1))
    size, level = 1, 0
    while (batch_id + 1) % (size * fan) == 0:
        full = [block_path(base, level, batch_id + 1 - size * i) for i in reversed(range(fan))]
        merged = merge(rows.sparkSession.read.schema(rows.schema).parquet(*full))
        merged.write.mode("overwrite").parquet(block_path(base, level + 1, batch_id + 1))
        size, level = size * fan, level + 1


def whole_blocks(spark: SparkSession, base: str, fan: int = FAN) -> list[str]:
    """Paths of the blocks that make up the table after the latest batch that was written whole."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(f"{base}/level-0")
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return []
    for batches in sorted((int(entry.getPath().getName()) for entry in files.listStatus(top)), reverse=True):
        paths = [block_path(base, *block) for block in blocks_of(batches, fan)]
        if all(files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")) for path in paths):
            return paths
    return []


def read_levels(spark: SparkSession, base: str, merge: Merge, schema: StructType | str | None = None, fan: int = FAN,
                where: Column | None = None) -> DataFrame:
    """The current table. Without any batch it is empty and needs a ``schema``.

    ``where`` is applied to the blocks' rows before they are merged, so it must hold for a key's newest row if it holds
    for an older one.
    """
    paths = whole_blocks(spark, base, fan)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    return merge(rows if where is None else rows.where(where))
