"""Running totals within keys of which one may hold most rows.

Rows are ordered by a hash, which deals them evenly over a number of ranges. A
window runs within each (key, range), and the totals of a key's earlier ranges,
one small row each, are added by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import parallelism


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with this row, per key, by ``order``.

    ``order[0]`` is a 64-bit hash without nulls. Rows that tie in the whole order follow each other in any order.
    Null keys are a key of their own.
    """
    many = ranges or 4 * parallelism(rows.sparkSession)
    step = -(-2 ** 64 // many)
    near = rows.withColumn("_value", value).withColumn(
        "_range", F.floor(F.col(order[0]) / F.lit(float(step))).cast("int"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = near.groupBy(*keys, "_range").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_at"),
                        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    totals = near.select("*", F.sum("_value").over(within).alias("_within"))
    same = totals["_range"] == carry["_at"]
    for i, k in enumerate(keys):
        same &= totals[k].eqNullSafe(carry[f"_key{i}"])
    return totals.join(carry, same).select(*rows.columns, (F.col("_within") + F.col("_before")).alias(name))
