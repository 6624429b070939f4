"""State machines over the ordered rows of keys, without sending a busy key to one task.

What a row does to the state of its key is a function of the state before it. Some rows set the state whatever it was;
call them resets. Functions combine in order, and the latest reset decides alone. So one running scan tells every row
which reset its state starts from, and a busy key can be cut there: each stretch runs on its own, from a known state.
A stretch also gets the reset that ends it, since that row may still react to the stretch's state.

A machine is a generator. It gets the rows of one stretch as tuples, one at a time, and yields tuples. Neither a key nor
a stretch is ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.plans.prefix import BucketPlan, Scan, plan_buckets, range_number, running

OUT_ROWS = 10_000


def run_machine(rows: DataFrame, key: str, order: str, reset: Column, columns: list[str],
                machine: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str, plan: BucketPlan | None = None) -> DataFrame:
    """``key`` and what ``machine`` yields, as ``schema``, from ``columns`` of each stretch's rows by ``order``.

    Keys of few rows are one stretch. Null keys are a key of their own. ``schema`` must not name ``key``.
    """
    plan = plan or plan_buckets(rows, order)
    cut = rows.withColumn("_stretch", F.lit(-1).cast("bigint"))
    if plan.buckets > 1:
        start = F.when(reset, range_number(rows, order, plan))
        cut = running(rows.withColumn("_start", start), [key], [order],
                      [Scan("_own", "last", F.col("_start")), Scan("_before", "last", F.col("_start"), inclusive=False)], plan=plan)
        own, before = (F.coalesce(c, F.lit(-1).cast("bigint")) for c in ("_own", "_before"))
        cut = cut.withColumn("_stretch", F.explode(F.when(own != before, F.array(own, before)).otherwise(F.array(own))))

    kind = rows.schema[key].dataType.simpleString()
    out = rows.sparkSession.createDataFrame([], f"`{key}` {kind}, {schema}").schema
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        found = ((own[0], *result) for own, stretch in groupby(tuples, lambda row: row[:2])
                 for result in machine(row[2:] for row in stretch))
        while some := list(islice(found, OUT_ROWS)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in some], arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)
    return (cut.select(key, "_stretch", order, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)])
            .repartition(key, "_stretch").sortWithinPartitions(key, "_stretch", order).drop(order).mapInArrow(run, out))
