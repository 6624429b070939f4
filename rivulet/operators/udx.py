"""User-defined functions: scalar, table, aggregate, and per-task setup/teardown maps.

Each comes in a native form (Column expressions, run in the JVM) and, where
SQL callers need it, a registered form.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.hashing import register_scaled_hash, scaled_hash
from rivulet.functions.text import split_fields, utf16_length


def with_id_hash(readings: DataFrame, factor: int = 23, key: str = "id") -> DataFrame:
    """(seq, id, ts, hash_code): the id's 32-bit string hash times ``factor``, wrapping."""
    return readings.select("seq", key, "ts", scaled_hash(F.col(key), factor).alias("hash_code"))


ID_HASH_SQL = "SELECT seq, id, ts, {fn}(id, {factor}) AS hash_code FROM {view}"


def with_id_hash_sql(spark: SparkSession, view: str, factor: int = 23, name: str = "scaled_hash") -> DataFrame:
    register_scaled_hash(spark, name)
    return spark.sql(ID_HASH_SQL.format(fn=name, factor=int(factor), view=view))


def split_pieces(text: Column, sep: str = "_") -> Column:
    """Array of (word, length) for the pieces of ``text`` split at ``sep`` (trailing empty pieces dropped)."""
    return F.transform(split_fields(text, sep),
                       lambda w: F.struct(w.alias("word"), utf16_length(w).alias("length")))


def lateral_split(readings: DataFrame, key: str = "id", sep: str = "_") -> DataFrame:
    """Inner lateral join of each reading with its id's pieces: (seq, id, ts, word, length)."""
    return readings.select("seq", key, "ts", F.inline(split_pieces(F.col(key), sep)))


SPLIT_FUNCTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS TABLE(word STRING, length INT)
RETURN SELECT piece, CAST(octet_length(encode(piece, 'UTF-16BE')) / 2 AS INT)
FROM (SELECT explode(CASE WHEN text = '' THEN array('')
                          WHEN regexp_replace(text, r'_+\z', '') = '' THEN CAST(array() AS ARRAY<STRING>)
                          ELSE split(regexp_replace(text, r'_+\z', ''), '_', -1) END) AS piece)
"""


def register_split_function(spark: SparkSession, name: str = "split_pieces") -> str:
    """Register a table function ``name(text)`` yielding (word, length) rows for SQL ``LATERAL`` use."""
    spark.sql(SPLIT_FUNCTION_SQL.format(name=name))
    return name


LATERAL_SPLIT_SQL = """
SELECT r.seq, r.id, r.ts, p.word, p.length
FROM {view} r, LATERAL {fn}(r.id) p
"""


def lateral_split_sql(spark: SparkSession, view: str, name: str = "split_pieces") -> DataFrame:
    register_split_function(spark, name)
    return spark.sql(LATERAL_SPLIT_SQL.format(view=view, fn=name))


@dataclass(frozen=True)
class MeanAccumulator:
    """A user-defined mean with an explicit (sum, count) accumulator.

    create: (0, 0); add: sum += x, count += 1 for non-null x; merge: add the
    fields; result: sum / count, null for count 0. The native form hands the
    accumulator fields to Spark's partial aggregation; the registered form
    is a pandas aggregate callable from SQL.
    """

    def accumulate(self, value: Column) -> list[Column]:
        return [F.sum(value).alias("_acc_sum"), F.count(value).alias("_acc_count")]

    def result(self) -> Column:
        return F.try_divide(F.col("_acc_sum"), F.col("_acc_count"))

    def aggregate(self, df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(*self.accumulate(F.col(value))).select(*keys, self.result().alias(name))

    def register(self, spark: SparkSession, name: str = "mean_of") -> str:
        from pyspark.sql.functions import pandas_udf

        @pandas_udf("double")
        def mean_of(values: pd.Series) -> float | None:
            present = values.dropna()
            total, count = float(present.sum()), int(present.count())
            return total / count if count else None

        spark.udf.register(name, mean_of)
        return name


UDAF_MEAN_SQL = "SELECT id, {fn}(temperature) AS avg_temp FROM {view} GROUP BY id"


class MergeableAggregate:
    """A caller-defined aggregate given as create / add / merge / result over pandas.

    ``add`` folds a batch of rows into one accumulator row per group,
    ``merge`` combines accumulator rows of the same group, ``result`` turns
    merged accumulators into output columns. ``aggregate_mergeable`` runs it
    in two phases like a native aggregate: partial accumulators per task,
    then a shuffle by group and a merge, so no group's rows are gathered in
    one place.
    """

    accumulator_schema: str = ""
    result_schema: str = ""

    def create(self) -> dict:
        raise NotImplementedError

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, merged: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


class SpeedStats(MergeableAggregate):
    """Count, sum and maximum of ``speed``; result: count, mean and maximum."""

    accumulator_schema = "acc_count long, acc_sum long, acc_max int"
    result_schema = "cnt long, avg_speed double, max_speed int"

    def create(self) -> dict:
        return {"acc_count": 0, "acc_sum": 0, "acc_max": None}

    def add(self, rows, keys):
        g = rows.groupby(keys, sort=False, dropna=False)["speed"]
        return g.agg(acc_count="count", acc_sum="sum", acc_max="max").reset_index()

    def merge(self, accs, keys):
        g = accs.groupby(keys, sort=False, dropna=False)
        return g.agg(acc_count=("acc_count", "sum"), acc_sum=("acc_sum", "sum"),
                     acc_max=("acc_max", "max")).reset_index()

    def result(self, merged):
        out = pd.DataFrame({"cnt": merged["acc_count"].astype("int64")})
        out["avg_speed"] = merged["acc_sum"] / merged["acc_count"]
        out["max_speed"] = merged["acc_max"]
        return out


class SpeedPercentile(MergeableAggregate):
    """Count, mean and a percentile of ``speed``: the lowest speed that at least ``share`` of the rows don't exceed.

    The accumulator counts the rows of each speed, so the percentile is exact. Null speeds don't count.
    """

    accumulator_schema = "speeds array<int>, counts array<bigint>"

    def __init__(self, share: str = "0.85", name: str = "v85"):
        self.share, self.name = Fraction(share), name
        self.result_schema = f"cnt long, avg_speed double, {name} int"

    def create(self) -> dict:
        return {"speeds": [], "counts": []}

    def add(self, rows, keys):
        real = rows[rows["speed"].notna()]
        return self._listed(real[keys], real["speed"].to_numpy(np.int32), np.ones(len(real), np.int64), keys)

    def merge(self, accs, keys):
        size = accs["speeds"].map(len)
        return self._listed(accs[keys].loc[accs.index.repeat(size)], np.concatenate(accs["speeds"].to_list()),
                            np.concatenate(accs["counts"].to_list()), keys)

    def _listed(self, groups: pd.DataFrame, speeds: np.ndarray, counts: np.ndarray, keys: list[str]) -> pd.DataFrame:
        """One row per group with its speeds in order and how many rows have each."""
        sums = groups.assign(speeds=speeds, counts=counts).groupby([*keys, "speeds"], dropna=False)["counts"].sum().reset_index()
        first = ~sums.duplicated(keys)
        cuts = np.flatnonzero(first)[1:]
        return sums.loc[first, keys].reset_index(drop=True).assign(
            **{c: pd.Series(np.split(sums[c].to_numpy(), cuts) if len(sums) else [], dtype=object) for c in ("speeds", "counts")})

    def result(self, merged):
        out = []
        for speeds, counts in zip(merged["speeds"], merged["counts"], strict=True):
            passed = np.cumsum(counts)
            least = np.searchsorted(passed * self.share.denominator, passed[-1] * self.share.numerator)
            out.append((passed[-1], np.dot(speeds.astype(np.int64), counts) / passed[-1], speeds[least]))
        return pd.DataFrame(out, columns=["cnt", "avg_speed", self.name])


def _schema(df: DataFrame, keys: list[str], columns: str) -> str:
    return ", ".join([*(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys), columns])


def _merged(accs: DataFrame, keys: list[str], agg: MergeableAggregate, finished: bool) -> DataFrame:
    """Merge the accumulators of each group; ``finished`` turns them into results.

    Spark shuffles them by group and sorts them within each partition. Each batch's complete groups are merged with one
    vectorized ``merge``, and only the batch's last (possibly unfinished) group is carried into the next batch.
    """
    def finish(part: pd.DataFrame) -> pd.DataFrame:
        merged = agg.merge(part, keys)
        if not finished:
            return merged
        return pd.concat([merged[keys].reset_index(drop=True), agg.result(merged).reset_index(drop=True)], axis=1)

    def same_as_last(batch: pd.DataFrame) -> pd.Series:
        mask = pd.Series(True, index=batch.index)
        last = batch.iloc[-1]
        for k in keys:
            col = batch[k]
            mask &= (col.isna() & pd.isna(last[k])) | (col == last[k])
        return mask

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if batch.empty:
                continue
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            tail = same_as_last(batch)
            carry = batch[tail]
            if len(carry) > 1:
                carry = agg.merge(carry, keys)
            done = batch[~tail]
            if not done.empty:
                yield finish(done)
        if carry is not None and not carry.empty:
            yield finish(carry)

    return (accs.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(final, _schema(accs, keys, agg.result_schema if finished else agg.accumulator_schema)))


def partial_accumulators(df: DataFrame, keys: list[str], agg: MergeableAggregate, flush_rows: int = 200_000) -> DataFrame:
    """Each task folds its batches with ``add`` and keeps merging them; a group has at most a few rows from each task."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            accs = agg.add(batch, keys)
            held = accs if held is None else agg.merge(pd.concat([held, accs], ignore_index=True), keys)
            if len(held) > flush_rows:
                yield held
                held = None
        if held is not None and not held.empty:
            yield held

    return df.mapInPandas(partial, _schema(df, keys, agg.accumulator_schema))


def accumulate(df: DataFrame, keys: list[str], agg: MergeableAggregate) -> DataFrame:
    """One accumulator row per group, to be stored and merged with later ones."""
    return merge_accumulators(partial_accumulators(df, keys, agg), keys, agg)


def merge_accumulators(accs: DataFrame, keys: list[str], agg: MergeableAggregate) -> DataFrame:
    """One accumulator row per group from several."""
    return _merged(accs, keys, agg, finished=False)


def finish_accumulators(accs: DataFrame, keys: list[str], agg: MergeableAggregate) -> DataFrame:
    """The results of all groups from any number of accumulator rows each."""
    return _merged(accs, keys, agg, finished=True)


def aggregate_mergeable(df: DataFrame, keys: list[str], agg: MergeableAggregate,
                        flush_rows: int = 200_000) -> DataFrame:
    """Run a ``MergeableAggregate`` per group in two phases, vectorized over Arrow batches.

    Partial accumulators are made in each task, then merged after a shuffle by group. No group's rows are ever gathered
    in one place, and a hot group only has as many partials as there were map tasks.
    """
    return finish_accumulators(partial_accumulators(df, keys, agg, flush_rows), keys, agg)


def rich_map(df: DataFrame, fn: Callable[[pd.DataFrame, int, object], pd.DataFrame], schema: str,
             setup: Callable[[int], object] | None = None,
             teardown: Callable[[int, object], None] | None = None) -> DataFrame:
    """Map batches with per-task setup before the first row and teardown after the last.

    ``fn(batch, task_index, resource)`` gets the index of the parallel task
    (0 .. parallelism - 1) and whatever ``setup(task_index)`` returned.
    Teardown runs in ``finally``, so also when the task fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        resource = setup(index) if setup else None
        try:
            for batch in batches:
                yield fn(batch, index, resource)
        finally:
            if teardown:
                teardown(index, resource)

    return df.mapInPandas(run, schema)


def open_count(index: int) -> dict[str, int]:
    logging.getLogger(__name__).info("task %d starts", index)
    return {"rows": 0}


def log_count(index: int, count: dict[str, int]) -> None:
    logging.getLogger(__name__).info("task %d has mapped %d records", index, count["rows"])


def with_subtask(cars: DataFrame, key: str = "car_id", setup: Callable[[int], dict[str, int]] = open_count,
                 teardown: Callable[[int, dict[str, int]], None] = log_count) -> DataFrame:
    """(car_id, subtask): the index of the parallel task that handled each record.

    ``setup`` runs once in each task before its first record and makes its count of ``rows``; ``teardown`` gets the count
    after the last one, also if the task fails.
    """
    def tag(batch: pd.DataFrame, index: int, count: dict[str, int]) -> pd.DataFrame:
        count["rows"] += len(batch)
        return pd.DataFrame({key: batch[key], "subtask": pd.Series([index] * len(batch), dtype="int32")})

    return rich_map(cars.select(key), tag, f"{key} string, subtask int", setup, teardown)
