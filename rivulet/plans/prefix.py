"""Running (prefix) aggregates in a fixed order, without hot tasks.

A running aggregate per key in arrival order is usually written as a window
``partitionBy(key).orderBy(seq)``. That sends every row of a key to one task,
and a global running aggregate (no key) sends the whole table to one task.
When one key holds a large share of the rows this does not scale.

``running`` cuts the order column into ranges ("buckets") so that each
(key, bucket) pair is small:

1. Within each (key, bucket) a native window computes the running value.
2. The same aggregates over each whole (key, bucket) form a totals table,
   partially aggregated before its shuffle.
3. A window over the totals, ordered by bucket, gives each bucket the carry
   from all earlier buckets of its key. Its input is one row per (key,
   bucket), so even a hot key has one row per bucket.
4. The carry is joined back on (key, bucket) and combined with the
   in-bucket value.

Buckets are cut at quantiles of the order column, aiming at ``rowsPerBucket``
rows each. When a keyed input fits in
one bucket, step 1 alone is the answer and nothing else is planned. Otherwise
only hot keys (more rows than one bucket holds, found with one partially
aggregated count per key) are cut into ranges; all other keys stay whole and
need no carry. A scan without keys always gets at least as many buckets as
the cluster has cores, so it never runs in a single task; its carry table
(one row per bucket) is broadcast.

Only associative aggregates fit this scheme: count, sum, max, min and the
first or last non-null value in order. ``max``/``min`` accept structs, which
gives arg-max style results (the struct's later fields break ties).
A null key is a key like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

ROWS_PER_BUCKET_CONF = "spark.rivulet.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 4_000_000
# Hot keys are broadcast while their count bound (rows / target) stays below this.
HOT_KEYS_BROADCAST_LIMIT = 2_000_000

MOST_SEGMENTS, SKETCH_SIZE = 512, 4096

KINDS = ("count", "sum", "max", "min", "first", "last")


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    kind: count (non-null values of ``value``, or rows when value is None),
    sum, max, min, first (first non-null value), last (latest non-null value).
    inclusive: whether the current row is part of its own frame.
    """

    name: str
    kind: str
    value: Column | None = None
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")
        if self.kind != "count" and self.value is None:
            raise ValueError(f"scan {self.name!r} of kind {self.kind!r} needs a value")


@dataclass(frozen=True)
class BucketPlan:
    low: int
    width: int
    buckets: int
    rows: int
    high: int = 0
    target: int = DEFAULT_ROWS_PER_BUCKET
    # Where segments of about equal row counts start, and how many buckets each is cut into. Without, one segment.
    edges: tuple[int, ...] = ()
    cells: int = 1
    # No row has a value in the column.
    empty: bool = False

    def at_least(self, buckets: int) -> "BucketPlan":
        """The same range cut into at least ``buckets`` buckets."""
        if self.buckets >= buckets or self.rows == 0:
            return self
        if self.edges:
            cells = math.ceil(buckets / len(self.edges))
            return replace(self, buckets=len(self.edges) * cells, cells=cells)
        width = max(1, math.ceil((self.high - self.low + 1) / buckets))
        return BucketPlan(self.low, width, (self.high - self.low) // width + 1, self.rows, self.high, self.target)


def rows_per_bucket(spark) -> int:
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def ordinal(df: DataFrame, name: str) -> Column:
    """A 64-bit integer that orders like column ``name``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    return F.col(name).cast("bigint")


def plan_buckets(df: DataFrame, order_col: str, target_rows: int | None = None) -> BucketPlan:
    """Size buckets over ``order_col`` from one small aggregate (min, max, count).

    An input of more than one bucket is cut at quantiles, from a sketch of the column, so that a few values far off or
    a busy hour don't make one bucket much larger than the others.
    """
    return plan_each(df, [order_col], target_rows)[0]


def plan_each(df: DataFrame, order_cols: list[str], target_rows: int | None = None) -> list[BucketPlan]:
    """``plan_buckets`` over each of several columns, which are read together."""
    spark = df.sparkSession
    target = target_rows or rows_per_bucket(spark)
    places = df.select(*[ordinal(df, c).alias(f"_pos{i}") for i, c in enumerate(order_cols)])
    rows, *ends = places.agg(F.count(F.lit(1)), *[end(c) for c in places.columns for end in (F.min, F.max)]).first()
    spans = {c: (low, high) for c, low, high in zip(places.columns, ends[::2], ends[1::2], strict=True)}
    buckets = math.ceil(rows / target)
    if buckets > 1:
        buckets = max(buckets, spark.sparkContext.defaultParallelism)
    segments = min(buckets, MOST_SEGMENTS)
    filled = [c for c, (low, _) in spans.items() if low is not None]
    starts = {}
    if buckets > 1 and filled:
        sketches = places.agg(*[F.kll_sketch_agg_bigint(c, F.lit(SKETCH_SIZE)).alias(c) for c in filled])
        ranks = F.array(*[F.lit(i / segments) for i in range(1, segments)])
        starts = sketches.select(*[F.kll_sketch_get_quantile_bigint(c, ranks).alias(c) for c in filled]).first().asDict()

    def plan(column: str) -> BucketPlan:
        low, high = spans[column]
        if low is None:
            return BucketPlan(0, 1, 1, rows, 0, target, empty=True)
        if column not in starts:
            return BucketPlan(low, high - low + 1, 1, rows, high, target)
        edges, cells = tuple(sorted({low, *starts[column]})), math.ceil(buckets / segments)
        return BucketPlan(low, high - low + 1, len(edges) * cells, rows, high, target, edges, cells)

    return [plan(c) for c in places.columns]


def _sql_of_ordinal(df: DataFrame, name: str) -> str:
    """SQL text of ``ordinal`` (integer division needs the SQL ``DIV`` operator)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return f"unix_micros(CAST(`{name}` AS TIMESTAMP))"
    if isinstance(dtype, DateType):
        return f"CAST(unix_date(`{name}`) AS BIGINT)"
    return f"CAST(`{name}` AS BIGINT)"


def range_number(df: DataFrame, name: str, plan: BucketPlan) -> Column:
    """The number of the range that a row's value of column ``name`` lies in."""
    value = _sql_of_ordinal(df, name)
    if not plan.edges:
        return F.expr(f"CAST(({value} - {plan.low}L) DIV {plan.width}L AS BIGINT)")
    # A binary search for the segment; values outside the planned range belong to the first or last bucket.
    value = f"least(greatest({value}, {plan.low}L), {plan.high}L)"
    edges = f"array({', '.join(f'{e}L' for e in (*plan.edges, plan.high + 1))})"
    steps = ", ".join(str(1 << i) for i in reversed(range(len(plan.edges).bit_length())))
    return F.expr(f"""aggregate(array({steps}), 0, (at, step) -> IF(get({edges}, at + step) <= {value}, at + step, at),
        at -> CAST(at * {plan.cells}L + ({value} - get({edges}, at))
                   DIV ((get({edges}, at + 1) - get({edges}, at) - 1) DIV {plan.cells}L + 1) AS BIGINT))""")


def _within(scan: Scan, spec) -> Column:
    frame = spec.rowsBetween(Window.unboundedPreceding, 0 if scan.inclusive else -1)
    if scan.kind == "count":
        return F.count(scan.value if scan.value is not None else F.lit(1)).over(frame)
    if scan.kind == "sum":
        return F.sum(scan.value).over(frame)
    if scan.kind == "max":
        return F.max(scan.value).over(frame)
    if scan.kind == "min":
        return F.min(scan.value).over(frame)
    if scan.kind == "first":
        return F.first(scan.value, ignorenulls=True).over(frame)
    return F.last(scan.value, ignorenulls=True).over(frame)


def _total(scan: Scan, order_key: Column, descending: bool) -> Column:
    if scan.kind == "count":
        return F.count(scan.value if scan.value is not None else F.lit(1))
    if scan.kind == "sum":
        return F.sum(scan.value)
    if scan.kind == "max":
        return F.max(scan.value)
    if scan.kind == "min":
        return F.min(scan.value)
    ranked = F.when(scan.value.isNotNull(), order_key)
    earliest = scan.kind == "first"
    if descending:
        earliest = not earliest
    return F.min_by(scan.value, ranked) if earliest else F.max_by(scan.value, ranked)


def _carry(scan: Scan, total: Column, spec) -> Column:
    frame = spec.rowsBetween(Window.unboundedPreceding, -1)
    if scan.kind in ("count", "sum"):
        return F.sum(total).over(frame)
    if scan.kind == "max":
        return F.max(total).over(frame)
    if scan.kind == "min":
        return F.min(total).over(frame)
    if scan.kind == "first":
        return F.first(total, ignorenulls=True).over(frame)
    return F.last(total, ignorenulls=True).over(frame)


def _combine(scan: Scan, carry: Column, within: Column) -> Column:
    if scan.kind == "count":
        return F.coalesce(carry, F.lit(0)).cast("bigint") + within
    if scan.kind == "sum":
        return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)
    if scan.kind == "max":
        return F.greatest(carry, within)
    if scan.kind == "min":
        return F.least(carry, within)
    if scan.kind == "first":
        return F.coalesce(carry, within)
    return F.coalesce(within, carry)


def running(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan], *,
            descending: bool = False, plan: BucketPlan | None = None,
            target_rows: int | None = None) -> DataFrame:
    """Add one column per scan: its running value per key in ``order``.

    ``order`` must be a total order within each key (end it with a unique
    column). The first order column must be integral, a date or a timestamp;
    it is what buckets are cut on. ``descending`` runs the scan from the last
    row backwards (for "next row" values).
    """
    plan = plan or plan_buckets(df, order[0], target_rows)
    if not keys:
        # A global scan must never run in one task: cut it at least as wide as
        # the cluster. Its carry table then has one row per bucket.
        plan = plan.at_least(df.sparkSession.sparkContext.defaultParallelism)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    if plan.buckets <= 1:
        spec = Window.partitionBy(*keys).orderBy(*sort) if keys else Window.orderBy(*sort)
        return df.select("*", *[_within(s, spec).alias(s.name) for s in scans])

    bucket = range_number(df, order[0], plan)
    if keys:
        # Only keys with more rows than one bucket holds are split; every other
        # key stays whole in bucket -1 and needs no carry. Each hot key has more
        # than ``target`` rows, so there are at most rows / target of them.
        staged = _tag_hot(df, keys, plan)
        staged = staged.withColumn("_bucket", F.when(F.col("_hot"), bucket).otherwise(F.lit(-1).cast("bigint")))
        split = staged.where(F.col("_hot"))
    else:
        staged = df.withColumn("_bucket", bucket)
        split = staged
    # All keys as one struct, which is never null: the window, the totals and the join below then share one
    # partitioning, and the rows are shuffled once.
    key = ["_key"] if keys else []
    if keys:
        staged, split = (part.withColumn("_key", F.struct(*keys)) for part in (staged, split))
    in_spec = Window.partitionBy(*key, "_bucket").orderBy(*sort)
    within = staged.select("*", *[_within(s, in_spec).alias(f"_w_{s.name}") for s in scans])

    order_key = F.struct(*[F.col(c) for c in order])
    totals = split.groupBy(*key, "_bucket").agg(
        *[_total(s, order_key, descending).alias(f"_t_{s.name}") for s in scans])
    b_sort = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    c_spec = Window.partitionBy(*key).orderBy(b_sort) if keys else Window.orderBy(b_sort)
    carry = totals.select(
        *[F.col(k).alias("_k_key") for k in key], F.col("_bucket").alias("_k_bucket"),
        *[_carry(s, F.col(f"_t_{s.name}"), c_spec).alias(f"_c_{s.name}") for s in scans])

    cond = [within[k] == carry["_k_key"] for k in key]
    cond.append(within["_bucket"] == carry["_k_bucket"])
    # Without keys the carry has exactly one row per bucket, a bound fixed by
    # the plan, so it is broadcast; keyed carries are joined by shuffle.
    joined = within.join(F.broadcast(carry) if not keys else carry, cond, "left")
    base = [F.col(c) for c in df.columns]
    out = [_combine(s, F.col(f"_c_{s.name}"), F.col(f"_w_{s.name}")).alias(s.name) for s in scans]
    return joined.select(*base, *out)


def hot_keys(df: DataFrame, keys: list[str], plan: BucketPlan) -> DataFrame:
    """Keys with more rows than one bucket holds, tagged ``_hot``, and their ``_rows``; at most rows / target of them."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > F.lit(plan.target)).select(*keys, F.lit(True).alias("_hot"), "_rows"))


def _tag_hot(df: DataFrame, keys: list[str], plan: BucketPlan) -> DataFrame:
    """Tag rows of hot keys, with the key's ``_rows``; a null key is a key like any other and may be hot."""
    bound = plan.rows // max(1, plan.target)
    hot = hot_keys(df, keys, plan)
    hot = hot.select(*[F.col(k).alias(f"_h_{i}") for i, k in enumerate(keys)], "_hot", "_rows")
    cond = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(hot[f"_h_{i}"])
        cond = term if cond is None else cond & term
    joined = df.join(F.broadcast(hot) if bound <= HOT_KEYS_BROADCAST_LIMIT else hot, cond, "left")
    return joined.select(*[df[c] for c in df.columns], hot["_hot"], hot["_rows"])


def trailing(df: DataFrame, keys: list[str], order: list[str], size: int,
             aggregates: dict[str, Column], emit: Callable[[Column], Column] | None = None,
             carry_cols: list[str] | None = None, plan: BucketPlan | None = None,
             target_rows: int | None = None, counted: DataFrame | None = None, places: bool = False) -> DataFrame:
    """Aggregates over each row's frame of itself and up to ``size - 1`` rows before it.

    Keys small enough for one task use one native window per key, and if all are, the input is read for that alone.
    ``counted`` has about the same rows and is cheaper to count by key than ``df``. Rows of
    hot keys are ranked with ``running`` (skew-safe) and cut into blocks of
    consecutive ranks. Only the last ``size - 1`` rows of a block are copied, to
    the next block, where they complete the first frames. ``carry_cols`` are
    columns of the frame's own (last) row to keep. ``emit`` maps the frame's
    1-based rank column to a condition selecting which frames to output.
    With ``places`` each frame has its ``rank`` and ``later``, the number of its key's rows after it.
    """
    carry_cols = carry_cols or []
    plan = plan or plan_buckets(df, order[0], target_rows)

    def framed(part: DataFrame, spec: WindowSpec, rank: Column, rows: Column, own: Column) -> DataFrame:
        frame = spec.rowsBetween(-(size - 1), 0)
        place = [rank.alias("rank"), (rows - rank).alias("later")] if places else []
        out = part.select(*keys, *carry_cols, *place, rank.alias("_rank"), own.alias("_own"),
                          *[agg.over(frame).alias(name) for name, agg in aggregates.items()]).where("_own")
        return (out if emit is None else out.where(emit(F.col("_rank")))).drop("_rank", "_own")

    def windowed(part: DataFrame) -> DataFrame:
        spec = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
        whole = spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return framed(part, spec, F.row_number().over(spec), F.count(F.lit(1)).over(whole), F.lit(True))

    if plan.buckets <= 1 or hot_keys(df if counted is None else counted, keys, plan).isEmpty():
        return windowed(df)

    tagged = _tag_hot(df, keys, plan).withColumnRenamed("_rows", "_all")
    cold = windowed(tagged.where(F.col("_hot").isNull()).drop("_hot", "_all"))
    ranked = running(tagged.where(F.col("_hot")).drop("_hot"), keys, order, [Scan("_rank", "count")], plan=plan)
    block_rows = max(plan.target, size)
    block, place = F.floor((F.col("_rank") - 1) / block_rows), (F.col("_rank") - 1) % block_rows
    blocks = F.when(place > block_rows - size, F.array(block, block + 1)).otherwise(F.array(block))
    shared = ranked.select("*", F.explode(blocks).alias("_block"))
    spec = Window.partitionBy(*keys, "_block").orderBy("_rank")
    return cold.unionByName(framed(shared, spec, F.col("_rank"), F.col("_all"), F.col("_block") == block))
