"""Stateful per-key alerts and timers, computed from ordered running scans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import utf16_length
from rivulet.plans.lineage import checkpoint_dir, cut_if_large
from rivulet.plans.prefix import HOT_KEYS_BROADCAST_LIMIT, Scan, plan_buckets, running
from rivulet.plans.watermark import first_arrival_reaching, with_watermark_before


# Longest run of a key's rows between two drops that is gathered in one array.
SEGMENT_ROWS = 4096
# Rows of one range when watermarks are computed, so that a task need not sort millions of rows.
WATERMARK_RANGE_ROWS = 500_000


def jump_alerts(readings: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
                value: str = "temperature") -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by at least ``threshold``.

    Null values are skipped entirely; the previous value always advances,
    alert or not, and a key's first value never alerts. NaN differences
    never alert.
    """
    present = readings.where(F.col(value).isNotNull())
    scanned = running(present, [key], [order], [Scan("_prev", "last", F.col(value), inclusive=False)])
    diff = F.abs(F.col(value) - F.col("_prev"))
    return (scanned.where(F.col("_prev").isNotNull() & ~F.isnan(diff) & (diff >= F.lit(threshold)))
            .select(*[c for c in readings.columns], F.col("_prev").alias(f"prev_{value}")))


def rising_alerts(readings: DataFrame, interval: int = 10, bound: int = 2, key: str = "id",
                  order: str = "seq", initial: float | None = None) -> DataFrame:
    """Alert when a key's temperature keeps rising for ``interval`` seconds of event time.

    Per key, in arrival order, with the global watermark before each row:
    before a row, a pending deadline at or below the watermark fires; a
    null reading changes nothing else; a rise (above the last reading; for
    the key's first reading, above ``initial``, where None lets every first
    reading rise) arms ``ts + interval`` if nothing is armed; a
    reading at or below the last one disarms. At end of input every armed
    deadline fires. Emits (id, armed_at, fired_at).

    Plan: a "drop" (non-rise, non-null reading) can only disarm, so the rows
    of a key are cut into segments that each end at a drop. Only rises with an
    event time, which can arm, and the drop that ends them are kept. Inside a
    segment the state machine is folded natively with ``aggregate`` over its
    rises; a deadline still armed at the end fires if the drop sees a watermark
    at or past it, or if there is no drop. Segments of more than
    ``SEGMENT_ROWS`` rises (or one scan bucket, if that is smaller) are never
    gathered: ``_long_segment_alerts`` follows their chain of armings with joins
    instead.
    """
    base = readings.select(order, key, "ts", "temperature")
    plan = plan_buckets(base, order)
    t = F.col("temperature")
    wm = with_watermark_before(base, order, "ts", bound, plan=plan.at_least(math.ceil(plan.rows / WATERMARK_RANGE_ROWS)))
    prev = running(wm, [key], [order], [Scan("_last", "last", t, inclusive=False)], plan=plan)
    first_rises = F.lit(True) if initial is None else t > F.lit(float(initial))
    # Null for a row without a temperature, which is neither a rise nor a drop.
    rises = F.when(t.isNotNull(), F.when(F.col("_last").isNull(), first_rises).otherwise(t > F.col("_last")))
    tagged = cut_if_large(prev.select(order, key, "ts", "wm_s", rises.alias("_rises")), plan)
    drops = running(tagged, [key], [order], [Scan("_drops", "count", F.when(~F.col("_rises"), F.lit(1))),
                                             Scan("_rose", "last", F.col("_rises"), inclusive=False)], plan=plan)
    seg = (drops.where((F.col("_rises") & F.col("ts").isNotNull()) | (~F.col("_rises") & F.col("_rose")))
           .select(key, F.when(F.col("_rises"), F.col("_drops")).otherwise(F.col("_drops") - 1).alias("_seg"), order, "ts", "wm_s", "_rises"))

    limit = min(plan.target, SEGMENT_ROWS)
    if plan.rows <= limit:
        return _short_segment_alerts(seg, interval, key, order)
    checkpoint_dir(seg.sparkSession)
    seg = seg.checkpoint(eager=True)
    long_segs = (seg.where("_rises").groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > F.lit(limit))
                 .select(F.col(key).alias("_lk"), F.col("_seg").alias("_ls"), F.lit(True).alias("_long")))
    if long_segs.isEmpty():
        return _short_segment_alerts(seg, interval, key, order)
    most_long = plan.rows // limit
    marked = seg.join(F.broadcast(long_segs) if most_long <= HOT_KEYS_BROADCAST_LIMIT else long_segs,
                      seg[key].eqNullSafe(long_segs["_lk"]) & (seg["_seg"] == long_segs["_ls"]), "left")
    short = marked.where(F.col("_long").isNull()).select(*seg.columns)
    long = marked.where(F.col("_long")).select(*seg.columns)
    return (_short_segment_alerts(short, interval, key, order)
            .unionByName(_long_segment_alerts(long, interval, key, order, plan)))


_ALERTS = "array<struct<armed_at:bigint,fired_at:bigint>>"


def _short_segment_alerts(seg: DataFrame, interval: int, key: str, order: str) -> DataFrame:
    """Fold each segment's state machine over its rises, gathered in one array."""
    init = F.struct(F.lit(None).cast("bigint").alias("armed"), F.lit(None).cast("bigint").alias("deadline"),
                    F.array().cast(_ALERTS).alias("fired"))

    def step(acc, row):
        due = F.coalesce(acc["deadline"] <= row["wm_s"], F.lit(False))
        fired = F.when(due, F.concat(acc["fired"], F.array(F.struct(acc["armed"].alias("armed_at"),
                                                                     acc["deadline"].alias("fired_at")))))\
            .otherwise(acc["fired"])
        arm = due | acc["deadline"].isNull()
        return F.struct(F.when(arm, row["ts"]).otherwise(acc["armed"]).alias("armed"),
                        F.when(arm, row["ts"] + F.lit(interval)).otherwise(acc["deadline"]).alias("deadline"), fired.alias("fired"))

    rise = F.when(F.col("_rises"), F.struct(F.col(order).alias("seq"), F.col("ts").alias("ts"), F.col("wm_s").alias("wm_s")))
    segments = seg.groupBy(key, "_seg").agg(F.array_sort(F.collect_list(rise)).alias("_rows"),
                                            F.max(F.when(~F.col("_rises"), F.col("wm_s"))).alias("_next_wm"))
    folded = segments.select(key, "_next_wm", F.aggregate("_rows", init, step).alias("_s"))
    trailing_fires = (F.col("_s.deadline").isNotNull()
                      & (F.col("_next_wm").isNull() | (F.col("_next_wm") >= F.col("_s.deadline"))))
    trailing_alert = F.when(trailing_fires, F.array(F.struct(F.col("_s.armed").alias("armed_at"),
                                                             F.col("_s.deadline").alias("fired_at"))))
    alerts_col = F.concat(F.col("_s.fired"), F.coalesce(trailing_alert, F.array().cast(_ALERTS)))
    return folded.select(key, F.explode(alerts_col).alias("_a")).select(
        key, F.col("_a.armed_at").alias("armed_at"), F.col("_a.fired_at").alias("fired_at"))


def _long_segment_alerts(seg: DataFrame, interval: int, key: str, order: str, plan) -> DataFrame:
    """Alerts of segments too long for one task, without gathering their rows.

    Only a segment's rises can arm; call them candidates. Armed at candidate ``a`` with deadline ``D = ts + interval``,
    the deadline fires at the first later row whose watermark reaches ``D``;
    the watermark never decreases, so the next arming is the first candidate
    after ``a`` whose own watermark reaches ``D``. That successor is one
    as-of lookup per candidate (a running scan over watermark values). The
    armings of a segment are the chain from its first candidate along the
    successor; pointer doubling finds every chain member in log(length)
    joins, each cut with a checkpoint. An arming fires unless the drop that
    ends the segment sees a watermark below its deadline.
    """
    spark = seg.sparkSession
    cand = seg.where("_rises").select(key, "_seg", F.col(order).alias("_x"), "ts", "wm_s")
    after = running(cand, [key, "_seg"], ["_x"], [Scan("_after", "last", F.col("_x"), inclusive=False)],
                    descending=True, plan=plan)
    # As-of lookup: per deadline, the earliest candidate whose watermark
    # reaches it. Deadlines sort before watermarks of equal value.
    asks = cand.select(key, "_seg", (F.col("ts") + F.lit(interval)).alias("_w"), F.lit(0).alias("_k"), "_x",
                       F.lit(None).cast(cand.schema["_x"].dataType).alias("_s"))
    marks = cand.where(F.col("wm_s").isNotNull()).select(key, "_seg", F.col("wm_s").alias("_w"),
                                                         F.lit(1).alias("_k"), "_x", F.col("_x").alias("_s"))
    both = asks.unionByName(marks)
    reached = running(both, [key, "_seg"], ["_w", "_k", "_x"], [Scan("_reach", "last", F.col("_s"), inclusive=False)],
                      descending=True, plan=plan_buckets(both, "_w"))
    reached = reached.where(F.col("_k") == 0).select(F.col(key).alias("_rk"), F.col("_seg").alias("_rs"),
                                                     F.col("_x").alias("_rx"), "_reach")
    joined = after.join(reached, F.col(key).eqNullSafe(F.col("_rk")) & (F.col("_seg") == F.col("_rs"))
                        & (F.col("_x") == F.col("_rx")))
    successor = F.when(F.col("_after").isNotNull() & F.col("_reach").isNotNull(),
                       F.greatest(F.col("_after"), F.col("_reach")))
    hops = joined.select(key, "_seg", "_x", successor.alias("_y"))
    checkpoint_dir(spark)
    levels = [hops.checkpoint(eager=True)]
    while levels[-1].where(F.col("_y").isNotNull()).limit(1).count() > 0:
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        twice = a.join(b, (F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))) & (F.col("a._seg") == F.col("b._seg"))
                       & (F.col("a._y") == F.col("b._x")), "left")
        levels.append(twice.select(F.col(f"a.{key}").alias(key), F.col("a._seg").alias("_seg"),
                                   F.col("a._x").alias("_x"), F.col("b._y").alias("_y")).checkpoint(eager=True))
    # Levels 0 .. n-1 jump 1, 2, 4, ... 2^(n-1) armings; the last level has
    # no jumps left, so every chain is shorter than 2^(n-1) steps.
    path = cand.groupBy(key, "_seg").agg(F.min("_x").alias("_x"))
    for level in reversed(levels[:-1]):
        jumps = level.where(F.col("_y").isNotNull()).select(
            F.col(key).alias("_lk"), F.col("_seg").alias("_ls"), F.col("_x").alias("_lx"), "_y")
        step = path.join(jumps, F.col(key).eqNullSafe(F.col("_lk")) & (F.col("_seg") == F.col("_ls"))
                         & (F.col("_x") == F.col("_lx")))
        path = path.unionByName(step.select(key, "_seg", F.col("_y").alias("_x"))).checkpoint(eager=True)
    info = cand.select(F.col(key).alias("_ik"), F.col("_seg").alias("_is"), F.col("_x").alias("_ix"),
                       "ts")
    ends = seg.where("NOT _rises").select(F.col(key).alias("_ek"), F.col("_seg").alias("_es"), F.col("wm_s").alias("_next_drop_wm"))
    armed = path.join(info, F.col(key).eqNullSafe(F.col("_ik")) & (F.col("_seg") == F.col("_is"))
                      & (F.col("_x") == F.col("_ix")))
    armed = armed.join(ends, F.col(key).eqNullSafe(F.col("_ek")) & (F.col("_seg") == F.col("_es")), "left")
    deadline = F.col("ts") + F.lit(interval)
    fires = F.col("_next_drop_wm").isNull() | (F.col("_next_drop_wm") >= deadline)
    return armed.where(fires).select(key, F.col("ts").alias("armed_at"), deadline.alias("fired_at"))


def timer_echo(readings: DataFrame, delay_ms: int = 1000, key: str = "id", order: str = "seq",
               time_col: str = "arrived_at") -> DataFrame:
    """Per row an ``element`` (id length in UTF-16 units) and per distinct (id, time) one ``timer``.

    The timer time is the processing time truncated to milliseconds plus the
    delay; timers with equal key and time fire once.
    """
    elements = readings.select(F.lit("element").alias("kind"), F.col(order).alias("seq"), key,
                               utf16_length(F.col(key)).alias("len"),
                               F.lit(None).cast("timestamp").alias("fire_time"))
    fire = F.timestamp_millis(F.unix_millis(F.col(time_col).cast("timestamp")) + F.lit(delay_ms))
    timers = (readings.select(key, fire.alias("fire_time")).distinct()
              .select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), key,
                      F.lit(None).cast("int").alias("len"), "fire_time"))
    return elements.unionByName(timers)


def event_time_timers(readings: DataFrame, delay: int = 10, bound: int = 2, delete_previous: bool = False,
                      key: str = "id", order: str = "seq") -> DataFrame:
    """Event-time timers ``ts + delay`` per reading, and when each one fires.

    kinds: ``register`` per reading; ``delete`` when ``delete_previous`` is
    set and a key's next reading removes the timer its previous reading set
    before that timer fired; ``fire`` once per distinct surviving (id, time),
    with ``trigger_seq`` the row whose arrival lifted the watermark to the
    timer (null: fired by the end of input).
    """
    base = readings.select(order, key, "ts")
    plan = plan_buckets(base, order)
    timer = F.col("ts") + F.lit(delay)
    regs = cut_if_large(with_watermark_before(base, order, "ts", bound, plan=plan).withColumn("_timer", timer), plan)
    cols = ["kind", "seq", key, "timer_time", "trigger_seq"]
    register = regs.select(F.lit("register").alias("kind"), F.col(order).alias("seq"), key,
                           F.timestamp_seconds("_timer").alias("timer_time"),
                           F.lit(None).cast("bigint").alias("trigger_seq"))
    if delete_previous:
        nxt = running(regs, [key], [order], [Scan("_next", "last", F.struct(F.col(order).alias("seq"),
                                                                              F.col("wm_s").alias("wm"),
                                                                              F.col("_timer").alias("timer")),
                                                    inclusive=False)], descending=True, plan=plan)
        deleted = (F.col("_next").isNotNull() & F.coalesce(F.col("_next.wm") < F.col("_timer"), F.lit(True))
                   & (F.col("_next.timer") != F.col("_timer")))
        nxt = nxt.withColumn("_deleted", deleted)
        delete = nxt.where("_deleted").select(F.lit("delete").alias("kind"), F.col("_next.seq").alias("seq"), key,
                                              F.timestamp_seconds("_timer").alias("timer_time"),
                                              F.lit(None).cast("bigint").alias("trigger_seq"))
        # A timer is one per (key, time): it is gone if it was deleted after it was last registered.
        survivors = (nxt.groupBy(key, "_timer").agg(F.max(order).alias("_set"),
                                                    F.max(F.when(F.col("_deleted"), F.col("_next.seq"))).alias("_unset"))
                     .where(F.col("_unset").isNull() | (F.col("_set") > F.col("_unset"))))
    else:
        delete = None
        survivors = regs
    distinct = survivors.select(key, F.col("_timer")).distinct().withColumn("_reach", F.col("_timer") + F.lit(bound))
    fired = first_arrival_reaching(base, distinct, "_reach", order, "ts", name="trigger_seq")
    fire = fired.select(F.lit("fire").alias("kind"), F.lit(None).cast("bigint").alias("seq"), key,
                        F.timestamp_seconds("_timer").alias("timer_time"), "trigger_seq")
    out = register.select(*cols)
    if delete is not None:
        out = out.unionByName(delete.select(*cols))
    return out.unionByName(fire.select(*cols))
