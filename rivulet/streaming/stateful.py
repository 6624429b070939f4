"""Per-key state on streams with ``transformWithStateInPandas``.

Each processor keeps one small value per key in the state store, sorts the
key's rows of the micro-batch by arrival number and folds them vectorized,
starting from the stored value. Across batches the order is arrival order,
so a stream equals the batch operators (``operators.rolling``,
``operators.alerts``) whenever batches arrive in arrival-number order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-key processors need the RocksDB state store; set it unless the session chose one."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _batch(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable")


class RunningCountProcessor(StatefulProcessor):
    """Rows of the key so far, per row."""

    def __init__(self, order: str = "seq"):
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "cnt long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, self.order)
        start = self.count.get()[0] if self.count.exists() else 0
        cnt = start + np.arange(1, len(pdf) + 1, dtype="int64")
        self.count.update((int(cnt[-1]),))
        yield pd.DataFrame({self.order: pdf[self.order].values, "key": key[0], "cnt": cnt})

    def close(self) -> None:
        pass


class JumpAlertProcessor(StatefulProcessor):
    """Rows whose value differs from the key's previous non-null value by at least a threshold."""

    def __init__(self, threshold: float = 10.0, order: str = "seq", value: str = "temperature"):
        self.threshold, self.order, self.value = threshold, order, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "v double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, self.order)
        pdf = pdf[pdf[self.value].notna()]
        if pdf.empty:
            return
        prev = pdf[self.value].shift(1)
        if self.last.exists():
            prev.iloc[0] = self.last.get()[0]
        self.last.update((float(pdf[self.value].iloc[-1]),))
        diff = (pdf[self.value] - prev).abs()
        hit = prev.notna() & diff.notna() & (diff >= self.threshold)
        out = pdf[hit]
        yield pd.DataFrame({self.order: out[self.order].values, "key": key[0],
                            self.value: out[self.value].values, f"prev_{self.value}": prev[hit].values})

    def close(self) -> None:
        pass


class RollingMaxProcessor(StatefulProcessor):
    """Running maximum of ``value``; the other fields stay those of the key's first row."""

    def __init__(self, value: str = "speed", first: tuple[str, ...] = ("monitor_id", "time_str"),
                 order: str = "seq"):
        self.value, self.first, self.order = value, first, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rolling", "mx long, monitor_id long, time_str string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, self.order)
        running = pdf[self.value].astype("int64").cummax()
        if self.state.exists():
            mx, monitor, time_str = self.state.get()
            running = np.maximum(running, mx)
        else:
            monitor, time_str = int(pdf["monitor_id"].iloc[0]), pdf["time_str"].iloc[0]
        self.state.update((int(running.iloc[-1]), int(monitor), time_str))
        yield pd.DataFrame({self.order: pdf[self.order].values, "key": key[0], "monitor_id": monitor,
                            "time_str": time_str, self.value: running.values.astype("int32")})

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    use_rocksdb_state(stream.sparkSession)
    out = stream.select(key, order).groupBy(key).transformWithStateInPandas(
        RunningCountProcessor(order), f"{order} long, key string, cnt long", "Append", "None")
    return out.withColumnRenamed("key", key)


def jump_alert_stream(stream: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq") -> DataFrame:
    use_rocksdb_state(stream.sparkSession)
    out = stream.select(key, order, "temperature").groupBy(key).transformWithStateInPandas(
        JumpAlertProcessor(threshold, order), f"{order} long, key string, temperature double, prev_temperature double",
        "Append", "None")
    return out.withColumnRenamed("key", key)


def rolling_max_stream(stream: DataFrame, key: str = "car_id", order: str = "seq") -> DataFrame:
    use_rocksdb_state(stream.sparkSession)
    out = stream.select(key, order, "monitor_id", "time_str", "speed").groupBy(key).transformWithStateInPandas(
        RollingMaxProcessor(order=order), f"{order} long, key string, monitor_id long, time_str string, speed int",
        "Append", "None")
    return out.withColumnRenamed("key", key)


class RisingAlertProcessor(StatefulProcessor):
    """The rising-temperature alert on a stream, with event-time timers.

    State per key: the last reading, the armed deadline and when it was
    armed; the deadline is also registered as an event-time timer. Before a
    key's rows of a micro-batch are folded, a deadline at or below the
    current watermark fires, as the rule requires a due deadline to fire
    before the next row. Timers fire the keys that receive no rows. Spark's
    watermark advances between micro-batches, so with several rows of a key
    in one batch they all see that batch's watermark.
    """

    def __init__(self, interval: int = 10, order: str = "seq", initial: float = float("-inf")):
        self.interval, self.order, self.initial = interval, order, initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "last double, deadline long, armed long")

    def _load(self):
        if self.state.exists():
            last, deadline, armed = self.state.get()
            return last, (None if pd.isna(deadline) else int(deadline)), (None if pd.isna(armed) else int(armed))
        return self.initial, None, None

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, self.order)
        wm_ms = timerValues.getCurrentWatermarkInMs()
        last, deadline, armed = self._load()
        fired = []
        if deadline is not None and wm_ms >= 0 and deadline * 1000 <= wm_ms:
            fired.append((armed, deadline))
            self.handle.deleteTimer(deadline * 1000)
            deadline = armed = None
        for ts, temp in zip(pdf["ts"].tolist(), pdf["temperature"].tolist()):
            if temp is None or pd.isna(temp):
                continue
            if temp > last:
                if deadline is None:
                    deadline, armed = int(ts) + self.interval, int(ts)
                    self.handle.registerTimer(deadline * 1000)
            elif deadline is not None:
                self.handle.deleteTimer(deadline * 1000)
                deadline = armed = None
            last = float(temp)
        self.state.update((last, deadline, armed))
        if fired:
            yield pd.DataFrame({"key": key[0], "armed_at": [a for a, _ in fired], "fired_at": [d for _, d in fired]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, deadline, armed = self._load()
        if deadline is not None and deadline * 1000 == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((last, None, None))
            yield pd.DataFrame({"key": [key[0]], "armed_at": [armed], "fired_at": [deadline]})

    def close(self) -> None:
        pass


def rising_alert_stream(stream: DataFrame, interval: int = 10, bound: int = 2, key: str = "id",
                        order: str = "seq", initial: float | None = None) -> DataFrame:
    """Rising-temperature alerts on a stream of readings: (id, armed_at, fired_at).

    ``initial`` is the reading a key's first reading must exceed to rise
    (None: every first reading rises), as in the batch form.

    The watermark is declared on the event time and the watermarked column is
    then dropped, so rows behind the watermark still reach the processor
    (the rule never discards a reading) while event-time timers keep firing.
    """
    from pyspark.sql import functions as F

    use_rocksdb_state(stream.sparkSession)
    timed = stream.select(key, order, "ts", "temperature", F.timestamp_seconds("ts").alias("_rt"))
    timed = timed.withWatermark("_rt", f"{bound} seconds").drop("_rt")
    out = timed.groupBy(key).transformWithStateInPandas(
        RisingAlertProcessor(interval, order, float("-inf") if initial is None else float(initial)), "key string, armed_at long, fired_at long", "Append", "EventTime")
    return out.withColumnRenamed("key", key)
