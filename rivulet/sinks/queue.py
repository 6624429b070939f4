"""Message-queue output: building messages and writing them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8


def copy_messages(records: DataFrame, topic: str = "sink") -> DataFrame:
    """Every record's value, decoded as UTF-8 and re-encoded, as a keyless message for ``topic``."""
    return records.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                          decode_utf8(F.col("value")).alias("value"))


def csv_messages(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows rendered as ``a,b,...`` text values (doubles in shortest round-trip form)."""
    return rows.select("*", F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("value"))


def write_queue(messages: DataFrame, servers: str, topic: str | None = None, *,
                checkpoint: str | None = None, options: dict[str, str] | None = None):
    """Write (topic?, key?, value) rows to a topic, at least once.

    Batch frames are written directly; streaming frames start a query that
    needs ``checkpoint`` and is returned to the caller.
    """
    cols = [c for c in ("topic", "key", "value") if c in messages.columns]
    out = messages.select(*cols)
    if topic is not None and "topic" in out.columns:
        out = out.drop("topic")
    writer = out.writeStream if messages.isStreaming else out.write
    writer = writer.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if messages.isStreaming:
        return writer.option("checkpointLocation", checkpoint).start()
    writer.save()
    return None
