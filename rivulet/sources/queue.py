"""Message-queue records (Kafka's source schema) and their decoding.

``read_queue`` opens a live topic subscription; every other function is a
DataFrame transform over records with the queue source schema (key, value,
topic, partition, offset, timestamp, timestampType), so the same code runs on
a live stream, a replayed batch or a stored copy of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8


def read_queue(spark: SparkSession, servers: str, topics: list[str] | str, *,
               starting_offsets: str = "latest", streaming: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to topics. Hosts, topics, offsets and credentials are all caller options.

    Needs Spark's Kafka connector on the classpath; ``options`` carries any
    ``kafka.*`` setting (security protocol, SASL credentials, ...).
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic_list).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def on_topics(records: DataFrame, topics: list[str] | None) -> DataFrame:
    return records if not topics else records.where(F.col("topic").isin(list(topics)))


def decode_values(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """(topic, partition, offset, value as UTF-8 text); invalid bytes become U+FFFD, null stays null."""
    return on_topics(records, topics).select("topic", "partition", "offset",
                                             decode_utf8(F.col("value")).alias("value"))


def decode_key_values(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """(key, value) as UTF-8 text, nulls kept."""
    return on_topics(records, topics).select(decode_utf8(F.col("key")).alias("key"),
                                             decode_utf8(F.col("value")).alias("value"))


def decode_with_metadata(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Topic, partition, offset, record time and its type, with key and value as UTF-8 text."""
    return on_topics(records, topics).select("topic", "partition", "offset", "timestamp", "timestampType",
                                             decode_utf8(F.col("key")).alias("key"),
                                             decode_utf8(F.col("value")).alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record delivered twice is the same record."""
    return records.dropDuplicates(["topic", "partition", "offset"])
