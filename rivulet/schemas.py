"""Declared schemas. Inputs are never schema-inferred."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

READINGS = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("ts", LongType()),
    StructField("temperature", DoubleType()),
    StructField("arrived_at", TimestampType()),
])

CAR_PASSES = StructType([
    StructField("seq", LongType()),
    StructField("monitor_id", LongType()),
    StructField("car_id", StringType()),
    StructField("time_str", StringType()),
    StructField("speed", IntegerType()),
    StructField("arrived_at", TimestampType()),
])

LINES = StructType([StructField("value", StringType())])

# The record layout a message-queue source delivers (Spark's Kafka source schema).
QUEUE_RECORDS = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

SPEED_BOARD = StructType([
    StructField("car_id", StringType()),
    StructField("speed", DoubleType()),
])

SENSOR_READING = StructType([
    StructField("id", StringType()),
    StructField("ts", LongType()),
    StructField("temperature", DoubleType()),
])

TABLES = {
    "readings": READINGS,
    "car_passes": CAR_PASSES,
    "camera_export": LINES,
    "sensor_log": LINES,
    "text_lines": LINES,
    "frames": QUEUE_RECORDS,
    "speed_board": SPEED_BOARD,
}
