"""Live alerts on sensors that have gone silent, and notices when they are back.

A sensor's last row carries its timer: it is due ``limit`` later. The last rows are kept in blocks by batch, so in order
of time. A batch looks for due timers only among rows that were too young for the batch before, and Spark skips the
blocks and row groups of older ones. A sensor that stays silent costs nothing until it is back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.prefix import Scan, running
from rivulet.streaming.io import run_batches
from rivulet.streaming.levels import add_batch, read_levels

LAST = "id string, seq bigint, at bigint"
SILENCES = "kind string, seq bigint, id string, since timestamp, at timestamp"


def last_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max(F.struct("seq", "at")).alias("last")).select("id", "last.*")


def silences(readings: DataFrame, base: str, limit: float = 60.0) -> DataFrame:
    """(kind, seq, id, since, at): ``silent`` when nothing has come for ``limit`` seconds after a row, ``back`` with the next.

    Time is ``arrived_at``, which does not decrease in ``seq``; a batch moves it to its latest row. Rows without a
    temperature are signs of life too. Each silence is reported by the batch that reaches its limit, once.
    """
    wait = int(limit * 1_000_000)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("id", "seq", F.unix_micros("arrived_at").alias("at"))
        clock = spark.read.parquet(f"{base}/clock/{batch_id - 1}").first()["now"] if batch_id else None
        now = max((t for t in (clock, rows.agg(F.max("at")).first()[0]) if t is not None), default=None)
        every = rows.withColumn("told", F.lit(False))
        if clock is not None:
            # Timers up to the last batch's clock have been told.
            young = read_levels(spark, f"{base}/last", last_rows, LAST, where=F.col("at") > clock - wait)
            idle = read_levels(spark, f"{base}/last", last_rows, LAST).join(rows.select("id").distinct(), "id", "left_semi")
            every = (every.unionByName(young.withColumn("told", F.lit(False)))
                     .unionByName(idle.where(F.col("at") <= clock - wait).withColumn("told", F.lit(True))))
        ahead = running(every, ["id"], ["seq"], [Scan("next", "last", F.col("at"), inclusive=False)], descending=True)
        quiet = ahead.where(F.coalesce("next", F.lit(now)) - F.col("at") >= wait)
        kinds = F.filter(F.array(F.when(~F.col("told"), F.struct(F.lit("silent").alias("kind"), (F.col("at") + wait).alias("then"))),
                                 F.when(F.col("next").isNotNull(), F.struct(F.lit("back").alias("kind"), F.col("next").alias("then")))),
                         lambda kind: kind.isNotNull())
        found = quiet.select("seq", "id", F.timestamp_micros("at").alias("since"), F.explode(kinds).alias("_found")).select(
            "_found.kind", "seq", "id", "since", F.timestamp_micros("_found.then").alias("at"))
        found.write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")
        add_batch(last_rows(rows), f"{base}/last", batch_id, last_rows)
        spark.createDataFrame([(now,)], "now bigint").write.mode("overwrite").parquet(f"{base}/clock/{batch_id}")

    spark = run_batches(readings, base, on_batch)
    return spark.read.schema(SILENCES).parquet(f"{base}/out").drop("batch_id")
