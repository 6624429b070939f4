"""Cutting long lineages.

A bucketed scan reads its input three times (hot-key counts, totals and the
in-bucket window). When scans are nested, the plan re-reads everything
upstream of each of them. Stateful jobs that chain scans over large inputs
therefore write the intermediate once with a reliable checkpoint and continue
from it; executors lost later recompute from the checkpoint, not from the
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.plans.prefix import BucketPlan
from rivulet.session import shared_dir


def checkpoint_dir(spark) -> str:
    """The session's checkpoint folder; when none is set, one below the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
        current = sc.getCheckpointDir()
    return current


def cut_if_large(df: DataFrame, plan: BucketPlan) -> DataFrame:
    """Checkpoint ``df`` when the scans over it will be bucketed; small inputs keep one plan."""
    if plan.buckets <= 1:
        return df
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
