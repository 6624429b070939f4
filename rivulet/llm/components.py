"""Connected components of a link table, by alternating star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows. The links end as stars around each component's smallest
node after a number of rounds that grows with the logarithm of the component.
Only minima per node are grouped, so a node with very many links is summed
before the shuffle, and its joins can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import cut


def _hang(links: DataFrame) -> DataFrame:
    """(a, b) -> (b, smallest neighbour of a, or a itself)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), "least")
    return (links.join(least, links["a"] == least["node"])
            .select(F.col("b"), F.least("a", "least").alias("least"), "a"))


def star_round(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a <> b").distinct()
    down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hung = _hang(down)
    small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", "least"))
    return small.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (node, root): every linked node but the roots, with its component's smallest node.

    Self-links and repeated links are ignored; no links give no rows.
    """
    links = cut(links.toDF("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == mark or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(now)
        links = cut(star_round(links))
