"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Name one node of its component for every node of ``links`` (a, b); returns node, head.

    Each pass gives every node a random rank and merges it into the lowest-ranked node among itself and its
    neighbours, which removes a good part of all nodes whatever the graph's shape.  Passes end when no link is left.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        def ranked(node: str):
            return F.struct(F.xxhash64(F.col(node), F.lit(len(steps))).alias("rank"), F.col(node).alias("head"))

        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = cut_lineage(both.groupBy("a").agg(F.min(ranked("b")).alias("best"))
                           .select(F.col("a").alias("node"), F.least("best", ranked("a"))["head"].alias("head")))
        steps.append(step)
        merged = (links.join(step.toDF("a", "head_a"), "a").join(step.toDF("b", "head_b"), "b")
                  .where("head_a <> head_b")
                  .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")))
        links = cut_lineage(merged.distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("head"))
    heads = steps[0]
    for step in steps[1:]:
        heads = (heads.join(step.toDF("head", "next"), "head", "left")
                 .select("node", F.coalesce("next", "head").alias("head")))
    return heads
