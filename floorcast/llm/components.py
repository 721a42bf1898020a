"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.llm.text import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a long, b long).

    Returns node, component for every node that is not its component's
    smallest.  Two steps take turns until nothing changes: each node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Chains shorten by half or more per turn, and no group is ever gathered.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        larger = (both.join(lowest, "node").where("low > node")
                  .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        edges = staged(larger.join(lowest, "node").where("low <> lowest")
                       .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
                       .union(lowest).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("component"))
        before = now
