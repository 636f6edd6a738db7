"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.shared import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node (``node``) with the smallest node it can reach (``component``).

    Every node is tied to the smallest of its neighbours, first among the larger ones
    and then among the smaller ones, until each hangs on its component's smallest
    node. The number of passes grows with the logarithm of the number of nodes, and
    each pass is kept as a table in the shared folder.
    """
    links = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.greatest("to", "least").alias("node"), F.col("least").alias("to"))
        links = written(small.union(least.select("node", F.col("least").alias("to"))).where("node != to").distinct(), "links")
        seen = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")).alias("sum")).first()
        if seen == state:
            return links.select("node", F.col("to").alias("component")).union(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        state = seen
