"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import delete_folder, new_run_folder


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node (``node``) with the smallest node it can reach (``component``).

    ``a`` and ``b`` are long columns. Each pass hangs a node's larger neighbours, and then its
    smaller ones, on the smallest of them, until all hang on the smallest of their component.
    Chains shorten by a constant factor, so passes grow with the logarithm of their length.
    Only the table of the latest pass is kept.
    """
    spark = links.sparkSession
    root = new_run_folder(spark, "components")
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    before, passes = None, 0
    while True:
        path = f"{root}/pass-{passes}"
        links.distinct().write.parquet(path)
        if passes:
            delete_folder(spark, f"{root}/pass-{passes - 1}")
        links = spark.read.schema("node long, to long").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
        before, passes = state, passes + 1
        larger = _hang(links.union(links.select("to", "node")).toDF("node", "to"), larger_only=True)
        links = _hang(larger, larger_only=False)


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link a node's neighbours, or its larger ones alone, to the smallest among them and the node itself."""
    least = links.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    hung = links.join(least, "node")
    if larger_only:
        return hung.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
    return (hung.select(F.col("to").alias("node"), F.col("least").alias("to")).union(least.select("node", "least"))
            .where("node != to"))
