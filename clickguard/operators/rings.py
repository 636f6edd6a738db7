"""Rings: users and addresses that suspicious events tie together, over any number of steps."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.operators.components import connected_components
from clickguard.session import new_run_folder


def is_identity(name: str) -> Column:
    """Whether a user id or address says who sent an event: it is neither null, empty nor 'unknown'."""
    return F.coalesce(~F.col(name).isin("", "unknown"), F.lit(False))


def rings(events: DataFrame, seq: str = "seq") -> DataFrame:
    """Every user and address of ``events`` with its ring and the ring's size.

    An event links its ``uid`` with its ``ip``; one without either is ignored, and rows with
    the same ``seq`` are one event. ``ring`` is the smallest ``seq`` among the ring's events.
    Each user is named by its own smallest ``seq``, which no other user has, and users of one
    address are linked to the smallest of them, so a busy address adds one link for each user.
    The pairs of user and address are kept as a table, so ``events`` are worked out once.
    """
    spark = events.sparkSession
    edges = (events.where(is_identity("uid") & is_identity("ip")).select(seq, "uid", "ip").dropDuplicates([seq])
             .groupBy("uid", "ip").agg(F.min(seq).alias("first"), F.count("*").alias("n")))
    path = new_run_folder(spark, "rings")
    edges.write.parquet(path)
    edges = spark.read.schema(edges.schema).parquet(path)
    users = edges.groupBy("uid").agg(F.min("first").alias("user"))
    named = edges.join(users, "uid")
    leaders = named.groupBy("ip").agg(F.min("user").alias("leader"))
    found = connected_components(named.join(leaders, "ip").select(F.col("user").alias("a"), F.col("leader").alias("b")))
    ringed = named.join(found.withColumnRenamed("node", "user"), "user", "left").withColumn("ring", F.coalesce("component", "user"))
    members = ringed.groupBy("ring", F.lit("uid").alias("member_type"), F.col("uid").alias("member")).agg(F.sum("n").alias("n")).union(
        ringed.groupBy("ring", F.lit("ip"), "ip").agg(F.lit(0).cast("long")))
    sizes = members.groupBy("ring").agg(
        *(F.count_if(F.col("member_type") == t).alias(f"ring_{t}s") for t in ("uid", "ip")), F.sum("n").alias("ring_events"))
    return members.join(sizes, "ring").select("member_type", "member", "ring", "ring_uids", "ring_ips", "ring_events")
