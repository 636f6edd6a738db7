"""Judgements that analysts act on: which clicks count, and which users are blocked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS
from clickguard.operators.attribution import clicks_of, heavy_clickers, orphan_clicks
from clickguard.operators.detectors import fraud_alerts

HEAVY_CLICKER = "heavy clicker"


def repeated_deliveries(events: DataFrame) -> DataFrame:
    """Events that equal an earlier one (smaller ``seq``) in topic and all wire fields; null equals null."""
    same = ["topic", *WIRE_FIELDS]
    first = (events.groupBy(*same).agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
             .where("_first < _last").drop("_last"))
    first = first.select("_first", *[F.col(c).alias(f"_{c}") for c in same])
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
    return events.join(first, equal).where(F.col("seq") > F.col("_first")).select(*events.columns)


def click_verdicts(events: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every click with all ``reasons`` against it, sorted, and ``valid`` where there are none.

    Each rule names the clicks it objects to by ``seq``, so the reasons meet on a
    key that no user or address can make hot.
    """
    clicks = clicks_of(events)
    displays = events.where(F.col("eventType") == "display")
    objections = [
        repeated_deliveries(clicks).select("seq", F.lit("repeat").alias("reason")),
        orphan_clicks(clicks, displays).select("seq", F.lit("orphan").alias("reason")),
        clicks.join(blocked.select("uid").distinct(), "uid", "left_semi").select("seq", F.lit("blocked").alias("reason")),
        clicks_of(fraud_alerts(events)).select("seq", F.concat_ws("/", "detector", "key_type").alias("reason")),
    ]
    reasons = reduce(DataFrame.union, objections).groupBy("seq").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    judged = clicks.join(reasons, "seq", "left").withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>")))
    return judged.select("seq", "uid", "timestamp", "ip", "impressionId", "reasons", (F.size("reasons") == 0).alias("valid"))


def refreshed_block_list(events: DataFrame, blocked: DataFrame, min_clicks: int = 40) -> DataFrame:
    """The block list with one entry for each user, and the heavy clickers that it lacks."""
    clicks = heavy_clickers(events, min_clicks=1)
    listed = blocked.groupBy("uid").agg(F.min("listed_at").alias("first_listed_at"), F.collect_set("reason").alias("_listed"))
    count = F.coalesce("clicks", F.lit(0))
    found = F.when(count >= min_clicks, F.array(F.lit(HEAVY_CLICKER))).otherwise(F.array().cast("array<string>"))
    return (clicks.join(listed, "uid", "full_outer").where(F.col("_listed").isNotNull() | (count >= min_clicks))
            .select("uid", count.alias("clicks"), "first_listed_at",
                    F.array_sort(F.array_union(F.coalesce("_listed", F.array().cast("array<string>")), found)).alias("reasons"),
                    F.col("_listed").isNull().alias("is_new")))
