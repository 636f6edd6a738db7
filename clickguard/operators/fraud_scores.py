"""Scores that say how much a user behaves like those on the block list.

What a user did is cut into a few coarse traits. Each trait counts for or against a
user by how much more common it is among listed users than among all, and the score
turns the mean of that evidence into a number between 0 and 1. Users are dealt to
folds, and a fold is judged by the other folds' counts alone, so a user's own label
never enters. All models together are one small table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import is_type

FOLDS = 5
#: Listed users that a trait must outweigh before it says much.
CAUTION = 10


def user_traits(events: DataFrame) -> DataFrame:
    """Per ``uid``, as stored: ``traits``, an array of names such as 'clicks 3' (eight to fifteen clicks)."""
    def size(count: Column) -> Column:
        return F.floor(F.log2(count + 1)).cast("int")

    seen = events.where("uid is not null").groupBy("uid").agg(
        F.count_if(is_type("display")).alias("displays"), F.count_if(~is_type("display")).alias("clicks"),
        F.approx_count_distinct("ip").alias("addresses"), F.approx_count_distinct(F.floor(F.col("timestamp") / 3600)).alias("hours"),
        F.coalesce(F.try_subtract(F.max("timestamp"), F.min("timestamp")), F.lit(0)).alias("span"))
    rate = F.least(F.floor(10 * F.col("clicks") / F.greatest("displays", F.lit(1))), F.lit(20))
    traits = {"displays": size(F.col("displays")), "clicks": size(F.col("clicks")), "addresses": size(F.col("addresses")),
              "hours": size(F.col("hours")), "hours between": size(F.floor(F.greatest("span", F.lit(0)) / 3600)),
              "an hour": size((F.col("displays") + F.col("clicks")) / F.greatest("hours", F.lit(1))), "rate": rate}
    return seen.select("uid", F.array(*[F.concat_ws(" ", F.lit(name), bin_.cast("string")) for name, bin_ in traits.items()]).alias("traits"))


def fraud_scores(events: DataFrame, blocked: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every user with ``listed``, its ``fold`` and the ``score`` that the other folds give it.

    ``listed`` users equal an entry of ``blocked`` exactly. The score is null where the other
    folds lack listed or unlisted users.
    """
    listed = blocked.select("uid").distinct().withColumn("listed", F.lit(True))
    users = user_traits(events).join(listed, "uid", "left").select(
        "uid", F.coalesce("listed", F.lit(False)).alias("listed"), F.pmod(F.xxhash64("uid"), F.lit(folds)).cast("int").alias("fold"), "traits")

    # The trait '*' stands for all users of a fold, so that one table holds totals and traits.
    counts = users.select("fold", "listed", F.explode(F.array_append("traits", F.lit("*"))).alias("trait")).groupBy("fold", "trait").agg(
        F.count("*").alias("n"), F.count_if("listed").alias("hits"))
    every = counts.groupBy("trait").agg(F.sum("n").alias("all_n"), F.sum("hits").alias("all_hits"))
    judges = users.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    others = judges.join(F.broadcast(every)).join(counts, ["fold", "trait"], "left").select(
        "fold", "trait", (F.col("all_n") - F.coalesce("n", F.lit(0))).alias("n"), (F.col("all_hits") - F.coalesce("hits", F.lit(0))).alias("hits"))
    total = others.where("trait = '*'").select("fold", F.col("n").alias("users"), F.col("hits").alias("listed_users"))
    share = (F.col("n") + 1) / (F.col("users") + 1)
    weight = F.ln((F.col("hits") + CAUTION * share) / ((F.col("listed_users") + CAUTION) * share))
    models = others.join(total, "fold").where("trait != '*' and listed_users > 0 and listed_users < users").groupBy("fold").agg(
        F.map_from_entries(F.collect_list(F.struct("trait", weight))).alias("model"))
    evidence = F.aggregate("traits", F.lit(0.0), lambda sum_, t: sum_ + F.col("model")[t]) / F.size("traits")
    return users.join(F.broadcast(models), "fold", "left").select("uid", "listed", "fold", (1 / (1 + F.exp(-evidence))).alias("score"))
