"""Time from display to click: how far each address and user is from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.operators.ordering import running_total


def click_delays(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``delay_s`` to each click whose impression was displayed: seconds since its first display.

    A click may come before its display. Rows without a timestamp or impressionId are left
    out, and so are delays too long for a long.
    """
    first = displays.where("timestamp is not null and impressionId is not null").groupBy("impressionId").agg(
        F.min("timestamp").alias("_shown"))
    found = clicks.where("timestamp is not null").join(first, "impressionId")
    return found.withColumn("delay_s", F.try_subtract("timestamp", "_shown")).drop("_shown").where("delay_s is not null")


def delay_deviation(delays: DataFrame, keys: tuple[str, ...] = ("ip", "uid")) -> DataFrame:
    """For each value of each key column: its ``clicks``, ``median_delay_s`` and ``distance``.

    ``distance`` is the Kolmogorov-Smirnov distance between the key's delays and those of all
    other keys: the largest difference between their cumulative shares, null without others.
    Between two delays of a key only the others' share moves, so it is enough to look at and
    just before each of the key's own delays. Delays are counted before anything is ordered.
    """
    named = delays.select("delay_s", F.explode(F.array(*(
        F.struct(F.lit(k).alias("key_type"), F.col(k).alias("key")) for k in keys))).alias("k"))
    counts = named.select("k.*", "delay_s").where("key is not null").groupBy("key_type", "key", "delay_s").agg(
        F.count("*").alias("n"))
    together = counts.groupBy("key_type", "delay_s").agg(F.sum("n").alias("all_n"))
    clicks = counts.groupBy("key_type", "key").agg(F.sum("n").alias("clicks"))
    total = together.groupBy("key_type").agg(F.sum("all_n").alias("total"))
    steps = (running_total(counts, ["key_type", "key"], "delay_s", "n", "up_to")
             .join(running_total(together, ["key_type"], "delay_s", "all_n", "all_up_to"), ["key_type", "delay_s"])
             .join(clicks, ["key_type", "key"]).join(F.broadcast(total), "key_type"))

    def gap(own: Column, everyone: Column) -> Column:
        others = F.col("total") - F.col("clicks")
        return F.when(others > 0, F.abs(own / F.col("clicks") - (everyone - own) / others))

    at, before = gap(F.col("up_to"), F.col("all_up_to")), gap(F.col("up_to") - F.col("n"), F.col("all_up_to") - F.col("all_n"))
    return steps.groupBy("key_type", "key", "clicks").agg(
        F.min(F.when(2 * F.col("up_to") >= F.col("clicks"), F.col("delay_s"))).alias("median_delay_s"),
        F.max(F.greatest(at, before)).alias("distance"))
