"""Daily summaries that answer questions about any period without rereading its events.

A day's users and rates are kept as sketches of bounded size, which can be merged, so
a period costs as much as its days, however many events they had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import SECONDS_PER_DAY, is_type

#: 2**17 entries: the error of a count is 0.3 % of the users of its period in two cases of three.
USER_ENTRIES_LOG2 = 17
#: Ranks in a merged sketch of rates are off by less than 0.2 % of its values.
RATE_ENTRIES = 2000
_STEPS = 500


def _day() -> Column:
    return F.floor(F.col("timestamp") / SECONDS_PER_DAY)


def daily_users(events: DataFrame) -> DataFrame:
    """Per ``day``: sketches of the users with a display (``shown``) and with a click (``clicked``)."""
    def users(event_type: str) -> Column:
        return F.theta_sketch_agg(F.when(is_type(event_type), F.xxhash64("uid")), USER_ENTRIES_LOG2)

    rows = events.where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull() & F.col("eventType").isin("display", "click"))
    return rows.groupBy(_day().alias("day")).agg(users("display").alias("shown"), users("click").alias("clicked"))


def _into_periods(summaries: DataFrame, first: int, last: Column | int, name: str) -> DataFrame:
    """Repeat each day's summary for the days ``first`` to ``last`` after it that have one themselves."""
    ends = summaries.select(F.col("day").alias(name)).distinct()
    return summaries.withColumn(name, F.explode(F.sequence(F.col("day") + first, F.col("day") + last))).join(ends, name)


def user_overlap(summaries: DataFrame, periods: Sequence[int] = (1, 7)) -> DataFrame:
    """Per day with input and period length that ends with it: users shown ads, clicking, and never clicking."""
    lengths = summaries.withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    merged = _into_periods(lengths, 0, F.col("days") - 1, "last_day")
    merged = merged.groupBy("last_day", "days").agg(*(F.theta_union_agg(c, USER_ENTRIES_LOG2).alias(c) for c in ("shown", "clicked")))
    return merged.select("last_day", "days", F.theta_sketch_estimate("shown").alias("shown"), F.theta_sketch_estimate("clicked").alias("clicked"),
                         F.theta_sketch_estimate(F.theta_difference("shown", "clicked")).alias("never_clicked"))


def daily_rates(events: DataFrame) -> DataFrame:
    """Per ``day``: number and sketch of the click-through rates of its users with a display."""
    per_user = events.where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull()).groupBy(_day().alias("day"), "uid").agg(
        F.count_if(is_type("display")).alias("displays"), F.count_if(is_type("click")).alias("clicks")).where("displays > 0")
    return per_user.groupBy("day").agg(
        F.count("*").alias("users"), F.kll_sketch_agg_double(F.col("clicks") / F.col("displays"), RATE_ENTRIES).alias("rates"))


def rate_drift(summaries: DataFrame, days: int = 7, percentile: float = 0.9) -> DataFrame:
    """Per day: its rates against those of the ``days`` before it.

    ``drift`` is the largest difference between the shares of rates up to any value. Shares
    are counted in 500 parts of each set, so they are off by one part at most.
    """
    base = _into_periods(summaries, 1, days, "_next").groupBy("_next").agg(
        F.sum("users").alias("base_users"), F.kll_merge_agg_double("rates", RATE_ENTRIES).alias("base"))
    both = summaries.join(base, F.col("day") == F.col("_next"), "left")
    parts = F.array(*(F.lit(n / _STEPS) for n in range(1, _STEPS + 1)))
    cuts = both.select("*", *(F.kll_sketch_get_quantile_double(s, parts).alias(f"_{s}") for s in ("rates", "base")))

    def share(cut: str, value: Column) -> Column:
        return F.size(F.filter(cut, lambda x: x <= value)) / _STEPS

    apart = F.transform(F.array_union("_rates", "_base"), lambda value: F.abs(share("_rates", value) - share("_base", value)))
    return cuts.select("day", "users", F.coalesce("base_users", F.lit(0)).alias("base_users"),
                     F.kll_sketch_get_quantile_double("rates", F.lit(percentile)).alias("p90"),
                     F.kll_sketch_get_quantile_double("base", F.lit(percentile)).alias("base_p90"), F.array_max(apart).alias("drift"))
