"""Display-to-click attribution and the offline click-through-rate report.

Displays are rows with eventType exactly 'display' and clicks rows with
eventType exactly 'click'; other spellings belong to neither. A display is
joined to every click carrying the same non-null impressionId.

The reports only need, per display, how many joined rows it produces and how
many of them carry a click with a user or an address. Those come from one
aggregate of the clicks per impressionId, joined many-to-one to the displays,
so the display-click pairs are never materialised for a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import calendar_minute_start, is_type, minute_of_hour


def select_event_type(events: DataFrame, event_type: str = "click",
                      columns: Sequence[str] = ("uid", "timestamp", "ip", "impressionId")) -> DataFrame:
    """Rows whose eventType equals ``event_type`` exactly, with seq and ``columns``."""
    return events.where(is_type(event_type)).select("seq", *columns)


def displays_of(events: DataFrame) -> DataFrame:
    return events.where(is_type("display"))


def clicks_of(events: DataFrame) -> DataFrame:
    return events.where(is_type("click"))


def join_impressions(displays: DataFrame, clicks: DataFrame,
                     display_cols: Sequence[str] = ("seq", "uid", "timestamp", "ip", "impressionId"),
                     click_cols: Sequence[str] = ("seq", "uid", "timestamp", "ip")) -> DataFrame:
    """Left join of displays to clicks on impressionId; click columns get ``_clicks``.

    A display with n matching clicks gives n rows, one with none a single row
    with null click columns. Null impressionIds never match.
    """
    d = displays.select(*display_cols)
    c = clicks.where(F.col("impressionId").isNotNull()).select(
        F.col("impressionId").alias("_imp"), *[F.col(x).alias(f"{x}_clicks") for x in click_cols])
    return d.join(c, d["impressionId"] == c["_imp"], "left").drop("_imp")


def clicks_per_impression(clicks: DataFrame) -> DataFrame:
    """Per non-null impressionId: clicks, and clicks carrying a uid or an ip."""
    return (clicks.where(F.col("impressionId").isNotNull())
            .groupBy("impressionId")
            .agg(F.count(F.lit(1)).alias("_n_clicks"), F.count("uid").alias("_n_click_uids"),
                 F.count("ip").alias("_n_click_ips")))


def with_click_counts(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each display with the joined-row counts it contributes.

    ``joined_rows`` = max(matching clicks, 1); ``click_rows`` = matching
    clicks; ``click_uid_rows`` and ``click_ip_rows`` = matching clicks with a
    non-null uid or ip.
    """
    agg = clicks_per_impression(clicks)
    joined = displays.join(agg, "impressionId", "left")
    n = F.coalesce(F.col("_n_clicks"), F.lit(0))
    return (joined.withColumn("joined_rows", F.greatest(n, F.lit(1)))
            .withColumn("click_rows", n)
            .withColumn("click_uid_rows", F.coalesce(F.col("_n_click_uids"), F.lit(0)))
            .withColumn("click_ip_rows", F.coalesce(F.col("_n_click_ips"), F.lit(0)))
            .drop("_n_clicks", "_n_click_uids", "_n_click_ips"))


def flag_unclicked(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each display with its number of matching clicks and whether it has none."""
    counted = with_click_counts(displays, clicks)
    return counted.select("seq", "impressionId", F.col("click_rows").alias("matched_clicks"),
                          (F.col("click_rows") == 0).alias("unclicked"))


def clicks_with_display(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """Clicks whose impressionId was displayed (semi join; each click once)."""
    shown = displays.where(F.col("impressionId").isNotNull()).select("impressionId")
    return clicks.join(shown, "impressionId", "left_semi")


def orphan_clicks(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """Clicks whose impressionId is null or was never displayed (anti join)."""
    shown = displays.where(F.col("impressionId").isNotNull()).select("impressionId")
    return clicks.join(shown, "impressionId", "left_anti")


def exclude_keys(events: DataFrame, keys: DataFrame, key: str = "uid") -> DataFrame:
    """Drop every event whose ``key`` equals a listed value exactly; null keys stay.

    Listing a value several times acts like listing it once. The list is
    deduplicated before the anti join; adaptive execution broadcasts it when
    its measured size is small and shuffles both sides otherwise.
    """
    listed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return events.join(listed, key, "left_anti").select(*events.columns)


def ctr_by_key(events: DataFrame, key: str = "uid") -> DataFrame:
    """Whole-period click rows over display rows per key, for keys with a display."""
    return (events.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_if(is_type("display")).alias("displays"),
                 F.count_if(is_type("click")).alias("clicks"))
            .where(F.col("displays") > 0)
            .withColumn("rate", F.try_divide(F.col("clicks").cast("double"), F.col("displays").cast("double"))))


def heavy_clickers(events: DataFrame, key: str = "uid", min_clicks: int = 40) -> DataFrame:
    """Keys with at least ``min_clicks`` click rows."""
    return (clicks_of(events).where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("clicks")).where(F.col("clicks") >= min_clicks))


def ctr_groups(displays: DataFrame, clicks: DataFrame, calendar: bool = False,
               key: str = "uid") -> DataFrame:
    """Joined click-through rate per minute and user, as the offline analysis computes it.

    Groups are the minute of the hour (0-59, so hours and days share a group)
    of the display's timestamp, or the calendar minute with ``calendar``, and
    the display's ``key``; null keys are dropped. displays = joined rows,
    clicks = joined rows whose click has a uid, rate = clicks / displays.
    """
    minute: Column = (calendar_minute_start("timestamp").alias("minute_start") if calendar
                      else minute_of_hour("timestamp").alias("minute"))
    counted = with_click_counts(displays.where(F.col("timestamp").isNotNull()
                                               & F.col(key).isNotNull()), clicks)
    return (counted.groupBy(minute, F.col(key))
            .agg(F.sum("joined_rows").alias("displays"), F.sum("click_uid_rows").alias("clicks"))
            .withColumn("rate", F.try_divide(F.col("clicks").cast("double"), F.col("displays").cast("double"))))


def top_groups_by_displays(groups: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` groups with the most displays, ties by minute then uid."""
    return groups.orderBy(F.desc("displays"), "minute", "uid").limit(k)


def ctr_without_outliers(events: DataFrame, min_clicks: int = 40, k: int = 25) -> DataFrame:
    """The offline report: drop heavy clickers, join, keep the k most displayed groups."""
    heavy = heavy_clickers(events, min_clicks=min_clicks)
    kept = exclude_keys(events, heavy)
    return top_groups_by_displays(ctr_groups(displays_of(kept), clicks_of(kept)), k)


def top_ctr(groups: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` groups with the highest rate, ties by minute then uid."""
    return groups.orderBy(F.desc("rate"), "minute", "uid").limit(k)


def first_supported_groups(groups: DataFrame, displays_over: int = 10, k: int = 25) -> DataFrame:
    """The first ``k`` groups in (minute, uid) order with more than ``displays_over`` displays."""
    return groups.where(F.col("displays") > displays_over).orderBy("minute", "uid").limit(k)


def joined_counts_by_ip(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per non-null display ip: joined rows, rows with a display uid, with a click, with a click ip."""
    counted = with_click_counts(displays.where(F.col("ip").isNotNull()), clicks)
    return counted.groupBy("ip").agg(
        F.sum("joined_rows").alias("rows"),
        F.sum(F.when(F.col("uid").isNotNull(), F.col("joined_rows")).otherwise(0)).alias("n_uid"),
        F.sum("click_rows").alias("clicks"),
        F.sum("click_ip_rows").alias("click_ips"))


def top_ips(displays: DataFrame, clicks: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` display addresses with the most joined rows, ties by ip."""
    by_ip = joined_counts_by_ip(displays, clicks).select("ip", "rows", "clicks")
    return by_ip.orderBy(F.desc("rows"), "ip").limit(k)
