"""Offline analysis jobs over the archived events: attribution, rate reports,
profiling, distributions, histograms and event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.events import (calendar_minute_start, event_time, is_type,
                                         minute_of_hour, utc_day)
from clickguard.operators import attribution as A
from clickguard.operators import profiling as P
from clickguard.operators import delays, summaries
from clickguard.operators import windows as W
from clickguard.session import new_run_folder
from clickguard.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ev = _events(spark, data_dir)
    return A.displays_of(ev), A.clicks_of(ev)


def _uid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ctr_by_key(_events(spark, data_dir), "uid")


# -- event time -----------------------------------------------------------------

def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, milliseconds, minute of the hour and UTC day of every event."""
    ts = F.col("timestamp")
    return _events(spark, data_dir).select(
        "seq", event_time(ts).alias("ts"), (ts * 1000).alias("ts_ms"),
        minute_of_hour(ts).alias("minute"), utc_day(ts).alias("day"))


# -- attribution ----------------------------------------------------------------

def join_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays left-joined to clicks on impression id, one row per pair."""
    d, c = _sides(spark, data_dir)
    return A.join_impressions(d, c)


def flag_unclicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each display with its matching clicks and whether none refers to it."""
    d, c = _sides(spark, data_dir)
    return A.flag_unclicked(d, c)


def click_delay_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlike everyone else's the time from display to click is, per address and per user.

    Robots that stay below the rate and frequency thresholds still click after unusual delays.
    """
    ev = _events(spark, data_dir)
    return delays.delay_deviation(delays.click_delays(
        ev.where("eventType = 'display'").select("impressionId", "timestamp"),
        ev.where("eventType = 'click'").select("impressionId", "timestamp", "ip", "uid")))


def exclude_blocked_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events without those of block-listed users (exact match)."""
    return A.exclude_keys(_events(spark, data_dir), read_table(spark, data_dir, "blocked_uids"))


def clicks_with_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose impression was displayed."""
    d, c = _sides(spark, data_dir)
    return A.clicks_with_display(c, d).select("seq", "uid", "impressionId")


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks referring to no displayed impression."""
    d, c = _sides(spark, data_dir)
    return A.orphan_clicks(c, d).select("seq", "uid", "ip", "impressionId")


def select_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows only, with seq, uid, timestamp, ip and impressionId."""
    return A.select_event_type(_events(spark, data_dir))


def ctr_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period click rows over display rows per user with a display."""
    return _uid_rates(spark, data_dir)


def heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least forty click rows."""
    return A.heavy_clickers(_events(spark, data_dir))


def ctr_by_minute_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined click-through rate per minute of the hour and user."""
    d, c = _sides(spark, data_dir)
    return A.ctr_groups(d, c)


def ctr_by_calendar_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined click-through rate per calendar minute and user."""
    d, c = _sides(spark, data_dir)
    return A.ctr_groups(d, c, calendar=True)


def top_ctr_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 minute-and-user groups with the highest joined rate."""
    d, c = _sides(spark, data_dir)
    return A.top_ctr(A.ctr_groups(d, c))


def first_supported_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 groups in key order with more than ten joined displays."""
    d, c = _sides(spark, data_dir)
    return A.first_supported_groups(A.ctr_groups(d, c))


def offline_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy clickers removed, then the 25 groups with the most joined displays."""
    return A.ctr_without_outliers(_events(spark, data_dir))


def ctr_report_without_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-listed users removed, then the 25 groups with the most joined displays."""
    kept = A.exclude_keys(_events(spark, data_dir), read_table(spark, data_dir, "blocked_uids"))
    return A.top_groups_by_displays(A.ctr_groups(A.displays_of(kept), A.clicks_of(kept)))


def top_ips_by_joined_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 display addresses with the most joined rows."""
    d, c = _sides(spark, data_dir)
    return A.top_ips(d, c)


def non_null_counts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display address: joined rows, with a display uid, with a click, with a click ip."""
    d, c = _sides(spark, data_dir)
    return A.joined_counts_by_ip(d, c)


# -- profiling ------------------------------------------------------------------

def non_null_counts_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: click rows and how many carry timestamp, ip and impressionId."""
    clicks = A.clicks_of(_events(spark, data_dir))
    return P.count_by_key(clicks, "uid", ["timestamp", "ip", "impressionId"])


def distinct_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct impressions, addresses and users among clicks and displays."""
    return P.distinct_counts(_events(spark, data_dir))


def approx_distinct_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL sketch estimates of distinct impressions, addresses and users per type."""
    return P.distinct_counts(_events(spark, data_dir), approx_lg_k=14)


def clicks_per_uid_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have exactly n click rows carrying an address."""
    return P.count_distribution(A.clicks_of(_events(spark, data_dir)), "uid", "ip")


def displays_per_ip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses have exactly n display rows carrying a user."""
    return P.count_distribution(A.displays_of(_events(spark, data_dir)), "ip", "uid")


def displays_per_uid_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have exactly n display rows carrying an address."""
    return P.count_distribution(A.displays_of(_events(spark, data_dir)), "uid", "ip")


def impressions_per_uid_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users were shown exactly n distinct impressions."""
    return P.count_distribution(A.displays_of(_events(spark, data_dir)), "uid", "impressionId",
                                distinct=True)


def ips_per_uid_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users clicked from exactly n distinct addresses."""
    return P.count_distribution(A.clicks_of(_events(spark, data_dir)), "uid", "ip", distinct=True)


def uids_per_ip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses showed ads to exactly n distinct users."""
    return P.count_distribution(A.displays_of(_events(spark, data_dir)), "ip", "uid", distinct=True)


_PER_SECOND = [("uids", "uid"), ("ips", "ip"), ("impressions", "impressionId")]


def per_second_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second: distinct users, addresses and impressions among displays."""
    return P.per_second(A.displays_of(_events(spark, data_dir)), _PER_SECOND, distinct=True)


def approx_distinct_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second: estimated distinct users, addresses and impressions among displays."""
    return P.per_second(A.displays_of(_events(spark, data_dir)), _PER_SECOND, distinct=True,
                        approx_lg_k=12)


def per_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second: displays and how many carry uid, ip and impressionId."""
    cols = [("n_uid", "uid"), ("n_ip", "ip"), ("n_impressionId", "impressionId")]
    return P.per_second(A.displays_of(_events(spark, data_dir)), cols, distinct=False)


def repeat_ip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which some address clicked more than once."""
    return P.same_second_repeats(A.clicks_of(_events(spark, data_dir)), "ip")


def repeat_uid_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which some user was shown more than one display."""
    return P.same_second_repeats(A.displays_of(_events(spark, data_dir)), "uid")


def events_at_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the second with the most clicks."""
    return P.events_at_second(_events(spark, data_dir)).drop("received_at")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical records on the same stream seen more than once."""
    return P.duplicate_deliveries(_events(spark, data_dir))


def rank_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users ranked by click rows, descending, ties by uid."""
    return P.rank_by_count(A.clicks_of(_events(spark, data_dir)), "uid", "clicks")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and field: count, distinct, top value and frequency, time range."""
    return P.describe_columns(_events(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and completeness of every archived column."""
    return P.column_info(_events(spark, data_dir))


def uid_ctr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the per-user rate."""
    return P.summary_stats(_uid_rates(spark, data_dir), "rate")


def approx_uid_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the per-user rate for tuning the threshold."""
    return P.approx_quantiles(_uid_rates(spark, data_dir), "rate")


def hot_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and key type (ip, uid, impressionId): the busiest key and its share of rows.

    Watches the skew the jobs are built to absorb: one address or user can
    hold a large share of a day's traffic.
    """
    return P.hot_key_share(_events(spark, data_dir), ["ip", "uid", "impressionId"])


# -- histograms -----------------------------------------------------------------

def minute_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of the minute-and-user rate over groups with more than 15 displays."""
    d, c = _sides(spark, data_dir)
    groups = A.ctr_groups(d, c).where(F.col("displays") > 15)
    return P.histogram(groups, "rate", 100)


def clicks_per_uid_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of click rows per user."""
    clicks = A.clicks_of(_events(spark, data_dir)).where(F.col("uid").isNotNull())
    per_uid = clicks.groupBy("uid").agg(F.count(F.lit(1)).alias("clicks"))
    return P.histogram(per_uid, "clicks", 100)


def uid_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histogram of the whole-period per-user rate."""
    return P.histogram(_uid_rates(spark, data_dir), "rate", 10)


# -- event-time windows ---------------------------------------------------------

def sliding_display_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows per user in 10 s windows sliding every 5 s."""
    ev = _events(spark, data_dir)
    displays = ev.where((F.col("topic") == "displays") & F.col("uid").isNotNull()
                        & F.col("timestamp").isNotNull())
    return W.sliding_counts(displays, "uid", 10, 5)


def window_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each display paired with each click of its user in the same 5 s window."""
    ev = _events(spark, data_dir).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull())
    return W.window_outer_join(ev.where(F.col("topic") == "displays"),
                               ev.where(F.col("topic") == "clicks"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events arriving more than 10 s behind the newest event time already received."""
    return W.late_arrivals(_events(spark, data_dir))


def user_overlap_by_period(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Users who saw ads, clicked, or never clicked, per day and week, from daily summaries kept in ``store``."""
    users = summaries.daily_users(_events(spark, data_dir))
    return summaries.user_overlap(_stored(users, store or new_run_folder(spark, "user_overlap_by_period")))


def rate_drift_by_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How far each day's rates per user have moved from the week before, from daily summaries kept in ``store``."""
    rates = summaries.daily_rates(_events(spark, data_dir))
    return summaries.rate_drift(_stored(rates, store or new_run_folder(spark, "rate_drift_by_day")))


def _stored(days: DataFrame, store: str) -> DataFrame:
    """Write a summary for each day, replacing that of an earlier run, and read all that are stored."""
    spark = days.sparkSession
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)
    return spark.read.schema(days.schema).parquet(store).select(*days.columns)


__all__ = [name for name, job in list(globals().items())
           if not name.startswith("_") and getattr(job, "__module__", None) == __name__]
