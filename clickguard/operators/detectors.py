"""The fraud detectors as batch operators over archived events.

All of them apply the live job's timer rule (see ``counters``) to the event
time column ``timestamp`` (epoch seconds) with ``seq`` breaking ties, so a
replay gives the same alerts whatever the arrival order.

* ``ctr_alerts``        -- click-through rate above ``max_rate`` after at least
  ``min_displays`` displays, counted since the key's last expiry (1 h).
* ``rapid_click_alerts``-- a second click before the key's 2 s timer expired.
* ``rapid_click_gap_alerts`` -- the rule as described rather than coded: a
  click less than the horizon after the key's previous click.
* ``fraud_alerts``      -- both detectors keyed by ip and by uid in one pass.
* ``short_ctr_alert_ids`` -- the one-minute variant emitting ip-derived ids.
* ``lifetime_ctr``      -- never-expiring per-user rate over two inputs.
* ``small_then_large_alerts`` -- a tiny payment followed by a large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS, alert_id_from_ip, is_type
from clickguard.operators.counters import expiring_counters
from clickguard.operators.ordering import previous_row

CTR_HORIZON_S = 3600
RAPID_HORIZON_S = 2
MIN_DISPLAYS = 10
MAX_RATE = 0.1


def _keyed(events: DataFrame, key: str | Column) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return events.withColumn("key", k.cast("string")).where(
        F.col("key").isNotNull() & F.col("timestamp").isNotNull())


def _rate(clicks: Column, displays: Column) -> Column:
    return F.try_divide(clicks.cast("double"), displays.cast("double"))


def ctr_alerts(events: DataFrame, key: str | Column, horizon_s: int = CTR_HORIZON_S,
               min_displays: int = MIN_DISPLAYS, max_rate: float = MAX_RATE) -> DataFrame:
    """Events whose key's click-through rate since its last expiry is too high.

    displays are events with eventType exactly 'display'; every other event,
    null and other spellings included, counts as a click. Displays alert too.
    """
    rows = _keyed(events, key).withColumn("_is_display", is_type("display"))
    counted = expiring_counters(rows, ["key"], "timestamp", horizon_s, ["seq"], "_is_display")
    rate = _rate(F.col("clicks"), F.col("displays"))
    return (counted.where((F.col("displays") >= min_displays) & (rate > F.lit(max_rate)))
            .select("seq", "key", *WIRE_FIELDS, "displays", "clicks", rate.alias("rate")))


def rapid_click_alerts(clicks: DataFrame, key: str | Column,
                       horizon_s: int = RAPID_HORIZON_S) -> DataFrame:
    """Clicks that found the key's flag set: a click before an earlier timer fired."""
    counted = expiring_counters(_keyed(clicks, key), ["key"], "timestamp", horizon_s, ["seq"])
    return counted.where(F.col("n") > 1).select("seq", "key", *WIRE_FIELDS, "n")


def rapid_click_gap_alerts(clicks: DataFrame, key: str | Column = "uid",
                           horizon_s: int = RAPID_HORIZON_S, bucket_s: int = 60) -> DataFrame:
    """Clicks less than ``horizon_s`` after the same key's previous click."""
    rows = previous_row(_keyed(clicks, key), ["key"], "timestamp", "seq", [], bucket_s)
    gap = F.col("timestamp") - F.col("_prev.timestamp")
    return rows.where(gap < horizon_s).select("seq", "key", "timestamp", gap.alias("gap"))


class Rule(NamedTuple):
    """One detector: what it counts, for how long, and when an event alerts.

    With ``max_rate`` a key alerts on each event while it has ``min_displays``
    displays or more and a higher click-through rate; without it, on each
    event after its first. ``topic`` limits the input to one stream.
    """

    detector: str
    horizon_s: int
    min_displays: int = 0
    max_rate: float | None = None
    topic: str | None = None

    def alerts(self) -> Column:
        if self.max_rate is None:
            return F.col("n") > 1
        return (F.col("displays") >= self.min_displays) & (_rate(F.col("clicks"), F.col("displays")) > F.lit(self.max_rate))


CTR = Rule("ctr", CTR_HORIZON_S, MIN_DISPLAYS, MAX_RATE)
RAPID_CLICK = Rule("rapid_click", RAPID_HORIZON_S, topic="clicks")


def fraud_alerts(events: DataFrame, rules: Sequence[Rule] = (CTR, RAPID_CLICK), key_types: Sequence[str] = ("ip", "uid"),
                 time: str = "timestamp", unit_s: int = 1, order: Sequence[str] = ("seq",),
                 wanted: Column | None = None) -> DataFrame:
    """The whole live job in one pass: every rule, keyed by ip and by uid.

    Each event is expanded into one row per (detector, key type) it feeds --
    a rule for one topic only takes rows of that topic -- and all outputs share
    a single shuffle. Events follow ``time``, a whole number of which
    ``unit_s`` make a second, then ``order``. With ``wanted`` only those
    events can alert, and earlier ones are counted (see ``expiring_counters``).
    """
    branches = []
    for kt in key_types:
        for rule in rules:
            branch = F.struct(F.lit(rule.detector).alias("detector"), F.lit(kt).alias("key_type"), F.col(kt).cast("string").alias("key"))
            branches.append(branch if rule.topic is None else F.when(F.col("topic") == rule.topic, branch))
    fields = list(dict.fromkeys([*order, *WIRE_FIELDS]))
    rows = (events.where(F.col(time).isNotNull())
            .select(*fields, F.col(time).alias("_t"), (F.lit(True) if wanted is None else wanted).alias("_wanted"),
                    F.explode(F.array(*branches)).alias("_br"))
            .where(F.col("_br").isNotNull() & F.col("_br.key").isNotNull())
            .select("_br.detector", "_br.key_type", "_br.key", *fields, "_t", "_wanted", is_type("display").alias("_is_display")))
    counted = expiring_counters(rows, ["detector", "key_type", "key"], "_t", {r.detector: r.horizon_s * unit_s for r in rules}, order,
                                "_is_display", None if wanted is None else F.col("_wanted"))
    hit = reduce(or_, [(F.col("detector") == r.detector) & r.alerts() for r in rules])
    return counted.where(hit).select("detector", "key_type", "key", *fields)


def ctr_threshold_sweep(events: DataFrame, horizons_s: Sequence[int] = (60, CTR_HORIZON_S),
                        min_displays: Sequence[int] = (MIN_DISPLAYS, 16), rates_pct: Sequence[int] = (10, 20, 50),
                        key_types: Sequence[str] = ("ip", "uid")) -> DataFrame:
    """Alerts and alerting keys that the rate detector would give under every setting.

    The counters depend on the horizon alone, so all settings share them. A
    setting under which nothing alerts has a row of zeros.
    """
    counters = F.array(*[F.struct(F.lit(k).alias("key_type"), F.col(k).cast("string").alias("key")) for k in key_types])
    rows = (events.where(F.col("timestamp").isNotNull())
            .select("seq", "timestamp", is_type("display").alias("_is_display"), F.explode(counters).alias("_c"))
            .where(F.col("_c.key").isNotNull())
            .select("seq", "_c.key_type", "_c.key", "_is_display", "timestamp"))
    counted = expiring_counters(rows, ["key_type", "key"], "timestamp", horizons_s, ["seq"], "_is_display").withColumnRenamed("horizon", "horizon_s")
    limits = F.array(*[F.struct(F.lit(d).alias("min_displays"), F.lit(r).alias("rate_pct")) for d in min_displays for r in rates_pct])
    setting = ["key_type", "horizon_s", "min_displays", "rate_pct"]
    hits = (counted.where(F.col("displays") >= min(min_displays)).select("*", F.inline(limits))
            .where((F.col("displays") >= F.col("min_displays"))
                   & (_rate(F.col("clicks"), F.col("displays")) > F.col("rate_pct") / F.lit(100.0))))
    found = (hits.groupBy(*setting, "key").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(*setting).agg(F.sum("_n").alias("alerts"), F.count(F.lit(1)).alias("keys")))
    grid = events.sparkSession.createDataFrame(
        [(k, h, d, r) for k in key_types for h in horizons_s for d in min_displays for r in rates_pct],
        "key_type string, horizon_s int, min_displays int, rate_pct int")
    return grid.join(found, setting, "left").fillna(0, ["alerts", "keys"])


def short_ctr_alert_ids(events: DataFrame, key: str = "uid", horizon_s: int = 60,
                        min_displays: int = MIN_DISPLAYS, max_rate: float = MAX_RATE) -> DataFrame:
    """The one-minute variant: ctr alerts with a one-minute horizon, as ip-derived ids."""
    alerts = ctr_alerts(events, key, horizon_s, min_displays, max_rate)
    return alerts.select("seq", F.col("key").alias(key), alert_id_from_ip("ip").alias("alert_id"))


def lifetime_ctr(events: DataFrame, display_topic: str = "displays",
                 click_topic: str = "clicks", zero_based: bool = False,
                 order: Sequence[str] = ("seq",), before: DataFrame | None = None) -> DataFrame:
    """Per-user counters that never expire, over two inputs, attached to each click.

    displays = the user's display rows before the click in (timestamp, seq)
    order, clicks = its click rows up to and including it; rate is null while
    there is no display. ``zero_based`` gives counters that start at zero before
    counting, so both are one short (the rate of the first prototype).
    ``before`` holds the ``displays`` and ``clicks`` of each ``uid`` in earlier events.
    """
    rows = (_keyed(events, "uid").where(F.col("topic").isin(display_topic, click_topic))
            .withColumn("_is_display", F.col("topic") == display_topic))
    counted = expiring_counters(rows, ["key"], "timestamp", None, order, "_is_display")
    displays, clicks = F.col("displays"), F.col("clicks")
    if before is not None:
        known = before.select(F.col("uid").alias("key"), F.col("displays").alias("_displays"), F.col("clicks").alias("_clicks"))
        counted = counted.join(known, "key", "left")
        displays, clicks = displays + F.coalesce("_displays", F.lit(0)), clicks + F.coalesce("_clicks", F.lit(0))
    if zero_based:
        displays, clicks = F.greatest(displays - 1, F.lit(0)), clicks - 1
    return (counted.where(F.col("topic") == click_topic)
            .select(*order, "uid", "timestamp", displays.alias("displays"), clicks.alias("clicks"),
                    _rate(clicks, displays).alias("rate")))


def lifetime_ctr_alerts(events: DataFrame, displays_over: int = 15,
                        max_rate: float = MAX_RATE) -> DataFrame:
    """Clicks of users whose lifetime rate exceeds ``max_rate`` after enough displays."""
    rated = lifetime_ctr(events)
    return rated.where((F.col("displays") > displays_over) & (F.col("rate") > F.lit(max_rate)))


def small_then_large_alerts(attempts: DataFrame, key: str = "account_id", amount: str = "amount",
                            time: str = "ts_ms", tiebreak: str = "attempt_id", small: float = 1.0,
                            large: float = 500.0, horizon_ms: int = 60000,
                            bucket_ms: int = 60000) -> DataFrame:
    """A large attempt directly preceded, within the horizon, by a tiny one.

    ``amount < small`` is tiny and ``amount > large`` is large (negative
    refunds are tiny; null is neither, but still the preceding attempt).
    """
    rows = previous_row(attempts, [key], time, tiebreak, [amount], bucket_ms)
    prev = F.col("_prev")
    hit = ((F.col(amount) > F.lit(large)) & (prev[amount] < F.lit(small))
           & (F.col(time) - prev[time] < F.lit(horizon_ms)))
    return rows.where(hit).select(tiebreak, key, time, amount,
                                  prev[tiebreak].alias(f"small_{tiebreak}"),
                                  prev[amount].alias(f"small_{amount}"))
