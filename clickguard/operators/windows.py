"""Event-time windows: sliding counts, the windowed display-click outer join,
and the lateness audit of a bounded-disorder watermark.

The window operators work on batch and streaming DataFrames alike; on a
stream, call ``with_event_time`` and ``withWatermark`` first so Spark can
close windows and evict state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import event_time
from clickguard.operators.ordering import running_max_before


def with_event_time(df: DataFrame, seconds: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add a TIMESTAMP column for epoch seconds (what watermarks and windows need)."""
    return df.withColumn(name, event_time(seconds))


def sliding_counts(events: DataFrame, key: str = "uid", size_s: int = 10, slide_s: int = 5,
                   seconds: str = "timestamp") -> DataFrame:
    """Rows per key in windows [s, s + size) for every multiple s of ``slide``.

    Each row lands in size/slide windows, whatever its time: the windows come
    from epoch seconds, which need not be a date. Counting is a partial
    aggregation per (key, window), so a hot key is pre-combined on every task.
    """
    last = F.col(seconds) - F.pmod(F.col(seconds), F.lit(slide_s))
    starts = F.array(*[F.try_subtract(last, F.lit(n * slide_s)) for n in range(size_s // slide_s)])
    return (events.where(F.col(seconds).isNotNull()).select(key, F.explode(starts).alias("window_start"))
            .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("n"))
            .select(key, "window_start", F.try_add("window_start", F.lit(size_s)).alias("window_end"), "n"))


def tumbling_start(seconds: str = "timestamp", size_s: int = 5):
    """Start of the tumbling window [s, s + size) holding epoch ``seconds``."""
    return F.col(seconds) - F.pmod(F.col(seconds), F.lit(size_s))


def window_outer_join(displays: DataFrame, clicks: DataFrame, key: str = "uid",
                      size_s: int = 5, display_id: str = "seq", click_id: str = "seq",
                      display_cols=("impressionId",), click_cols=("impressionId",)) -> DataFrame:
    """Each display paired with every click of its key in the same tumbling window.

    A display without any gives one row with null click columns. The join is
    an equi-join on (key, window start); adaptive execution splits a skewed
    (key, window) on the display side.
    """
    d = displays.select(F.col(key), tumbling_start("timestamp", size_s).alias("window_start"),
                        F.col(display_id).alias(f"display_{display_id}"),
                        *[F.col(c).alias(f"display_{c}") for c in display_cols])
    c = clicks.select(F.col(key), tumbling_start("timestamp", size_s).alias("window_start"),
                      F.col(click_id).alias(f"click_{click_id}"),
                      *[F.col(x).alias(f"click_{x}") for x in click_cols])
    return d.join(c, [key, "window_start"], "left")


def late_arrivals(events: DataFrame, delay_s: int = 10, collector_bits: int = 40,
                  block_bits: int = 20) -> DataFrame:
    """Rows more than ``delay_s`` behind the newest event time already received.

    Arrival order is ``seq`` order within one collector (``seq >> collector_bits``);
    ``max_seen`` is the largest timestamp among the collector's earlier rows.
    The prefix maximum is computed block-wise so one collector never lands in
    a single task.
    """
    rows = (events.where(F.col("timestamp").isNotNull())
            .withColumn("_collector", F.shiftright("seq", collector_bits)))
    seen = running_max_before(rows, ["_collector"], "seq", "timestamp", block_bits)
    behind = F.col("_max_before") - F.col("timestamp")
    return (seen.where(F.col("_max_before").isNotNull() & (behind > delay_s))
            .select("seq", "timestamp", F.col("_max_before").alias("max_seen"), behind.alias("behind")))
