"""What becomes of alerts: how long they wait to be written, and which prompt ones hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.operators.ordering import running_max_before

ALERT_ID = ("detector", "key_type", "topic", "kafka_partition", "kafka_offset")
DELAYS_S = (10, 180, 25200)


def reconcile_alerts(prompt: DataFrame, exact: DataFrame, same: Sequence[str] = ALERT_ID) -> DataFrame:
    """Every alert of either set, ``confirmed`` if in both, ``withdrawn`` if only prompt, else ``added``.

    Alerts are the same when the columns in ``same`` are equal; ``key`` is kept.
    """
    sides = prompt.select(*same, "key", F.lit(1).alias("_side")).union(exact.select(*same, "key", F.lit(2)))
    status = F.element_at(F.array(F.lit("withdrawn"), F.lit("added"), F.lit("confirmed")), F.bit_or("_side"))
    return sides.groupBy(*same).agg(F.first("key").alias("key"), status.alias("status"))


def first_arrival_from(events: DataFrame, times: DataFrame, time: str = "timestamp", arrival: str = "_arrival",
                       block_s: int = 3600) -> DataFrame:
    """Add ``first_arrival`` to ``times``: when the first event with that time or a later one arrived.

    Times and events of an hour meet in one task; the later hours count through a
    table with one row for each.
    """
    block = F.floor(F.col(time) / block_s)
    known = events.groupBy(time).agg(F.min(arrival).alias("_first")).withColumn("_block", block)
    later = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    asked = times.withColumn("_block", block).withColumn("_first", F.lit(None).cast("long")).withColumn("_asked", F.lit(True))
    rows = asked.unionByName(known.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    blocks = rows.groupBy("_block").agg(F.min("_first").alias("_least")).select("_block", F.min("_least").over(later).alias("_later"))
    onward = Window.partitionBy("_block").orderBy(time).rangeBetween(0, Window.unboundedFollowing)
    found = rows.withColumn("_here", F.min("_first").over(onward)).where("_asked").join(blocks, "_block")
    return found.select(*times.columns, F.least("_here", "_later").alias("first_arrival"))


def alert_latency(alerts: DataFrame, events: DataFrame, delays_s: Sequence[int] = DELAYS_S,
                  topics: dict[str, str | None] | None = None) -> DataFrame:
    """Per detector and watermark delay: alerts, those never written, the others' waiting time, and late events.

    An alert is written once an event has arrived that is ``delay_s`` newer than its own;
    without one it stays open. An event is late if an earlier arrival was more than
    ``delay_s`` newer. ``topics`` names the detectors, each with the topic it reads or None.
    ``alerts`` and ``events`` have ``record_ts`` and a non-null ``timestamp``.
    """
    topics = topics or {"ctr": None, "rapid_click": "clicks"}
    spark = events.sparkSession
    delays = F.explode(F.array(*map(F.lit, delays_s))).alias("delay_s")
    group = ["detector", "delay_s"]
    events = events.select("topic", "timestamp", F.unix_micros("record_ts").alias("_arrival"))

    waits = alerts.groupBy("detector", "timestamp", F.unix_micros("record_ts").alias("_own")).agg(F.count("*").alias("_n")).select("*", delays)
    waits = waits.withColumn("timestamp", F.try_add("timestamp", "delay_s"))
    waits = first_arrival_from(events, waits).withColumn(
        "latency_ms", F.floor((F.greatest("first_arrival", "_own") - F.col("_own")) / 1000)).withColumn(
        "latency_ms", F.when(F.col("first_arrival").isNotNull(), F.col("latency_ms")))
    # Latencies in whole milliseconds are few, so their counts order them without all alerts in one task.
    counts = waits.groupBy(*group, "latency_ms").agg(F.sum("_n").alias("_n"))
    up_to = Window.partitionBy(*group).orderBy(F.asc_nulls_last("latency_ms")).rowsBetween(Window.unboundedPreceding, 0)
    written = F.sum(F.when(F.col("latency_ms").isNotNull(), F.col("_n"))).over(Window.partitionBy(*group))
    counts = counts.withColumn("_half", 2 * F.sum("_n").over(up_to) >= written)
    found = counts.groupBy(*group).agg(
        F.sum("_n").alias("alerts"), F.sum(F.when(F.col("latency_ms").isNull(), F.col("_n")).otherwise(0)).alias("open_alerts"),
        F.min(F.when(F.col("_half"), F.col("latency_ms"))).alias("median_latency_ms"), F.max("latency_ms").alias("max_latency_ms"))

    newest = running_max_before(events.groupBy("_arrival").agg(F.max("timestamp").alias("_newest")), [], "_arrival", "_newest", 30)
    behind = events.join(newest.select("_arrival", "_max_before"), "_arrival").select("topic", F.try_subtract("_max_before", "timestamp").alias("_behind"))
    detectors = F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), F.lit(t).cast("string").alias("_reads")) for d, t in topics.items()]))
    late = (behind.where(F.col("_behind") > min(delays_s)).select("*", delays, detectors.alias("_d"))
            .where((F.col("_behind") > F.col("delay_s")) & (F.col("_d._reads").isNull() | (F.col("_d._reads") == F.col("topic"))))
            .groupBy("_d.detector", "delay_s").agg(F.count("*").alias("late_events")))
    grid = spark.createDataFrame([(d, s) for d in topics for s in delays_s], "detector string, delay_s int")
    return grid.join(found, group, "left").join(late, group, "left").fillna(0, ["alerts", "open_alerts", "late_events"]).select(
        *group, "alerts", "open_alerts", "median_latency_ms", "max_latency_ms", "late_events")
