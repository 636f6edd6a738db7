"""Daily loads: bring stored results up to date without reading the whole archive again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators.alerts import reconcile_alerts
from clickguard.operators.detectors import CTR_HORIZON_S, fraud_alerts
from clickguard.session import new_run_folder
from clickguard.sources.tables import AD_EVENTS_SCHEMA, read_table

#: Times outside of the years 2000 to 2099 are filed together, so that senders' mistakes do not make folders.
FIRST_S, LAST_S = 946684800, 4102444799
UNDATED = -1
_CHANGE = ("detector", "key_type", "seq", "hour")
#: Counters reach back less than two horizons, so an event can change alerts of its own hour and the next two.
REACH = range(2 * CTR_HORIZON_S // 3600 + 1)


def hour_of(seconds: Column) -> Column:
    """The hour since 1970 under which an event is filed."""
    return F.when(seconds.between(FIRST_S, LAST_S), F.floor(seconds / 3600)).otherwise(UNDATED).cast("int")


def store_load(rows: DataFrame, store: str, load_day: dt.date) -> None:
    """File a day's arrivals by event hour, replacing an earlier run of the same load."""
    (rows.where("timestamp is not null").withColumn("hour", hour_of(F.col("timestamp"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("hour").parquet(f"{store}/events/load_day={load_day}"))


def filed_hours(spark: SparkSession, store: str, load_day: dt.date) -> set[int]:
    """The hours under which a load's events are filed, from the names of their folders."""
    load = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/events/load_day={load_day}")
    fs = load.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(load)] if fs.exists(load) else []
    return {int(name.removeprefix("hour=")) for name in names if name.startswith("hour=")}


def affected_events(spark: SparkSession, store: str, load_day: dt.date) -> tuple[DataFrame, list[int]]:
    """The stored events that the load can affect or that count towards those, and the hours that it affects."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AD_EVENTS_SCHEMA)
    events = spark.read.schema(f"{fields}, load_day date, hour int").parquet(f"{store}/events")
    first, last = FIRST_S // 3600, LAST_S // 3600
    # The latest of the undated events before the first hour can affect the hours after it.
    filed = [first - 1 if h == UNDATED else h for h in filed_hours(spark, store, load_day)]
    hours = sorted({h + n if first <= h + n <= last else UNDATED for h in filed for n in REACH})
    read = sorted({h - n for h in hours for n in REACH if h != UNDATED} | {UNDATED})
    return events.where((F.col("load_day") <= F.lit(load_day)) & F.col("hour").isin(read)), hours


def replay_load(spark: SparkSession, store: str, load_day: dt.date) -> None:
    """Work out which alerts a stored load adds or withdraws, and write them as the load's changes.

    What held before is the sum of all earlier loads' changes in the same hours. Loads run in
    order of date; one that is run again replaces its own changes.
    """
    events, hours = affected_events(spark, store, load_day)
    now = fraud_alerts(events, wanted=F.col("hour").isin(hours)).withColumn("hour", hour_of(F.col("timestamp")))
    earlier = changes(spark, store).where((F.col("load_day") < F.lit(load_day)) & F.col("hour").isin(hours))
    held = earlier.groupBy(*_CHANGE).agg(
        F.first("key").alias("key"), F.sum(F.when(F.col("change") == "added", 1).otherwise(-1)).alias("_holds")).where("_holds = 1")
    changed = reconcile_alerts(held, now, _CHANGE).where("status != 'confirmed'").withColumnRenamed("status", "change")
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour")
     .parquet(f"{store}/changes/load_day={load_day}"))


def changes(spark: SparkSession, store: str) -> DataFrame:
    """All alerts added or withdrawn so far, with the load that did it."""
    schema = "detector string, key_type string, seq long, key string, change string, load_day date, hour int"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/changes")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.read.schema(schema).parquet(f"{store}/changes")


def replay_new_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the archive day by day, as it arrived, and return what each day changes among the alerts.

    Alerts, and the events they need, are kept in ``store`` between loads.
    """
    store = store or new_run_folder(spark, "replay_new_days")
    events = read_table(spark, data_dir, "ad_events")
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    for day in sorted(r.day for r in events.select(arrived.alias("day")).distinct().collect()):
        store_load(events.where(arrived == F.lit(day)), store, day)
        replay_load(spark, store, day)
    return changes(spark, store).select("load_day", "detector", "key_type", "seq", "key", "change")
