"""Daily loads against a full replay after each of them."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from clickguard.plans import daily
from clickguard.plans.sql import reference_sql
from tests.events import events


def full_replays(data_dir):
    """Changes between the results of a full replay after each day, by SQL."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE archive AS SELECT * FROM '{data_dir}/ad_events.parquet'")
    before, found = {}, []
    for (day,) in con.execute("SELECT DISTINCT received_at::DATE FROM archive ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW ad_events AS SELECT * FROM archive WHERE received_at::DATE <= '{day}'")
        rows = con.execute(f"SELECT detector, key_type, seq, key FROM ({reference_sql()['fraud_alert_replay']})").fetchall()
        now = {r[:3]: r[3] for r in rows}
        found += [(day, *a, now[a], "added") for a in now.keys() - before.keys()]
        found += [(day, *a, before[a], "withdrawn") for a in before.keys() - now.keys()]
        before = now
    return sorted(found)


def test_a_late_event_withdraws_an_alert(spark, tmp_path):
    # made up for the test: two quick clicks, and a day later one that came just before them
    click = {"eventType": "click", "uid": "u"}
    loads = [[{"seq": 1, "timestamp": 10, **click}, {"seq": 2, "timestamp": 11, **click}], [{"seq": 3, "timestamp": 9, **click}]]
    for number, rows in enumerate(loads, 1):
        daily.store_load(events(spark, rows), str(tmp_path), dt.date(2026, 6, number))
        daily.replay_load(spark, str(tmp_path), dt.date(2026, 6, number))
    found = daily.changes(spark, str(tmp_path)).where("key_type = 'uid'").select("load_day", "seq", "change").collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2026, 6, 1), 2, "added"), (dt.date(2026, 6, 2), 1, "added"), (dt.date(2026, 6, 2), 2, "withdrawn")]


def test_a_load_reads_only_the_hours_it_affects(spark, sf0001, tmp_path):
    daily.replay_new_days(spark, sf0001, str(tmp_path))
    late = dt.date(2026, 6, 9)
    row = spark.read.parquet(f"{sf0001}/ad_events.parquet").where("timestamp is not null").limit(1)
    daily.store_load(row.withColumn("timestamp", F.lit(1780444800)), str(tmp_path), late)
    needed, hours = daily.affected_events(spark, str(tmp_path), late)
    first = 1780444800 // 3600
    assert hours == [first, first + 1, first + 2]
    plan = needed._jdf.queryExecution().executedPlan().toString()
    assert "hour#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    read = {r.hour for r in needed.select("hour").distinct().collect()}
    assert first in read and read <= {daily.UNDATED, *range(first - 2, first + 3)}


def test_the_hours_of_a_load_are_known_without_reading_its_events(spark, tmp_path):
    day = dt.date(2026, 6, 1)
    daily.store_load(events(spark, [{"seq": 1, "timestamp": 7200}, {"seq": 2, "timestamp": 1780444800}, {"seq": 3}]), str(tmp_path), day)
    spark.sparkContext.setJobGroup("affected hours", "affected hours")
    try:
        _, hours = daily.affected_events(spark, str(tmp_path), day)
        _, none = daily.affected_events(spark, str(tmp_path), dt.date(2026, 6, 2))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    first, known = daily.FIRST_S // 3600, 1780444800 // 3600
    assert hours == [daily.UNDATED, first, first + 1, known, known + 1, known + 2] and none == []
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("affected hours")) == []


@pytest.mark.parametrize("early,late", [(daily.FIRST_S - 1, daily.FIRST_S), (daily.LAST_S, daily.LAST_S + 1)])
def test_a_late_event_counts_across_the_limits_of_dated_hours(spark, tmp_path, early, late):
    # made up for the test: the first of two quick clicks arrives a day after the second
    for number, time in enumerate((late, early), 1):
        daily.store_load(events(spark, [{"seq": number, "timestamp": time, "eventType": "click", "uid": "u"}]), str(tmp_path), dt.date(2026, 6, number))
        daily.replay_load(spark, str(tmp_path), dt.date(2026, 6, number))
    found = daily.changes(spark, str(tmp_path)).select("load_day", "seq", "change").collect()
    assert list(map(tuple, found)) == [(dt.date(2026, 6, 2), 1, "added")]
