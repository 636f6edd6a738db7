"""Physical plans: batch jobs stay in the JVM, scans are pruned, and the
counters shuffle the events once."""

import pytest

from clickguard.plans import analysis, detection, ingest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [detection.ctr_alerts_by_ip, detection.rapid_click_alerts_by_uid, detection.lifetime_ctr,
              detection.small_then_large_alerts, detection.alert_key_summary, analysis.offline_ctr_report,
              analysis.rank_clickers, analysis.late_arrivals, ingest.scan_csv_dumps, ingest.scan_json_dumps]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = analysis.select_event_type(spark, sf001).select("seq", "uid")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualNullSafe(eventType,click)]" in text
    assert "ReadSchema: struct<seq:bigint,eventType:string,uid:string>" in text


def test_counters_shuffle_events_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(detection.ctr_alerts_by_ip(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The wide rows are read once and shuffled once; the second scan feeds the
    # per-(key, second) counts and reads only the key, time and type.
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    assert sum("impressionId" in s for s in scans) == 1
    assert text.count("Exchange hashpartitioning") == 3
