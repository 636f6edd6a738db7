"""Input that is almost right: long and stray-quoted CSV fields, text after a JSON value, far timestamps."""

import pytest
from pyspark.sql import functions as F

from clickguard.functions.events import alert_id_from_ip, event_time, utc_day
from clickguard.functions.payload import decode_payload
from clickguard.operators.ordering import global_rank
from clickguard.plans import detection
from clickguard.sources.dumps import scan_csv_lines

GOOD = '{"eventType":"click","uid":"a","timestamp":5,"ip":"1.2.3.4","impressionId":"i"}'


@pytest.mark.parametrize("text, ok", [
    (GOOD, True), (f"  {GOOD} \n", True), (f"{GOOD} xyz", False), (f"{GOOD}{GOOD}", False), (f"{GOOD}}}", False),
    (f"{GOOD},{GOOD}", False), (f'{GOOD},"#end"', False), (f"[{GOOD}]", False), ("", False), (None, False)])
def test_payload_is_one_json_object(spark, text, ok):
    row = spark.createDataFrame([(text,)], "text string").select(decode_payload("text").alias("p")).first()
    assert row.p.ok is ok


def test_csv_fields_of_any_length_and_stray_quotes(spark):
    junk = "x" * 100_000
    lines = ["eventType,uid,timestamp,ip,impressionId", f'click,"{junk},""y""",5,1.2.3.4,i', 'click,a"b,5,1.2.3.4,i',
             "click,a,5,1.2.3.4", "click,a,5,1.2.3.4,i,more", "click,,5, 1.2.3.4 ,i"]
    df = spark.createDataFrame([("f.csv", n + 1, x) for n, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = [(r.status, r.uid, r.ip) for r in scan_csv_lines(df).orderBy("line_no").collect()]
    assert got == [("ok", junk + ',"y"', "1.2.3.4"), ("ok", 'a"b', "1.2.3.4"), ("reject", None, None), ("reject", None, None),
                   ("ok", None, " 1.2.3.4 ")]


def test_alert_id_rejects_a_line_end(spark):
    df = spark.createDataFrame([("1.2.3.4\n",), ("1.2.3.4",)], "ip string")
    assert [r.id for r in df.select(alert_id_from_ip("ip").alias("id")).collect()] == [None, 1234]


def test_far_timestamps_have_no_day(spark):
    df = spark.createDataFrame([(1780272000000000,), (1780272000,)], "timestamp long")
    got = df.select(utc_day().alias("day"), event_time().isNull().alias("none")).collect()
    assert [tuple(r) for r in got] == [(None, True), ("2026-06-01", False)]


def test_ranks_do_not_rest_on_a_reused_exchange(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"))
        got = global_rank(df, [F.col("key")]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(got) == (200_000, 1, 200_000)


def test_rerun_without_alerts_replaces_old_output(spark, tmp_path):
    columns = "seq long, topic string, received_at timestamp, eventType string, uid string, timestamp long, ip string, impressionId string"
    clicks = [(n, "clicks", None, "click", "u", 100, "1.1.1.1", "i") for n in range(3)]
    for rows, alerts in ((clicks, True), ([], False)):
        spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(str(tmp_path / "ad_events.parquet"))
        assert (detection.fraud_alert_replay(spark, str(tmp_path), str(tmp_path / "out")).count() > 0) is alerts
