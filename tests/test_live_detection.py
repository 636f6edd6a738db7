"""Live detection: alerts that later events cannot change, restarts, settings and odd records. All records are made up for the tests."""

import json

from pyspark.sql import functions as F

from clickguard.operators.detectors import RAPID_CLICK, Rule, fraud_alerts
from clickguard.operators.profiling import exact_quantiles
from clickguard.operators.windows import sliding_counts
from clickguard.sources.dumps import read_dump_lines, read_dump_text
from clickguard.sources.records import decode_records, read_record_files, read_topics, rejects, valid_events
from clickguard.sources.tables import TOPIC_RECORD_SCHEMA
from clickguard.streaming import detection, jobs
from clickguard.streaming.settled import file_rows, filed_rows
from tests.events import events

T0 = 1780272000


def record(offset, arrived, happened, uid="u", kind="click"):
    value = {"eventType": kind, "uid": uid, "timestamp": happened, "ip": "10.0.0.1", "impressionId": None}
    return ("clicks" if kind == "click" else "displays", 0, offset, arrived, json.dumps(value).encode())


def arrive(spark, folder, records):
    rows = spark.createDataFrame(records, "topic string, kafka_partition int, kafka_offset long, at long, value binary")
    rows = rows.select("*", F.timestamp_seconds("at").alias("record_ts"), F.lit(None).cast("binary").alias("msg_key"))
    rows.select(*TOPIC_RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


def alerts_after(spark, tmp_path, start, waves, **settings):
    """The alerted offsets per user after each wave; the job stops and starts again in between."""
    seen = []
    for wave in waves:
        arrive(spark, f"{tmp_path}/in", wave)
        query = start(read_record_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", **settings)
        assert query.awaitTermination(180) and query.exception() is None
        found = detection.read_alerts(spark, f"{tmp_path}/out").where("key_type = 'uid'")
        seen.append(sorted(r.kafka_offset for r in found.collect()))
    return seen


def test_prompt_alerts_come_at_once_and_stay(spark, tmp_path):
    waves = [[record(1, T0, None), record(2, T0 + 1, T0)],
             [record(3, T0 + 1, T0 - 500), record(4, T0 + 2, T0 + 99), record(5, T0 + 60, T0)],
             [record(6, T0 + 61, 7)]]
    # 3 shares its second with 2, which came with the wave before; 4 comes after the first timer.
    assert alerts_after(spark, tmp_path, detection.start_prompt_alerts, waves) == [[2], [2, 3], [2, 3, 6]]


def test_exact_alerts_wait_for_late_events(spark, tmp_path):
    waves = [[record(1, T0, T0), record(2, T0 + 1, T0 + 1)],
             [record(3, T0 + 5, T0 - 1), record(4, T0 + 200, T0 + 200, "v")],
             [record(5, T0 + 201, T0 + 1780272000000, "v"), record(6, T0 + 500, T0 + 500, "v")]]
    # The late click 3 makes 1 alert and not 2; a sender's milliseconds do not move the watermark.
    got = alerts_after(spark, tmp_path, detection.start_fraud_alerts, waves, rules=[RAPID_CLICK], delay_s=60)
    assert got == [[], [1], [1]]
    lines = spark.read.text(f"{tmp_path}/out/lines").collect()
    assert len(lines) == 2 and all(r.value.startswith("Alert : {") for r in lines)


def test_filed_rows_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            computed.add(1)
            yield row

    rows = spark.sparkContext.parallelize([(T0, T0), (T0 + 7200, T0 + 7200)], 2).mapPartitions(count)
    rows = spark.createDataFrame(rows, "second long, arrival_s long")
    span = {"first": F.min("second"), "last": F.max("second")}
    assert file_rows(rows, f"{tmp_path}/events", 0, **span) == {"first": T0, "last": T0 + 7200}
    assert computed.value == 2
    assert file_rows(rows.where("second < 0"), f"{tmp_path}/events", 1, **span) == {"first": None, "last": None}
    assert filed_rows(spark, f"{tmp_path}/events", rows.schema, None, T0 + 7200).count() == 2


def test_horizon_and_thresholds_are_settings(spark, tmp_path):
    wave = [*(record(i, T0 + i, T0 + i, kind="display") for i in range(3)), record(3, T0 + 3, T0 + 3), record(4, T0 + 90, T0 + 90)]
    rule = Rule("short_ctr", horizon_s=60, min_displays=3, max_rate=0.3)
    assert alerts_after(spark, tmp_path, detection.start_prompt_alerts, [wave], rules=[rule], key_types=["uid"]) == [[3]]
    assert detection.read_alerts(spark, f"{tmp_path}/out").first().alert_id == 10001


def test_any_timestamp_leaves_other_alerts_as_they_are(spark):
    rows = [{"eventType": "click", "uid": "u", "timestamp": t} for t in (T0, T0 + 1, T0 + 50)]
    odd = [{"eventType": "click", "uid": u, "timestamp": t}
           for u in "uv" for t in (T0 * 10 ** 9, T0 * 1000, -(1 << 63), (1 << 63) - 1, None)]
    alerts = [sorted(r.seq for r in fraud_alerts(events(spark, x)).collect()) for x in (rows, rows + odd)]
    assert alerts == [[1], [1]]


def test_windows_of_any_time(spark):
    df = events(spark, [{"uid": "u", "timestamp": t} for t in (T0 * 1000 + 3, -1, None)])
    got = sorted((r.window_start, r.window_end, r.n) for r in sliding_counts(df).collect())
    assert got == [(s, s + 10, 1) for s in (-10, -5, T0 * 1000 - 5, T0 * 1000)]


def test_values_that_are_not_utf8_are_rejects(spark):
    good = record(0, T0, T0)[4]
    df = spark.createDataFrame([(0, good), (1, good.replace(b'"u"', b'"\xff\xfe"')), (2, None)], "kafka_offset int, value binary")
    assert [(r.status, r.uid) for r in decode_records(df).orderBy("kafka_offset").collect()] == [("ok", "u"), ("reject", None), ("reject", None)]


def test_a_payload_is_parsed_once(spark, tmp_path):
    arrive(spark, f"{tmp_path}/in", [record(0, T0, T0)])
    decoded = decode_records(read_record_files(spark, f"{tmp_path}/in", streaming=False))
    for rows in (decoded, valid_events(decoded), rejects(decoded)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1


def test_line_numbers_run_across_parts_of_a_file(spark, tmp_path):
    texts = {"a.txt": [f"line {i}" + "x" * (i % 90) for i in range(3000)], "b/c.txt": ["", "é\rx", ""]}
    (tmp_path / "in" / "b").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("\r\n".join(texts["a.txt"]), newline="")
    expected = sorted((n, i, x) for n, lines in texts.items() for i, x in enumerate(lines, 1))
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "5000")
        assert read_dump_text(spark, f"{tmp_path}/in").select("file_name", "_part").distinct().count() > 10
        for new in (False, True):  # the second file appears after a restart
            if new:
                (tmp_path / "in" / "b" / "c.txt").write_text("\n".join(texts["b/c.txt"]) + "\n", newline="")
            text = read_dump_text(spark, f"{tmp_path}/in", streaming=True)
            assert jobs.start_line_stream(text, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination(120)
        stored = spark.read.parquet(f"{tmp_path}/out").select("file_name", "line_no", "line")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, read_dump_lines(spark, f"{tmp_path}/in").collect())) == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.5] * 1000 + [0.1, 0.2, 0.9, None]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), "x", [0, 0.0005, 0.5, 1], list("abcd")).first()
    assert [round(v, 9) for v in got] == [0.1, round(0.1 + 0.1 * 1002 * 0.0005, 9), 0.5, 0.9]


def test_topics_are_subscribed_with_the_given_options(spark):
    """A stand-in for the reader, since the broker's connector is not part of Spark."""
    class Reader:
        options = {}

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, name, value):
            self.options[name] = value
            return self

        def load(self):
            return spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")

    class Session:
        readStream = Reader()

    records = read_topics(Session(), "broker:9092", options={"failOnDataLoss": "false"})
    assert Reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "displays,clicks",
                              "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert records.schema.simpleString() == TOPIC_RECORD_SCHEMA.simpleString()
