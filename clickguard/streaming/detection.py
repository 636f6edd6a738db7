"""The live detectors: alerts once they are final, and alerts at once.

``start_fraud_alerts`` orders events by their own time and waits for late ones, so
its alerts equal those of a replay. ``start_prompt_alerts`` orders events by their
arrival and never waits: what it writes, no later event can change. Both run the
batch rules on every micro-batch, with the two horizons before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickguard.functions.events import WIRE_FIELDS, alert_id_from_ip
from clickguard.operators.detectors import CTR, RAPID_CLICK, Rule, fraud_alerts, lifetime_ctr, small_then_large_alerts
from clickguard.sources.records import RECORD_ID, decode_records, valid_events
from clickguard.sources.sinks import write_alert_lines, write_alert_outputs
from clickguard.streaming.settled import file_rows, filed_rows, is_new, start_settled

DEFAULT_TRIGGER = {"availableNow": True}
#: Records arrive at most seven hours behind the stream's event time, payments two; five minutes on top.
RECORD_DELAY_S, PAYMENT_DELAY_S = 25500, 7500
LIVE_RULES = (CTR, RAPID_CLICK)

_ARRIVAL = ["record_ts", *RECORD_ID]
ALERT_COLUMNS = ["detector", "key_type", "key", *RECORD_ID, "record_ts", *WIRE_FIELDS, "alert_id"]
_ALERTS = ("key string, topic string, kafka_partition int, kafka_offset long, record_ts timestamp, eventType string, uid string, "
           "timestamp long, ip string, impressionId string, alert_id long, batch long, detector string, key_type string")


def _events(records: DataFrame) -> DataFrame:
    return valid_events(decode_records(records)).select(*RECORD_ID, "record_ts", *WIRE_FIELDS)


def _by_event_time(events: DataFrame) -> DataFrame:
    return events.where("timestamp is not null").select(
        "*", F.col("timestamp").alias("second"), F.unix_seconds("record_ts").alias("arrival_s"))


def _write_alerts(alerts: DataFrame, output: str, batch: int) -> None:
    """Rows and text lines, one output for each detector and key type."""
    rows = f"{output}/alerts/batch={batch}"
    write_alert_outputs(alerts.withColumn("alert_id", alert_id_from_ip("ip")).select(*ALERT_COLUMNS), rows)
    schema = T._parse_datatype_string(_ALERTS)
    write_alert_lines(alerts.sparkSession.read.schema(schema).parquet(rows), f"{output}/lines/batch={batch}")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts that a live job has written to ``output``."""
    return spark.read.schema(T._parse_datatype_string(_ALERTS)).parquet(f"{output}/alerts").select(*ALERT_COLUMNS)


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """The valid events that a live job has read, as it filed them under ``output``."""
    schema = (f"{', '.join(_ALERTS.split(', ')[1:10])}, second long, arrival_s long, hour string, batch long")
    return spark.read.schema(T._parse_datatype_string(schema)).parquet(f"{output}/events").drop("second", "arrival_s", "hour", "batch")


def start_fraud_alerts(records: DataFrame, output: str, checkpoint: str, rules: Sequence[Rule] = LIVE_RULES,
                       key_types: Sequence[str] = ("ip", "uid"), delay_s: int = RECORD_DELAY_S,
                       trigger: dict | None = None) -> StreamingQuery:
    """Alerts in event time, written once no record within ``delay_s`` can change them.

    ``rules`` sets horizons and thresholds, ``key_types`` what is counted by.
    """
    def handle(events: DataFrame, settled: int | None, until: int, batch: int) -> None:
        _write_alerts(fraud_alerts(events, rules, key_types, "second", order=_ARRIVAL, wanted=is_new(settled)), output, batch)

    reach = 2 * max(rule.horizon_s for rule in rules)
    return start_settled(_by_event_time(_events(records)), output, checkpoint, handle, reach, delay_s, trigger or DEFAULT_TRIGGER)


def start_prompt_alerts(records: DataFrame, output: str, checkpoint: str, rules: Sequence[Rule] = LIVE_RULES,
                        key_types: Sequence[str] = ("ip", "uid"), trigger: dict | None = None) -> StreamingQuery:
    """Alerts on arrival time, written with the micro-batch that brings their event.

    An event's own timestamp plays no part. Records of one micro-batch arrive in the order
    of ``record_ts``, topic, partition and offset, and after those of earlier ones.
    """
    reach = 2 * max(rule.horizon_s for rule in rules)
    events = _events(records).select("*", F.unix_seconds("record_ts").alias("second"), F.unix_seconds("record_ts").alias("arrival_s"))
    schema = events.schema

    def process(batch_events: DataFrame, batch: int) -> None:
        span = file_rows(batch_events, f"{output}/events", batch, first=F.min("second"), last=F.max("second"))
        first, last = span["first"], span["last"]
        if first is not None:
            known = filed_rows(batch_events.sparkSession, f"{output}/events", schema, first - reach - 1, last)
            known = known.where(F.col("batch") <= batch).withColumn("_us", F.unix_micros("record_ts"))
            _write_alerts(fraud_alerts(known, rules, key_types, "_us", 1_000_000, _ARRIVAL, F.col("batch") == batch), output, batch)

    return (events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_lifetime_rates(records: DataFrame, output: str, checkpoint: str, delay_s: int = RECORD_DELAY_S,
                         trigger: dict | None = None) -> StreamingQuery:
    """Every click with its user's displays before it and clicks up to it, in event time, for good.

    ``output/totals`` keeps one row of counts for each user, as of the batch that last settled events.
    """
    def handle(events: DataFrame, settled: int | None, until: int, batch: int) -> None:
        spark = events.sparkSession
        counts = "uid string, displays long, clicks long"
        before = spark.createDataFrame([], counts)
        if settled is not None:
            before = spark.read.schema(f"{counts}, batch long").parquet(f"{output}/totals").where(F.col("batch") < batch)
            latest = before.agg(F.max("batch")).first()[0]
            before = before.where(F.col("batch") == latest).drop("batch")
        events = events.where(F.col("topic").isin("displays", "clicks") & F.col("uid").isNotNull())
        rates = lifetime_ctr(events, order=_ARRIVAL, before=before).select(*RECORD_ID, "uid", "timestamp", "displays", "clicks", "rate")
        rates.write.mode("overwrite").parquet(f"{output}/rates/batch={batch}")
        new = events.groupBy("uid").agg(F.count_if(F.col("topic") == "displays").alias("displays"), F.count_if(F.col("topic") == "clicks").alias("clicks"))
        totals = before.unionByName(new).groupBy("uid").agg(F.sum("displays").alias("displays"), F.sum("clicks").alias("clicks"))
        totals.write.mode("overwrite").parquet(f"{output}/totals/batch={batch}")

    return start_settled(_by_event_time(_events(records)), output, checkpoint, handle, 0, delay_s, trigger or DEFAULT_TRIGGER)


def start_small_then_large(attempts: DataFrame, output: str, checkpoint: str, delay_s: int = PAYMENT_DELAY_S,
                           trigger: dict | None = None) -> StreamingQuery:
    """Large payment attempts directly after a tiny one on the same account, written to ``output/alerts``.

    An attempt carries no arrival time, so its own time stands in for it.
    """
    second = F.floor(F.col("ts_ms") / 1000)

    def handle(rows: DataFrame, settled: int | None, until: int, batch: int) -> None:
        alerts = small_then_large_alerts(rows)
        if settled is not None:
            alerts = alerts.where(second > settled)
        alerts.write.mode("overwrite").parquet(f"{output}/alerts/batch={batch}")

    rows = attempts.select("attempt_id", "account_id", "ts_ms", "amount", second.alias("second"), second.alias("arrival_s"))
    return start_settled(rows, output, checkpoint, handle, 61, delay_s, trigger or DEFAULT_TRIGGER)
