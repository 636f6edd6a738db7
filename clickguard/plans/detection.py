"""Detection jobs over the archived events (``ad_events``) and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS, alert_id_from_ip
from clickguard.operators import detectors as D
from clickguard.operators import counters, fraud_scores, rings, verdicts
from clickguard.session import new_run_folder
from clickguard.sources.sinks import alert_lines, write_alert_lines, write_alert_outputs
from clickguard.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).where(F.col("topic") == "clicks")


def ctr_alerts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from addresses whose click-through rate since their last expiry is too high."""
    return D.ctr_alerts(_events(spark, data_dir), "ip")


def ctr_alerts_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from users whose click-through rate since their last expiry is too high."""
    return D.ctr_alerts(_events(spark, data_dir), "uid")


def rapid_click_alerts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from an address that clicked again before its 2 s timer fired."""
    return D.rapid_click_alerts(_clicks(spark, data_dir), "ip")


def rapid_click_alerts_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from a user who clicked again before the 2 s timer fired."""
    return D.rapid_click_alerts(_clicks(spark, data_dir), "uid")


def rapid_click_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks less than 2 s after the same user's previous click (the described rule)."""
    return D.rapid_click_gap_alerts(_clicks(spark, data_dir), "uid")


def expiring_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detectors' shared per-user counters with a one-hour expiry, for every event."""
    rows = (_events(spark, data_dir).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("key", F.col("uid"))
            .withColumn("_is_display", F.coalesce(F.col("eventType") == "display", F.lit(False))))
    counted = counters.expiring_counters(rows, ["key"], "timestamp", D.CTR_HORIZON_S, ["seq"], "_is_display")
    return counted.select("seq", "key", "reset_no", "n", "displays", "clicks")


def short_ctr_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute variant of the rate detector, emitting ids derived from the event's address."""
    return D.short_ctr_alert_ids(_events(spark, data_dir))


def ip_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric alert id of every click record: its address without the dots."""
    return _clicks(spark, data_dir).select("seq", "ip", alert_id_from_ip("ip").alias("alert_id"))


def fraud_alert_replay(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Batch replay of the live job: four alert outputs written, then read back.

    The outputs go to ``output`` (a fresh folder under the shared root when
    not given), one folder per detector and key type; a rerun into the same
    folder replaces them.
    """
    out = output or new_run_folder(spark, "fraud_alert_replay")
    alerts = D.fraud_alerts(_events(spark, data_dir))
    write_alert_outputs(alerts, out)
    cols = ["detector", "key_type", "key", "seq", *WIRE_FIELDS]
    return spark.read.schema(alerts.schema).parquet(out).select(*cols)


def alert_text_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every replayed alert as its text line; one text output per detector and key type.

    The alerts are computed once and written as rows (``alerts``); the text
    outputs (``lines``) and the returned lines are rendered from that table.
    """
    out = output or new_run_folder(spark, "alert_text_lines")
    alerts = D.fraud_alerts(_events(spark, data_dir))
    write_alert_outputs(alerts, f"{out}/alerts")
    written = spark.read.schema(alerts.schema).parquet(f"{out}/alerts")
    write_alert_lines(written, f"{out}/lines")
    return alert_lines(written)


def alert_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, key type and key: alerts raised, event-time range, users and addresses."""
    alerts = D.fraud_alerts(_events(spark, data_dir))
    return alerts.groupBy("detector", "key_type", "key").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.count_distinct("uid").alias("uids"),
        F.count_distinct("ip").alias("ips"))


def multi_detector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that alerted in at least two of the four outputs."""
    alerts = D.fraud_alerts(_events(spark, data_dir))
    outputs = F.array_sort(F.collect_set(F.concat_ws("/", "detector", "key_type")))
    return (alerts.groupBy("seq").agg(outputs.alias("outputs"))
            .select("seq", F.size("outputs").alias("n_outputs"), "outputs")
            .where(F.col("n_outputs") >= 2))


def lifetime_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-expiring per-user click-through rate attached to every click record."""
    return D.lifetime_ctr(_events(spark, data_dir))


def lifetime_ctr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of users above a tenth lifetime rate after more than fifteen displays."""
    return D.lifetime_ctr_alerts(_events(spark, data_dir))


def small_then_large_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large payment attempts directly after a tiny one on the same account within a minute."""
    return D.small_then_large_alerts(read_table(spark, data_dir, "payment_attempts"))


def blocked_uid_alert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector and key type: replayed alerts, and how many come from block-listed users.

    Shows what the analysts' block list already covers. A uid is listed when
    it equals a blocked_uids entry exactly; the list is deduplicated and
    joined as a flag, so each alert counts once.
    """
    alerts = D.fraud_alerts(_events(spark, data_dir))
    listed = (read_table(spark, data_dir, "blocked_uids").select("uid").distinct()
              .withColumn("_listed", F.lit(True)))
    flagged = alerts.join(listed, "uid", "left")
    return (flagged.groupBy("detector", "key_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.coalesce(F.col("_listed"), F.lit(False))).alias("blocked_alerts"))
            .withColumn("blocked_share", F.col("blocked_alerts") / F.col("alerts")))


def payment_attempts_per_account_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts make exactly n payment attempts (sizes the card-testing rule)."""
    from clickguard.operators.profiling import count_distribution
    return count_distribution(read_table(spark, data_dir, "payment_attempts"), "account_id", "attempt_id")


def ctr_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and offenders under each setting of the rate detector, to choose the live thresholds."""
    return D.ctr_threshold_sweep(_events(spark, data_dir))


def click_verdicts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every archived click as valid or suspect, with the reasons, so that only valid ones are paid for.

    Valid and suspect clicks are separate outputs (``valid=true`` and
    ``valid=false``) under ``output``; a rerun into the same folder replaces both.
    """
    out = output or new_run_folder(spark, "click_verdicts")
    judged = verdicts.click_verdicts(_events(spark, data_dir), read_table(spark, data_dir, "blocked_uids"))
    judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("valid").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).select(*judged.columns)


def block_list_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The block list with repeated entries merged and the traffic's heavy clickers added, written as a table."""
    out = output or new_run_folder(spark, "block_list_refresh")
    refreshed = verdicts.refreshed_block_list(_events(spark, data_dir), read_table(spark, data_dir, "blocked_uids"))
    refreshed.write.mode("overwrite").parquet(out)
    return spark.read.schema(refreshed.schema).parquet(out)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and addresses of alerted events in rings, so that analysts handle each ring as one case."""
    return rings.rings(D.fraud_alerts(_events(spark, data_dir)))


def uid_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every user behaves like those on the block list, to find those that fixed thresholds miss."""
    return fraud_scores.fraud_scores(_events(spark, data_dir), read_table(spark, data_dir, "blocked_uids"))
