"""Alert sinks: one output per detector and key type, as rows or as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickguard.functions.events import alert_line

ALERT_PARTITIONS = ("detector", "key_type")


def write_alert_outputs(alerts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write alerts as Parquet, one folder per (detector, key_type).

    With the default mode a rerun replaces all earlier output, also that of
    detectors that raise no alert any more.
    """
    (alerts.write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*ALERT_PARTITIONS).parquet(path))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Each alert as its text line: 'Alert : ' and the event's five fields as JSON."""
    return alerts.select(*ALERT_PARTITIONS, "seq", alert_line().alias("line"))


def write_alert_lines(alerts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one text output per (detector, key_type), one line per alert."""
    lines = alerts.select(*ALERT_PARTITIONS, alert_line().alias("line"))
    (lines.write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*ALERT_PARTITIONS).text(path))
