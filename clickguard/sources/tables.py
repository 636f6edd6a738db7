"""Archived tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Flat archive of both streams: delivery number, stream, arrival and the wire fields.
AD_EVENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("impressionId", T.StringType()),
])

# Raw stream records as a consumer receives them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PAYMENT_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archived table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
