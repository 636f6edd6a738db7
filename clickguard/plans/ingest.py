"""Ingestion jobs: decoding raw stream records and scanning dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.functions.events import WIRE_FIELDS
from clickguard.session import new_run_folder
from clickguard.sources import dumps, records
from clickguard.sources.tables import read_table

DECODED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "status", *WIRE_FIELDS, "raw"]


def decode_topic_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed events from raw payloads; valid events and rejects written as two outputs.

    One pass decodes every record and writes ``status=ok`` (events) and
    ``status=reject`` (quarantine, with the raw text) as separate folders.
    Returns both outputs read back, one row per record with its status.
    """
    decoded = records.decode_records(read_table(spark, data_dir, "topic_records"))
    out = output or new_run_folder(spark, "decode_topic_records")
    (decoded.select(*DECODED_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("status").parquet(out))
    return spark.read.schema(decoded.select(*DECODED_COLUMNS).schema).parquet(out).select(*DECODED_COLUMNS)


def reject_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: records, decodable, rejected and null payloads."""
    return records.reject_counts(read_table(spark, data_dir, "topic_records"))


def scan_json_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-lines dump lines as typed events, bad lines quarantined as rejects."""
    return dumps.scan_json_lines(read_table(spark, data_dir, "dump_lines"))


def scan_csv_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV dump lines as typed events, mapped by each file's header; bad rows rejected."""
    return dumps.scan_csv_lines(read_table(spark, data_dir, "dump_lines"))
