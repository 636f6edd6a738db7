"""Raw stream records: subscription, decoding and reject accounting.

Records carry a binary JSON ``value``. Decoding never fails a job: records
that are not one JSON object with the five wire fields are returned as
rejects, with their raw text, next to the valid events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS
from clickguard.functions.payload import parse_payload, typed_payload
from clickguard.sources.tables import TOPIC_RECORD_SCHEMA

RECORD_ID = ("topic", "kafka_partition", "kafka_offset")


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str] = ("displays", "clicks"),
                starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the broker topics as a stream with the record columns used here.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("record_ts"),
                      F.col("key").alias("msg_key"), "value")


def read_record_files(spark: SparkSession, path: str, streaming: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files with the same columns, as a stream or a batch."""
    if not streaming:
        return spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'reject'), the five decoded fields and ``raw`` text.

    Works on batch and streaming input. Decoded strings are kept as sent. A
    value that is not UTF-8 is a reject; ``raw`` shows its broken bytes as U+FFFD.
    """
    text = F.col("value").cast("string")
    # Exploded, the payload is parsed before any filter on its fields, and not once more in the filter.
    parsed = F.explode(F.array(parse_payload(F.when(F.is_valid_utf8(text), text))))
    decoded = records.withColumn("_v", parsed).withColumn("raw", F.make_valid_utf8(text)).withColumn("_p", typed_payload(F.col("_v")))
    return decoded.select(
        *[c for c in records.columns if c != "value"],
        F.when(F.col("_p.ok"), F.lit("ok")).otherwise(F.lit("reject")).alias("status"),
        *[F.col(f"_p.{f}").alias(f) for f in WIRE_FIELDS], "raw")


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok").drop("status", "raw")


def rejects(decoded: DataFrame) -> DataFrame:
    """Rejected records with their identity and raw value, for quarantine."""
    return decoded.where(F.col("status") == "reject").select(*RECORD_ID, "record_ts", "raw")


def reject_counts(records: DataFrame) -> DataFrame:
    """Per topic and partition: records, valid, rejects and null values."""
    decoded = decode_records(records)
    return (decoded.groupBy("topic", "kafka_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("status") == "ok").alias("valid"),
                 F.count_if(F.col("raw").isNull()).alias("null_values"))
            .select("topic", "kafka_partition", "records", "valid",
                    (F.col("records") - F.col("valid")).alias("rejects"), "null_values"))
