"""Streaming jobs over raw stream records (topic, partition, offset, value...).

Each ``start_*`` function takes a streaming DataFrame of records (from
``sources.records.read_topics`` or ``read_record_files``), an output folder
and a checkpoint folder, starts the streaming queries and returns them.
``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process all
available input, then stop).

Event time is the payload ``timestamp``; the watermark delay must exceed
the largest lateness of the input, so that no row is dropped, and alerts
are emitted once the watermark passes their event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickguard.functions.events import WIRE_FIELDS, event_time, utc_day
from clickguard.sources.dumps import number_lines
from clickguard.sources.records import RECORD_ID, decode_records, rejects, valid_events

DEFAULT_TRIGGER = {"availableNow": True}
# Records arrive at most 7 hours behind the stream's event time; a margin on top.
RECORD_DELAY = "7 hours 5 minutes"

_WIRE_SCHEMA = [T.StructField("eventType", T.StringType()), T.StructField("uid", T.StringType()),
                T.StructField("timestamp", T.LongType()), T.StructField("ip", T.StringType()),
                T.StructField("impressionId", T.StringType())]


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict | None,
           partition_by: Sequence[str] = (), output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", path)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def events_with_time(records: DataFrame, delay: str = RECORD_DELAY) -> DataFrame:
    """Valid decoded events with an event-time column and a watermark."""
    events = valid_events(decode_records(records)).where(F.col("timestamp").isNotNull())
    return events.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)


def start_quarantine(records: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write rejected records (identity, arrival time, raw text) to a Parquet quarantine."""
    return _start(rejects(decode_records(records)), "parquet", output, checkpoint, trigger)


# -- windows --------------------------------------------------------------------

def sliding_display_counts_stream(records: DataFrame, size_s: int = 10, slide_s: int = 5,
                                  delay: str = RECORD_DELAY) -> DataFrame:
    """Displays per user in sliding windows; each window emitted once it closes."""
    displays = events_with_time(records, delay).where(
        (F.col("topic") == "displays") & F.col("uid").isNotNull())
    counted = displays.groupBy("uid", F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("n"))
    return counted.select("uid", F.unix_seconds("_w.start").alias("window_start"), F.unix_seconds("_w.end").alias("window_end"), "n")


def record_label(prefix: str = "") -> F.Column:
    """A record's identity written as 'topic/partition/offset'."""
    return F.concat_ws("/", F.col(f"{prefix}topic"), F.col(f"{prefix}kafka_partition").cast("string"),
                       F.col(f"{prefix}kafka_offset").cast("string"))


def window_outer_join_stream(records: DataFrame, size_s: int = 5, key: str = "uid", columns: Sequence[str] = (),
                             delay: str = RECORD_DELAY) -> DataFrame:
    """Displays left-joined to clicks of the same key and tumbling window, as a stream.

    Both sides carry the watermark, and the join on the window column lets
    Spark emit an unmatched display once its window can no longer receive
    clicks, and drop the state of closed windows. ``columns`` of both events
    are added as ``display_*`` and ``click_*``.
    """
    events = events_with_time(records, delay).where(F.col(key).isNotNull())
    win = F.window("event_time", f"{size_s} seconds")
    d = events.where(F.col("topic") == "displays").select(
        F.col(key).alias("d_key"), win.alias("d_win"), record_label().alias("display_record"),
        *[F.col(c).alias(f"display_{c}") for c in columns])
    c = events.where(F.col("topic") == "clicks").select(
        F.col(key).alias("c_key"), win.alias("c_win"), record_label().alias("click_record"),
        *[F.col(c).alias(f"click_{c}") for c in columns])
    joined = d.join(c, (F.col("d_key") == F.col("c_key")) & (F.col("d_win") == F.col("c_win")), "left_outer")
    return joined.select(F.col("d_key").alias(key), F.unix_seconds(F.col("d_win.start")).alias("window_start"),
                         "display_record", "click_record", *[f"{side}_{c}" for c in columns for side in ("display", "click")])


def watermark_kept_events(records: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Valid events that a stream with a bounded-disorder watermark keeps.

    A watermark only acts through a stateful operator, so the events pass a
    deduplication on their record identity (which removes nothing else);
    events at or behind the watermark when they arrive are dropped there.
    """
    events = events_with_time(records, delay)
    return events.dropDuplicatesWithinWatermark(list(RECORD_ID)).select(
        *RECORD_ID, "record_ts", *WIRE_FIELDS)


# -- archive --------------------------------------------------------------------

ARCHIVE_COLUMNS = [*RECORD_ID, *WIRE_FIELDS, "day"]


def start_archive(records: DataFrame, output: str, checkpoint: str,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Archive valid records as flat JSON lines partitioned by topic and UTC day.

    Rejects go to ``output/rejects`` with their raw value; the archive is
    ``output/events``. Both sinks are exactly-once across restarts.
    """
    decoded = decode_records(records)
    events = valid_events(decoded).select(*RECORD_ID, *WIRE_FIELDS, utc_day("timestamp").alias("day"))
    return [
        _start(events, "json", f"{output}/events", f"{checkpoint}/events", trigger,
               partition_by=("topic", "day")),
        start_quarantine(records, f"{output}/rejects", f"{checkpoint}/rejects", trigger),
    ]


ARCHIVE_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                               T.StructField("kafka_offset", T.LongType()), *_WIRE_SCHEMA,
                               T.StructField("topic", T.StringType()),
                               T.StructField("day", T.StringType())])


def read_archive(spark, output: str) -> DataFrame:
    """The archived records, read back with a fixed schema."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(f"{output}/events").select(*ARCHIVE_COLUMNS)


def start_line_stream(text: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Persist the numbered lines of dump files as they appear (``text`` from ``read_dump_text``), exactly once.

    All parts of a file come in one micro-batch, which replaces what an interrupted attempt at it wrote.
    """
    def write(batch_text: DataFrame, batch: int) -> None:
        number_lines(batch_text).write.mode("overwrite").parquet(f"{output}/batch={batch}")

    return (text.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
          fmt: str = "parquet", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Write any streaming result to an exactly-once file sink with a checkpoint."""
    return _start(df, fmt, output, checkpoint, trigger, partition_by)
