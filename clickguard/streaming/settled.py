"""Micro-batches that settle events in order of time, with the batch operators.

A rule over ordered events cannot judge one before all that precede it have
arrived. Each micro-batch therefore files its rows under the hour of their
time, and works on those that have become final: the watermark, the newest time
seen less a delay, has passed them. Earlier rows that a rule still counts are
read again from the files. No task or state entry holds the rows of one key, so
a busy key is split as it is in a batch job.

Every micro-batch writes to folders of its own number and replaces what an
interrupted attempt left there, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

HOUR_S = 3600
#: A time further ahead of its arrival is a sender's mistake and does not move the watermark.
AHEAD_S = 3600
#: Times further from their arrival share one folder, which is always read.
FILED_S = 30 * 86400

Handler = Callable[[DataFrame, "int | None", int, int], None]


def file_rows(rows: DataFrame, path: str, batch: int, **found: Column) -> dict:
    """Write rows under the hour of ``second``, replacing those of an earlier attempt at the batch.

    Returns the aggregates ``found`` over them, which the write computes on its way, so that rows are read once.
    """
    seen = Observation()
    near = F.abs(F.col("second").cast("double") - F.col("arrival_s")) < FILED_S
    hour = F.when(near, F.floor(F.col("second") / HOUR_S).cast("string")).otherwise("other")
    (rows.observe(seen, *[value.alias(name) for name, value in found.items()]).withColumn("hour", hour).withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(path))
    return seen.get


def filed_rows(spark: SparkSession, path: str, schema: T.StructType, low: int | None, high: int) -> DataFrame:
    """Rows filed so far with ``low < second <= high``; only folders of those hours are read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hours = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    wanted = [h for h in hours if h == "hour=other" or h.startswith("hour=") and h[5:].lstrip("-").isdigit()
              and (low is None or int(h[5:]) >= low // HOUR_S) and int(h[5:]) <= high // HOUR_S]
    full = T.StructType([*schema.fields, T.StructField("hour", T.StringType()), T.StructField("batch", T.LongType())])
    if not wanted:
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", path).parquet(*[f"{path}/{h}" for h in wanted])
    return rows.where(F.col("second") <= high) if low is None else rows.where(F.col("second").between(low + 1, high))


def start_settled(rows: DataFrame, output: str, checkpoint: str, handle: Handler, reach_s: int, delay_s: int,
                  trigger: dict) -> StreamingQuery:
    """Start a stream that hands final rows to ``handle(rows, settled, until, batch)``.

    ``rows`` has ``second``, the time that orders them, and ``arrival_s``. Final are
    those after ``settled`` (null at first) up to ``until``; the ``reach_s`` seconds
    before come with them. A row that arrives more than ``delay_s`` behind the newest
    time is filed, but no longer handed on.
    """
    schema = rows.schema

    def process(batch_rows: DataFrame, batch: int) -> None:
        spark = batch_rows.sparkSession
        in_time = F.when(F.col("second") <= F.col("arrival_s") + AHEAD_S, F.col("second"))
        newest = file_rows(batch_rows, f"{output}/events", batch, newest=F.max(in_time))["newest"]
        settled = spark.read.schema("settled long").parquet(f"{output}/settled/batch={batch - 1}").first()[0] if batch else None
        until = settled if newest is None else max(newest - delay_s, newest - delay_s if settled is None else settled)
        if until is not None and until != settled:
            handle(filed_rows(spark, f"{output}/events", schema, None if settled is None else settled - reach_s, until), settled, until, batch)
        spark.createDataFrame([(until,)], "settled long").coalesce(1).write.mode("overwrite").parquet(f"{output}/settled/batch={batch}")

    return rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def is_new(settled: int | None):
    """Whether a row has become final in this micro-batch."""
    return F.lit(True) if settled is None else F.col("second") > settled
