"""Order-dependent building blocks that stay parallel under key skew.

Spark runs a window partition in one task. These helpers cut an ordered
sequence into buckets, summarise each bucket in a small table, and combine
the summaries with the per-bucket windows, so no task holds more than one
bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.session import new_run_folder


def previous_row(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str,
                 carry: Sequence[str], bucket: int) -> DataFrame:
    """Add ``_prev``: struct(time, tiebreak, *carry) of the row directly before.

    Rows are ordered by (time, tiebreak) within ``keys``; ``_prev`` is null for
    a key's first row. Time is cut into buckets of ``bucket`` units; the last
    row of each (key, bucket) is found with an aggregate and handed to the next
    non-empty bucket through a window over that small table.
    """
    keys = list(keys)
    fields = [time, tiebreak, *carry]
    rows = df.withColumn("_b", F.floor(F.col(time) / F.lit(bucket)))
    last = rows.groupBy(*keys, "_b").agg(F.max(F.struct(*fields)).alias("_last"))
    handover = last.select(
        *keys, "_b",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_from_before"))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(time, tiebreak)
    out = rows.join(handover, [*keys, "_b"])
    out = out.withColumn("_prev", F.coalesce(F.lag(F.struct(*fields)).over(in_bucket),
                                             F.col("_from_before")))
    return out.drop("_b", "_from_before")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                  block_bits: int = 12) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` is a long column without nulls that differs between the rows of a key.
    """
    rows = df.withColumn("_b", F.shiftright(order, block_bits))
    sums = rows.groupBy(*keys, "_b").agg(F.sum(value).alias("_sum"))
    before = sums.select(*keys, "_b", (
        F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_sum")).alias("_before"))
    in_block = F.sum(value).over(Window.partitionBy(*keys, "_b").orderBy(order))
    return rows.join(before, [*keys, "_b"]).withColumn(name, F.col("_before") + in_block).drop("_b", "_before")


def running_max_before(df: DataFrame, groups: Sequence[str], order: str, value: str,
                       block_bits: int = 20) -> DataFrame:
    """Add ``_max_before``: the largest ``value`` among earlier rows of the group.

    ``order`` is a unique long; rows are cut into blocks of ``2**block_bits``
    consecutive order values. Each block's maximum feeds a prefix maximum over
    the small per-block table, then a window inside each block finishes it.
    """
    groups = list(groups)
    rows = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    blocks = rows.groupBy(*groups, "_blk").agg(F.max(value).alias("_bmax"))
    blocks = blocks.select(*groups, "_blk", F.max("_bmax").over(
        Window.partitionBy(*groups).orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_blocks_before"))
    earlier = (Window.partitionBy(*groups, "_blk").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    out = rows.join(blocks, [*groups, "_blk"])
    out = out.withColumn("_max_before", F.greatest(F.max(value).over(earlier),
                                                   F.col("_blocks_before")))
    return out.drop("_blk", "_blocks_before")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, computed in parallel.

    The rows are range-partitioned and sorted, each row's index within its
    partition is read from ``monotonically_increasing_id`` (partition id in
    the upper bits, row number in the lower 33), and a prefix sum over the
    per-partition counts -- one row per partition, so its size is bounded --
    turns those into global positions. The sorted rows are kept as a table in
    the shared folder, so both steps see the same partitions. ``order`` must be
    a total order (unique keys) for the result to be deterministic.
    """
    order = list(order)
    ranked = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    path = new_run_folder(df.sparkSession, "global-rank")
    ranked.write.parquet(path)
    ranked = df.sparkSession.read.schema(ranked.schema).parquet(path)
    sizes = ranked.groupBy("_pid").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")
