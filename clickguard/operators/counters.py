"""Running counters per key that expire one horizon after every earlier event.

The live detectors set a timer at ``t + T`` for each event and any timer wipes
the key's state, so two events share counters exactly when the same number of
timers fired before each of them:

    reset_no(e) = number of the key's events with time <= time(e) - T
    n(e)        = events with the same reset_no up to and including e,
                  in (time, tie-break) order
    displays(e) = how many of those are displays;  clicks = n - displays

A plain window partitioned by key would put a hot key (one address can send
a third of all traffic) in a single task. Since ``reset_no`` depends only on
the event's time, the work is split instead:

1. per (key, time) counts, combined map-side before they move: a small table
   bounded by the distinct times of a key, on which the range frame and the
   run prefix sums are computed;
2. a rank of the events within each (key, time) group and a join to that table
   on (key, time), which share the events' only shuffle and sort.

Only the small per-(key, time) table is ever grouped by key alone; the wide
event rows cross the network once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expiring_counters(df: DataFrame, keys: Sequence[str], time: str, horizon: int | Mapping | Sequence[int] | None,
                      order: Sequence[str], display: str | None = None,
                      wanted: Column | None = None) -> DataFrame:
    """Add ``reset_no``, ``n``, ``displays`` and ``clicks`` to every row.

    ``keys`` are the grouping columns, ``time`` a non-null integral column in
    whole units, ``horizon`` the expiry in those units (``None`` never
    expires; a mapping gives each value of the first key its own; with a
    sequence every row is returned once for each, named in ``horizon``), ``order``
    the tie-break columns within one time and ``display`` a boolean column
    marking displays (without it displays and clicks are 0 and ``n``). Rows
    whose keys or time are null must be removed by the caller. With ``wanted``
    only those rows are returned; the others, which must come first among
    equal times, are counted and no more. Counters reach back less than two
    horizons, so earlier rows may be left out.
    """
    keys = list(keys)
    is_disp = F.col(display).cast("long") if display else F.lit(0).cast("long")
    rows = df.withColumn("_disp", is_disp)
    known = F.lit(False) if wanted is None else ~wanted

    per_time = rows.groupBy(*keys, time).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("_disp").alias("_dcnt"),
        F.count_if(known).alias("_known"), F.sum(F.when(known, F.col("_disp")).otherwise(0)).alias("_dknown"))
    counted = keys
    if isinstance(horizon, Sequence):
        # Only these counts are kept for each horizon; the rows meet them all in one join.
        per_time = per_time.withColumn("horizon", F.explode(F.array(*map(F.lit, horizon))))
        counted, horizon = ["horizon", *keys], {h: h for h in horizon}
    per_time = per_time.withColumn("reset_no", _older(counted, time, horizon))
    earlier_in_run = (Window.partitionBy(*counted, "reset_no").orderBy(time)
                      .rowsBetween(Window.unboundedPreceding, -1))
    per_time = per_time.select(
        *counted, time, "reset_no",
        (F.coalesce(F.sum("_cnt").over(earlier_in_run), F.lit(0)) + F.col("_known")).alias("_n0"),
        (F.coalesce(F.sum("_dcnt").over(earlier_in_run), F.lit(0)) + F.col("_dknown")).alias("_d0"))

    # Ranked before the join, the rows are in its order already and are not sorted again.
    same_time = Window.partitionBy(*keys, time).orderBy(*order)
    ranked = (rows if wanted is None else rows.where(wanted)).select(
        "*", F.row_number().over(same_time).alias("_n"),
        F.sum("_disp").over(same_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_d"))
    out = (ranked.join(per_time, [*keys, time])
           .withColumn("n", F.col("_n0") + F.col("_n"))
           .withColumn("displays", F.col("_d0") + F.col("_d"))
           .withColumn("clicks", F.col("n") - F.col("displays")))
    return out.drop("_disp", "_n0", "_d0", "_n", "_d")


def _older(keys: Sequence[str], time: str, horizon: int | Mapping | None) -> Column:
    """Number of the key's rows at least one horizon before each time."""
    if horizon is None:
        return F.lit(0).cast("long")
    horizons = horizon if isinstance(horizon, Mapping) else {None: horizon}
    # The frame subtracts the horizon from the time, which must not leave the 64-bit range.
    in_order = Window.partitionBy(*keys).orderBy(F.greatest(F.col(time), F.lit(max(horizons.values()) - (1 << 63))))
    counts = [(value, F.sum("_cnt").over(in_order.rangeBetween(Window.unboundedPreceding, -int(h))))
              for value, h in horizons.items()]
    return F.coalesce(*[n if value is None else F.when(F.col(keys[0]) == value, n) for value, n in counts], F.lit(0))
