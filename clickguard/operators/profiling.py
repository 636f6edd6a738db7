"""Traffic profiling: counts, distinct counts, distributions, per-second views,
histograms, column summaries and ranks.

Every aggregate runs as a partial (map-side) aggregation followed by one
shuffle on its grouping keys, so hot keys are pre-combined before they move.
Exact distinct counts per key shuffle on (key, value) first and only partial
counts on the key. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.events import is_type
from clickguard.operators.ordering import global_rank


def count_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-null key: its rows and the non-null count of each column as ``n_<col>``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns]))


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with null counted as one extra value when present."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def approx_distinct(c: str, lg_k: int = 12) -> Column:
    """Estimated distinct non-null values: a mergeable HLL sketch (DataSketches).

    Small sets are kept as exact hash lists, so small groups are counted
    exactly; large ones have a relative standard error of about 1.04 / 2**(lg_k/2).
    The sketch skips empty strings, so every value gets a one-character
    prefix first (null stays null and is not counted).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), lg_k))


def distinct_counts(events: DataFrame, types: Sequence[str] = ("click", "display"),
                    columns: Sequence[tuple[str, str]] = (("impressions", "impressionId"),
                                                          ("ips", "ip"), ("uids", "uid")),
                    approx_lg_k: int | None = None) -> DataFrame:
    """One row per event type: rows and distinct values of each column.

    Null counts as one extra value. With ``approx_lg_k`` the distinct counts
    are HLL sketch estimates of that size.
    """
    def distinct(c: str) -> Column:
        if approx_lg_k is None:
            return _distinct_with_null(c)
        return approx_distinct(c, approx_lg_k) + F.max(F.col(c).isNull().cast("int"))

    spark = events.sparkSession
    labels = spark.createDataFrame([(t,) for t in types], "event_type string")
    counted = (events.where(F.col("eventType").isin(*types))
               .groupBy(F.col("eventType").alias("event_type"))
               .agg(F.count(F.lit(1)).alias("rows"), *[distinct(c).alias(n) for n, c in columns]))
    zero = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["rows", *[n for n, _ in columns]]]
    return labels.join(F.broadcast(counted), "event_type", "left").select("event_type", *zero)


def count_distribution(df: DataFrame, key: str, column: str, distinct: bool = False) -> DataFrame:
    """How many non-null keys have exactly n (distinct) non-null values of ``column``."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        (F.count_distinct(column) if distinct else F.count(column)).alias("n"))
    return per_key.groupBy("n").agg(F.count(F.lit(1)).alias("n_keys"))


def per_second(df: DataFrame, columns: Sequence[tuple[str, str]], distinct: bool,
               approx_lg_k: int | None = None) -> DataFrame:
    """Per timestamp value: (distinct) non-null counts of columns, named as given.

    With ``approx_lg_k`` distinct counts are HLL sketch estimates, which merge
    map-side instead of shuffling every distinct value.
    """
    def agg(c: str) -> Column:
        if not distinct:
            return F.count(c)
        if approx_lg_k is not None:
            return approx_distinct(c, approx_lg_k)
        return F.count_distinct(c)

    rows = df.where(F.col("timestamp").isNotNull())
    aggs = [agg(c).alias(n) for n, c in columns]
    if not distinct:
        aggs = [F.count(F.lit(1)).alias("rows"), *aggs]
    return rows.groupBy(F.col("timestamp").alias("second")).agg(*aggs)


def same_second_repeats(df: DataFrame, column: str) -> DataFrame:
    """Seconds whose non-null rows outnumber their distinct non-null values."""
    rows = df.where(F.col("timestamp").isNotNull())
    ratio = F.try_divide(F.count(column).cast("double"), F.count_distinct(column).cast("double"))
    return (rows.groupBy(F.col("timestamp").alias("second")).agg(ratio.alias("ratio"))
            .where(F.col("ratio") > 1))


def events_at_second(events: DataFrame, second: Column | None = None) -> DataFrame:
    """All events of one second; by default the second with the most click rows.

    The busiest second is a one-row aggregate (ties to the earliest), so the
    final filter joins against a single broadcast row.
    """
    if second is None:
        busiest = (events.where(is_type("click") & F.col("timestamp").isNotNull())
                   .groupBy("timestamp").agg(F.count(F.lit(1)).alias("_n"))
                   .orderBy(F.desc("_n"), "timestamp").limit(1)
                   .select(F.col("timestamp").alias("_second")))
        return events.join(F.broadcast(busiest), F.col("timestamp") == F.col("_second")).drop("_second")
    return events.where(F.col("timestamp") == second)


def duplicate_deliveries(events: DataFrame, fields: Sequence[str] = ("topic", "eventType", "uid",
                                                                     "timestamp", "ip", "impressionId")) -> DataFrame:
    """Groups of identical records (null equal to null) seen at least twice."""
    return (events.groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("copies") >= 2))


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from min to max, the maximum in the last bin.

    A constant column is widened by 0.5 each way. Every bin 0..bins-1 is
    returned, empty ones with n = 0; no rows when there are no values. The
    bounds are a one-row global aggregate broadcast to the values.
    """
    spark = values.sparkSession
    x = F.col(column).cast("double")
    vals = values.select(x.alias("_x")).where(F.col("_x").isNotNull())
    bounds = vals.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0")).where(
        F.col("_lo0").isNotNull())
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                           F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    b = F.least(F.floor((F.col("_x") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))),
                F.lit(bins - 1)).cast("int")
    counts = (vals.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("_lo") + F.col("bin") * width + width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def rank_by_count(df: DataFrame, key: str = "uid", count_name: str = "clicks") -> DataFrame:
    """Rows per non-null key, ranked 1..N by count descending then key ascending."""
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return global_rank(counted, [F.desc(count_name), F.asc(key)], "rank")


def describe_columns(events: DataFrame, types: Sequence[str] = ("click", "display"),
                     columns: Sequence[str] = ("uid", "ip", "impressionId", "timestamp"),
                     time_column: str = "timestamp") -> DataFrame:
    """Per event type and column: count, distinct, most frequent value and its count.

    ``top`` ties go to the smallest value (numeric order for numbers, binary
    order for strings). ``first``/``last`` bound the time column only. The
    columns are unpivoted, counted per value, then folded per column: two
    shuffles, both after partial aggregation.
    """
    spark = events.sparkSession
    numeric = {f.name for f in events.schema.fields if f.dataType.typeName() in ("long", "integer")}
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                      (F.col(c).cast("long") if c in numeric else F.lit(None).cast("long")).alias("num"))
             for c in columns]
    long = (events.where(F.col("eventType").isin(*types))
            .select(F.col("eventType").alias("event_type"), F.explode(F.array(*cells)).alias("_c"))
            .select("event_type", "_c.column", "_c.value", "_c.num")
            .where(F.col("value").isNotNull()))
    freq = long.groupBy("event_type", "column", "value", "num").agg(F.count(F.lit(1)).alias("_f"))
    top_key = F.struct((-F.col("_f")).alias("f"), F.col("num"), F.col("value"))
    summary = freq.groupBy("event_type", "column").agg(
        F.sum("_f").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", top_key).alias("top"), F.max("_f").alias("freq"),
        F.min("num").alias("first"), F.max("num").alias("last"))
    grid = (spark.createDataFrame([(t, c) for t in types for c in columns], "event_type string, column string"))
    is_time = F.col("column") == time_column
    return grid.join(F.broadcast(summary), ["event_type", "column"], "left").select(
        "event_type", "column", F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).alias("unique"), "top", "freq",
        F.when(is_time, F.col("first")).alias("first"), F.when(is_time, F.col("last")).alias("last"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column: name, Spark SQL type, non-null rows and all rows (one aggregate)."""
    spark = df.sparkSession
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    types = spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(df.dtypes)],
                                  "pos int, column string, type string")
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f"_nn{i}").alias("non_null")) for i in range(len(df.columns))
    ])).alias("_s")).select("_rows", "_s.pos", "_s.non_null")
    return types.join(stacked, "pos").orderBy("pos").select(
        "column", "type", "non_null", F.col("_rows").alias("rows"))


def exact_quantiles(values: DataFrame, column: str, probabilities: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Linear-interpolation quantiles at 0-based position (n - 1) * q, in one row.

    Equal values are counted first, so a value that many rows share takes one
    row from then on. The distinct values are sorted across tasks, and the
    positions that each covers come from sums over blocks of them.
    """
    vals = values.select(F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counted = global_rank(vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_c")), [F.asc("_x")], "_order")
    counted = counted.withColumn("_block", F.shiftright(F.col("_order") - 1, 16))
    blocks = counted.groupBy("_block").agg(F.sum("_c").alias("_in_block"))
    blocks = blocks.select("_block", (F.sum("_in_block").over(Window.orderBy("_block")) - F.col("_in_block")).alias("_before"),
                           F.sum("_in_block").over(Window.partitionBy()).alias("_n"))
    last = F.col("_before") + F.sum("_c").over(Window.partitionBy("_block").orderBy("_order")) - 1
    covered = counted.join(blocks, "_block").withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_c") + 1)
    aggs = []
    for i, q in enumerate(probabilities):
        position = (F.col("_n") - 1) * F.lit(q)
        for name, at in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            aggs.append(F.max(F.when(at.between(F.col("_first"), F.col("_last")), F.col("_x"))).alias(f"_{name}{i}"))
        aggs.append(F.first(position - F.floor(position)).alias(f"_f{i}"))
    got = covered.agg(*aggs)
    return got.select(*[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
                        for i, nm in enumerate(names)])


def summary_stats(values: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, linear-interpolation quartiles and max in one row."""
    x = F.col(column)
    moments = values.agg(F.count(x).alias("count"), F.avg(x).alias("mean"),
                         F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = exact_quantiles(values, column, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return moments.crossJoin(quartiles).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quantiles(values: DataFrame, column: str,
                     probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and Greenwald-Khanna percentiles (rank error <= count / accuracy)."""
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    q = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    return values.agg(F.count(column).alias("count"), q.alias("_q")).select(
        "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hot_key_share(events: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Per UTC day and key column: non-null rows, the busiest key (ties to the smallest) and its share.

    Rows are counted per (day, column, key) with map-side combining, then
    folded per (day, column); neither step groups a hot key's rows in one task.
    """
    from clickguard.functions.events import utc_day

    cells = [F.struct(F.lit(c).alias("key_type"), F.col(c).cast("string").alias("key")) for c in key_columns]
    long = (events.where(F.col("timestamp").isNotNull())
            .select(utc_day("timestamp").alias("day"), F.explode(F.array(*cells)).alias("_c"))
            .select("day", "_c.key_type", "_c.key").where(F.col("key").isNotNull()))
    per_key = long.groupBy("day", "key_type", "key").agg(F.count(F.lit(1)).alias("_n"))
    top = F.struct((-F.col("_n")).alias("n"), F.col("key"))
    return (per_key.groupBy("day", "key_type")
            .agg(F.sum("_n").alias("rows"), F.min_by("key", top).alias("top_key"),
                 F.max("_n").alias("top_rows"))
            .withColumn("share", F.col("top_rows") / F.col("rows")))
