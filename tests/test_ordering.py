"""Skew-safe ordering helpers against brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from clickguard.operators.ordering import global_rank, previous_row, running_max_before


def test_previous_row_across_buckets(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot", "hot", "a", "b"]), rnd.randint(0, 500), rnd.random()) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, k string, t long, v double")
    got = previous_row(df, ["k"], "t", "id", ["v"], bucket=37).select(
        "id", F.col("_prev.id").alias("pid")).collect()
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["pid"] = pdf.groupby("k")["id"].shift(1)
    expected = {r.id: (None if pd.isna(r.pid) else int(r.pid)) for r in pdf.itertuples()}
    assert {r["id"]: r["pid"] for r in got} == expected


def test_running_max_before_blocks(spark):
    rnd = random.Random(4)
    rows = [((c << 40) + i, rnd.randint(0, 1000)) for c in (0, 1) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, ts long").withColumn("c", F.shiftright("seq", 40))
    got = {r["seq"]: r["_max_before"] for r in running_max_before(df, ["c"], "seq", "ts", block_bits=5).collect()}
    best = {}
    for seq, ts in sorted(rows):
        c = seq >> 40
        assert got[seq] == best.get(c)
        best[c] = max(best.get(c, ts), ts)


def test_global_rank_is_a_permutation(spark):
    rnd = random.Random(5)
    rows = [(f"u{i:04d}", rnd.randint(1, 20)) for i in range(1500)]
    df = spark.createDataFrame(rows, "uid string, clicks long").repartition(7)
    got = global_rank(df, [F.desc("clicks"), F.asc("uid")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["uid"]) for r in got) == [(i + 1, u) for i, (u, _) in enumerate(expected)]
