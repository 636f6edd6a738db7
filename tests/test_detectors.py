"""Detectors: hand-worked boundary cases and a randomized comparison with an
event-by-event model of the live job's timer rule."""

import random

import pytest
from pyspark.sql import functions as F

from clickguard.operators import counters, detectors as D
from tests.events import events


def positions(df):
    return sorted(r["seq"] + 1 for r in df.select("seq").collect())


def clicks_at(spark, times, key="k1"):
    return events(spark, [{"eventType": "click", "uid": key, "ip": key, "timestamp": t} for t in times])


@pytest.mark.parametrize("times,expected", [
    ([0], []),
    ([0, 1999], [2]),
    ([0, 2000], []),
    ([0, 0, 0], [2, 3]),
    ([0, 1500, 2500, 3000, 3600], [2, 4]),
    ([0, 1500, 3000, 4500, 6000], [2]),
])
def test_rapid_click_cases(spark, times, expected):
    # Times in milliseconds with a 2000 ms horizon.
    assert positions(D.rapid_click_alerts(clicks_at(spark, times), "uid", 2000)) == expected


def _ctr_case(spark, spec):
    rows = []
    for count, kind, t in spec:
        rows += [{"eventType": kind, "uid": "u", "ip": "a", "timestamp": t}] * count
    return events(spark, rows)


@pytest.mark.parametrize("spec,expected", [
    ([(9, "display", 0), (50, "click", 1)], []),
    ([(10, "display", 0), (1, "click", 1)], []),
    ([(10, "display", 0), (2, "click", 1), (1, "display", 2)], [12, 13]),
    ([(5, "click", 0), (10, "display", 1)], [15]),
    ([(10, "display", 0), (2, "view", 1)], [12]),
    ([(10, "display", 0), (2, "click", 3600000)], []),
    ([(1, "display", 0), (10, "display", 3599000), (2, "click", 3600500)], []),
])
def test_ctr_cases(spark, spec, expected):
    # Times in milliseconds with a one-hour horizon.
    got = D.ctr_alerts(_ctr_case(spark, spec), "uid", horizon_s=3600000)
    assert positions(got) == expected


def timer_model(rows, horizon):
    """Event-by-event reference: every event sets a timer; any due timer wipes the counters."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r)
    for key_rows in by_key.values():
        deadlines, n, disp = [], 0, 0
        for r in sorted(key_rows, key=lambda x: (x["t"], x["seq"])):
            if any(d <= r["t"] for d in deadlines):
                n, disp = 0, 0
                deadlines = [d for d in deadlines if d > r["t"]]
            n += 1
            disp += 1 if r["display"] else 0
            deadlines.append(r["t"] + horizon)
            out[r["seq"]] = (n, disp)
    return out


@pytest.mark.parametrize("horizon,seed", [(2, 1), (5, 2), (60, 3)])
def test_expiring_counters_match_model(spark, horizon, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(3000):
        # One hot key takes a third of the rows; times collide often.
        key = "hot" if rnd.random() < 0.33 else f"k{rnd.randint(0, 40)}"
        rows.append({"seq": seq, "key": key, "t": rnd.randint(0, 400), "display": rnd.random() < 0.7})
    df = spark.createDataFrame(rows, "seq long, key string, t long, display boolean")
    got = counters.expiring_counters(df, ["key"], "t", horizon, ["seq"], "display")
    actual = {r["seq"]: (r["n"], r["displays"]) for r in got.collect()}
    assert actual == timer_model(rows, horizon)


def test_never_expiring_counters(spark):
    df = spark.createDataFrame([(i, "k", i // 3, i % 2 == 0) for i in range(50)],
                               "seq long, key string, t long, display boolean")
    got = counters.expiring_counters(df, ["key"], "t", None, ["seq"], "display")
    for r in got.collect():
        assert r["n"] == r["seq"] + 1 and r["reset_no"] == 0
        assert r["displays"] == r["seq"] // 2 + 1


def test_several_horizons_equal_one_at_a_time(spark):
    rnd = random.Random(4)
    rows = [(seq, rnd.choice(["hot", "hot", "a", "b"]), rnd.randint(0, 300), rnd.choice([True, False, None])) for seq in range(1000)]
    df = spark.createDataFrame(rows + rows[:50], "seq long, key string, t long, display boolean")
    columns = ["seq", "t", "reset_no", "n", "displays", "clicks"]
    together = counters.expiring_counters(df, ["key"], "t", [5, 60], ["seq"], "display")
    for horizon in (5, 60):
        alone = counters.expiring_counters(df, ["key"], "t", horizon, ["seq"], "display")
        found = together.where(F.col("horizon") == horizon)
        assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, alone.select(columns).collect()))


def test_events_are_sorted_once_for_rank_and_join(spark):
    df = spark.createDataFrame([(1, "k", 0, True)], "seq long, key string, t long, display boolean")
    counted = counters.expiring_counters(df.hint("merge"), ["key"], "t", 60, ["seq"], "display")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("row_number()")  # the plan is printed from its last step


def test_threshold_sweep_skips_null_keys_and_counts_repeated_events(spark):
    # made up for the test: ten displays and two clicks at once, with a null address, and one event without a time
    rows = [{"seq": n, "eventType": "display" if n < 10 else "click", "uid": "u", "timestamp": 5} for n in range(12)]
    sweep = D.ctr_threshold_sweep(events(spark, rows + rows[-1:] + [{"seq": 12, "eventType": "click", "uid": "u"}]))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sweep.collect()}
    assert len(found) == 24
    assert {k: v for k, v in found.items() if v != (0, 0)} == {("uid", h, 10, 10): (2, 1) for h in (60, 3600)} | {("uid", h, 10, 20): (1, 1) for h in (60, 3600)}


def test_gap_rule_differs_from_timer_rule(spark):
    df = clicks_at(spark, [0, 1, 2, 3, 4])
    assert positions(D.rapid_click_gap_alerts(df, "uid", 2)) == [2, 3, 4, 5]
    assert positions(D.rapid_click_alerts(df, "uid", 2)) == [2]


def test_fraud_alerts_equal_single_detectors(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(2000):
        kind = rnd.choice(["display"] * 6 + ["click", "click", "Click", None])
        rows.append({"eventType": kind, "uid": f"u{rnd.randint(0, 30)}", "ip": f"10.0.0.{rnd.randint(0, 9)}",
                     "timestamp": rnd.randint(0, 9000), "topic": rnd.choice(["clicks", "displays"])})
    df = events(spark, rows)
    both = D.fraud_alerts(df)
    for kt in ("ip", "uid"):
        ctr = {r["seq"] for r in D.ctr_alerts(df, kt).collect()}
        rapid = {r["seq"] for r in D.rapid_click_alerts(df.where(F.col("topic") == "clicks"), kt).collect()}
        assert ctr == {r["seq"] for r in both.where(f"detector = 'ctr' AND key_type = '{kt}'").collect()}
        assert rapid == {r["seq"] for r in both.where(
            f"detector = 'rapid_click' AND key_type = '{kt}'").collect()}


def test_null_keys_and_times_are_ignored(spark):
    df = events(spark, [{"eventType": "click", "uid": None, "timestamp": 0},
                        {"eventType": "click", "uid": None, "timestamp": 0},
                        {"eventType": "click", "uid": "u", "timestamp": None},
                        {"eventType": "click", "uid": "u", "timestamp": None}])
    assert D.rapid_click_alerts(df, "uid").count() == 0


def test_lifetime_rates(spark):
    rows = [{"eventType": "display", "uid": "u", "timestamp": i} for i in range(12)]
    rows += [{"eventType": "click", "uid": "u", "timestamp": 20 + i} for i in range(2)]
    got = D.lifetime_ctr(events(spark, rows)).orderBy("seq").collect()
    assert [r["rate"] for r in got] == [1 / 12, 2 / 12]
    one_short = D.lifetime_ctr(events(spark, rows), zero_based=True).orderBy("seq").collect()
    assert [r["rate"] for r in one_short] == [0 / 11, 1 / 11]


def test_small_then_large(spark):
    df = spark.createDataFrame([(i, "acct-1", i * 1000, a) for i, a in enumerate([0.5, 600.0, 0.5, 20.0, 600.0])],
                               "attempt_id long, account_id string, ts_ms long, amount double")
    got = D.small_then_large_alerts(df, bucket_ms=2500).collect()
    assert [(r["attempt_id"], r["small_attempt_id"]) for r in got] == [(1, 0)]


def test_small_then_large_boundaries(spark):
    rows = [(0, "a", 0, 1.0), (1, "a", 10, 600.0),       # exactly 1.0 is not small
            (2, "b", 0, 0.5), (3, "b", 60000, 600.0),    # exactly one minute apart
            (4, "c", 0, -5.0), (5, "c", 5, 500.0),       # exactly 500 is not large
            (6, "d", 0, -5.0), (7, "d", 5, None), (8, "d", 6, 900.0),  # null still precedes
            (9, "e", 0, -5.0), (10, "e", 59999, 501.0)]
    df = spark.createDataFrame(rows, "attempt_id long, account_id string, ts_ms long, amount double")
    got = D.small_then_large_alerts(df, bucket_ms=7).collect()
    assert [r["attempt_id"] for r in got] == [10]
