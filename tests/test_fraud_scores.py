"""Fraud scores: listed users rank high, and no label reaches its own score."""

import random

from clickguard.operators.fraud_scores import fraud_scores
from tests.events import events


def _rank(rows):
    listed = [r.score for r in rows if r.listed]
    rest = [r.score for r in rows if not r.listed]
    return sum((a > b) + (a == b) / 2 for a in listed for b in rest) / (len(listed) * len(rest))


def test_listed_users_rank_high_and_labels_do_not_leak(spark):
    rng = random.Random(6)  # made up for the test: robots click on every second display, others hardly ever
    rows = []
    for u in range(600):
        robot = u < 120
        for _ in range(rng.randint(20, 40) if robot else rng.randint(1, 20)):
            click = rng.random() < (0.4 if robot else 0.05)
            rows.append({"eventType": "click" if click else "display", "uid": f"u{u}", "timestamp": rng.randrange(90000), "ip": f"a{u}"})
    df = events(spark, [*rows, {"uid": None, "eventType": "click"}, {"uid": "", "eventType": None}])
    names = [f"u{u}" for u in range(100)] + ["u5", "U7", "not seen"]
    found = {r.uid: r for r in fraud_scores(df, spark.createDataFrame([(n,) for n in names], "uid string")).collect()}
    assert len(found) == 601 and sum(r.listed for r in found.values()) == 100
    assert all(0 <= r.score <= 1 for r in found.values()) and _rank(found.values()) > 0.9
    without = {r.uid: r for r in fraud_scores(df, spark.createDataFrame([(n,) for n in names if n != "u5"], "uid string")).collect()}
    fold = found["u5"].fold
    assert not without["u5"].listed
    assert all(without[u].score == r.score for u, r in found.items() if r.fold == fold)
    assert any(without[u].score != r.score for u, r in found.items() if r.fold != fold)


def test_no_labels_give_no_score(spark):
    df = events(spark, [{"eventType": "click", "uid": u} for u in "abc"])
    assert {r.score for r in fraud_scores(df, spark.createDataFrame([], "uid string")).collect()} == {None}
