"""Answers from daily summaries against exact ones, within the stated errors."""

import bisect
import random
from collections import defaultdict

import pytest

from clickguard.operators.summaries import daily_rates, daily_users, rate_drift, user_overlap
from clickguard.plans import analysis
from tests.events import events
from tests.frames import duck

DAY = 86400


def exact_overlap(rows):
    seen = defaultdict(lambda: defaultdict(set))
    for uid, time, kind in rows:
        if uid is not None and time is not None and kind in ("display", "click"):
            seen[time // DAY][kind].add(uid)
    out = {}
    for last in seen:
        for days in (1, 7):
            shown, clicked = (set().union(*(seen[d][k] for d in range(last - days + 1, last + 1) if d in seen)) for k in ("display", "click"))
            out[last, days] = (len(shown | clicked), len(shown), len(clicked), len(shown - clicked))
    return out


def exact_rates(rows):
    counts = defaultdict(lambda: [0, 0])
    for uid, time, kind in rows:
        if uid is not None and time is not None and kind in ("display", "click"):
            counts[time // DAY, uid][kind == "click"] += 1
    days = defaultdict(list)
    for (day, _), (displays, clicks) in counts.items():
        if displays:
            days[day].append(clicks / displays)
    return {d: sorted(v) for d, v in days.items()}


def check(rows, overlap, drift):
    exact = exact_overlap(rows)
    assert {(r.last_day, r.days) for r in overlap} == set(exact) and len(overlap) == len(exact)
    for r in overlap:
        n, *numbers = exact[r.last_day, r.days]
        assert all(abs(a - b) <= 0.02 * n for a, b in zip((r.shown, r.clicked, r.never_clicked), numbers))

    rates = exact_rates(rows)
    assert {r.day for r in drift} == set(rates) and len(drift) == len(rates)

    def is_p90(value, values):
        first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
        return first <= last and first - 0.01 * len(values) - 1 <= 0.9 * len(values) <= last + 0.01 * len(values) + 1

    for r in drift:
        day, base = rates[r.day], sorted(x for d in range(r.day - 7, r.day) for x in rates.get(d, []))
        assert (r.users, r.base_users) == (len(day), len(base)) and is_p90(r.p90, day)
        if not base:
            assert r.drift is None and r.base_p90 is None
            continue
        apart = max(abs(bisect.bisect_right(day, x) / len(day) - bisect.bisect_right(base, x) / len(base)) for x in {*day, *base})
        assert is_p90(r.base_p90, base) and abs(r.drift - apart) <= 0.02


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_archive(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [tuple(None if x != x else x for x in r) for r in duck(
        data_dir, "SELECT uid, timestamp, eventType FROM ad_events WHERE timestamp IS NOT NULL").itertuples(index=False, name=None)]
    check(rows, analysis.user_overlap_by_period(spark, data_dir).collect(), analysis.rate_drift_by_day(spark, data_dir).collect())


def test_many_users_and_gaps_between_days(spark):
    """More values than a sketch keeps, an empty user id, days without input and times before 1970."""
    rng = random.Random(9)
    rows = [(f"u{rng.randrange(9000)}", d * DAY + rng.randrange(DAY), "click" if rng.random() < 0.1 + 0.05 * i else "display")
            for i, d in enumerate([-3, 0, 1, 5, 20]) for _ in range(15000)]
    rows += [("", 5, "display"), ("", 5, "view"), (None, 5, "click"), ("x", None, "click")]
    df = events(spark, [{"uid": u, "timestamp": t, "eventType": k} for u, t, k in rows])
    check(rows, user_overlap(daily_users(df)).collect(), rate_drift(daily_rates(df)).collect())
    assert user_overlap(daily_users(df.limit(0))).collect() == rate_drift(daily_rates(df.limit(0))).collect() == []
