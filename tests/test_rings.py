"""Rings against union-find, and links over long chains. All ids are made up for the tests."""

import random

from clickguard.operators.rings import rings
from tests.events import events


def by_hand(rows):
    group = {}

    def top(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    linked = {r["seq"]: r for r in rows if r["uid"] not in (None, "", "unknown") and r["ip"] not in (None, "", "unknown")}
    for r in linked.values():
        group[top(("uid", r["uid"]))] = top(("ip", r["ip"]))
    found = {}
    for x in list(group):
        found.setdefault(top(x), []).append(x)
    out = []
    for ring, members in found.items():
        seqs = [s for s, r in linked.items() if top(("uid", r["uid"])) == ring]
        kinds = [kind for kind, _ in members]
        out += [(*m, min(seqs), kinds.count("uid"), kinds.count("ip"), len(seqs)) for m in members]
    return sorted(out)


def test_rings_match_union_find(spark):
    rng = random.Random(4)
    rows = [{"seq": i, "uid": f"u{i // 2}", "ip": f"a{(i + 1) // 2}"} for i in range(300)]  # one chain of 300 links
    rows += [{"seq": i, "uid": f"v{rng.randrange(60)}", "ip": f"b{rng.randrange(60)}"} for i in range(1000, 1040)]
    rows += [{"seq": 2000 + i, "uid": f"w{i}", "ip": "198.51.100.1"} for i in range(50)]
    rows += [{"seq": 3000 + i, "uid": u, "ip": p} for i, (u, p) in enumerate(
        [(None, "c"), ("x", None), ("", "c"), ("x", "unknown"), ("same", "same"), ("same ", "Same")])]
    rows += rows[:3]
    rng.shuffle(rows)
    df = events(spark, rows)
    assert sorted(tuple(r) for r in rings(df).collect()) == by_hand(rows)
    assert rings(df.limit(0)).collect() == []


def test_events_are_worked_out_once(spark, tmp_path):
    """The result is built from the stored pairs of user and address and not from the events again."""
    path = f"{tmp_path}/events"
    events(spark, [{"uid": "a", "ip": "1"}, {"uid": "b", "ip": "1"}]).write.parquet(path)
    found = rings(spark.read.parquet(path))
    assert found.count() == 3
    assert not [f for f in found.inputFiles() if path in f]
