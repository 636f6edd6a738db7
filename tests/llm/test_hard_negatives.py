"""Mined negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import hard_negatives
from clickguard.llm.hard_negatives import Tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def by_hand(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, a, label in rows:
        if is_anchor(i):
            scored = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, b, other in rows if j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(-n, k) for n, k, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                found += [(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(found)


def clustered(rng, n, width=6):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(8)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, 0.05) for x in centre], rng.randrange(3), "other"))
    return rows


@pytest.mark.parametrize("sizes", [(4096, 128, 1 << 26), (64, 4, 2000)], ids=["one block", "many trees and blocks"])
def test_mined_rows_match_a_full_comparison(spark, monkeypatch, sizes):
    for name, value in zip(("TREE", "LEAF", "QUERY_BYTES"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = clustered(random.Random(2), 400)
    rows[7] = (7, None, 1, None)
    rows[10] = (10, [float("nan")] * 6, 1, None)
    rows[11] = (11, [None, 1.0, 1.0, 1.0, 1.0, 1.0], 1, None)
    rows[12] = (12, [0.0] * 6, None, None)
    rows[20] = (20, [0.0] * 6, 1, None)
    rows[21] = (21, rows[30][1][:3], 1, None)
    for i in range(100, 160):  # repeated vectors, whose scores tie
        rows[i] = (i, rows[99][1], i % 3, None)
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert found == by_hand(rows, lambda i: i % 10 == 0) and found
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []


def test_bounds_hold_and_clusters_are_told_apart():
    rows = np.array([v for _, v, _, _ in clustered(random.Random(3), 2000)])
    tree = Tree(np.arange(len(rows)), np.zeros(len(rows), np.int64), rows)
    queries = rows[:50]
    assert len(tree.nodes) > 8
    for node in tree.nodes:
        if node.children:
            least, most = tree.bounds(node.children, queries, np.sqrt((queries ** 2).sum(axis=1)))
            for i, child in enumerate(node.children):
                score = queries @ tree.vectors[tree.nodes[child].first:tree.nodes[child].last].T
                assert (score.min(axis=1) >= least[:, i]).all() and (score.max(axis=1) <= most[:, i]).all()
    leaves = sorted((n.first, n.last) for n in tree.nodes if not n.children)
    assert [a for a, _ in leaves] == [0, *(b for _, b in leaves[:-1])] and leaves[-1][1] == len(rows)
