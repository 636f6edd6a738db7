"""Near copies by SimHash against fingerprints and links worked out one by one."""

import random

import numpy as np
import pytest
import xxhash

from clickguard.llm import simhash


def by_hand(text):
    words = (text or "").lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes):
    """The smallest index that each code reaches over steps of two bits at most."""
    group = list(range(len(codes)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 2:
                group[max(top(i), top(j))] = min(top(i), top(j))
    return [top(i) for i in range(len(codes))]


def test_documents_match_the_count_by_hand(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "dél", "x", "y"]
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c a b c a b c", "z " * 40000]
    for _ in range(30):
        base = [rng.choice(words) + str(rng.randint(0, 50)) for _ in range(200)]
        texts += [" ".join(base), " ".join([*base[:-1], "other"]), " ".join(base)]
    df = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(texts)], "doc_id long, text string, part string, component_id int")
    rows = {r.doc_id: r for r in simhash.join_near_copies(df).collect()}
    codes = [by_hand(t) for t in texts]
    assert [rows[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == codes
    assert [rows[i].component_id for i in range(len(texts))] == components(codes)
    assert rows[3].part == "kept" and rows[0].component_id == rows[1].component_id == 0


def test_empty_table(spark):
    assert simhash.join_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", [(simhash.LIST, simhash.FEW), (6, 2)], ids=["short lists", "crowded values"])
def test_links_keep_every_component(spark, monkeypatch, size):
    """Clouds of fingerprints around a few centres, dense enough for each way to compare them."""
    monkeypatch.setattr(simhash, "LIST", size[0])
    monkeypatch.setattr(simhash, "FEW", size[1])
    rng = random.Random(7)
    codes = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        codes |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(90)}
    codes |= {rng.getrandbits(64) for _ in range(200)}
    codes = sorted(codes, key=lambda c: c - (c >> 63 << 64))
    signed = [c - (c >> 63 << 64) for c in codes]
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(c, c) for c in signed] == [signed[i] for i in components(codes)]


def test_thresholds_avoid_long_lists_and_miss_nothing():
    masks = [(1 << 22) - 1, (1 << 43) - (1 << 22), (1 << 64) - (1 << 43)]
    full = simhash._Lists(np.array([5], np.uint64), np.array([60]))
    none = simhash._Lists(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    codes = np.array([5, 6], np.uint64)
    thresholds = simhash.choose_thresholds(codes, masks, [full, none, none])
    assert thresholds.tolist() == [[-1, 1, 0], [0, 0, 0]] or thresholds.tolist() == [[-1, 0, 1], [0, 0, 0]]
    assert (thresholds + 1).sum(axis=1).tolist() == [3, 3]
