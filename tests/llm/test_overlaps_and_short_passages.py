"""Overlapping licence matches, short benchmark passages, unlabelled corpora and clashing columns. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from clickguard.llm import decontamination, license_scan, quality_rules, similar_sets


def resolve(found):
    """Matches (start, end, rule) from left to right."""
    kept = []
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end, rule))
        elif end > kept[-1][1] and rule < kept[-1][2]:
            kept[-1] = (start, end, rule)
    return sorted({f"r{r}" for *_, r in kept}), sum(e - s for s, e, _ in kept)


def test_overlaps_are_resolved_by_rule(spark):
    rng = random.Random(1)
    rows = [[(s, s + rng.randint(1, 12), rng.randrange(9)) for s in (rng.randrange(60) for _ in range(rng.randrange(12)))] for _ in range(200)]
    df = spark.createDataFrame([(i, [(s, -e, r, f"r{r}") for s, e, r in sorted(found, key=lambda f: (f[0], -f[1], f[2]))]) for i, found in enumerate(rows)],
                               "id int, found array<struct<start:int,past:int,number:int,label:string>>")
    got = df.select("id", license_scan._resolved(F.col("found")).alias("r")).orderBy("id").collect()
    assert [(sorted(r.r.labels), r.r.covered) for r in got] == [resolve(found) for found in rows]


def test_a_version_replaces_the_name_before_it(spark):
    df = spark.createDataFrame([("Licensed under the Apache License, Version 2.0 (the License)",)], "text string")
    assert license_scan.scan_licenses(df).first().labels == "apache-2.0"
    assert license_scan.scan_licenses(df.limit(0)).collect() == []


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_short_passages_may_have_a_tenth_of_edits(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz "
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (8, 10, 14, 15, 19, 23, 30, 38, 45, 90)]
    texts = []
    for p in passages:
        for edits in range(len(p) // 10 + 3):
            changed = list(p)
            for at in rng.sample(range(len(p)), edits):
                changed[at] = rng.choice(["", "#", changed[at] + "#"])
            texts.append("".join(rng.choice(letters) for _ in range(40)) + "".join(changed) + "".join(rng.choice(letters) for _ in range(40)))
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                       spark.createDataFrame(list(enumerate(passages)), "item_id int, text string"))
    got = {(r.doc_id, int(x.item_id)) for r in found.collect() for x in r.leaks}
    assert got == {(d, i) for d, t in enumerate(texts) for i, p in enumerate(passages) if fewest_edits(p, t) <= len(p) // 10}


def test_unlabelled_documents_stay(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.with_language(spark, df, "").collect()) == [1, 4]


def test_columns_may_be_named_like_inner_ones(spark):
    words = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, words, "x", "y", 1, 2, 3), (2, words, "x", "y", 1, 2, 3)],
                               "doc_id long, text string, lang string, source string, component int, node int, scale int")
    assert {(r.component, r.node, r.component_id) for r in similar_sets.join_similar(df).collect()} == {(1, 2, 1)}
    assert [r.scale for r in quality_rules.apply_quality_rules(df).collect()] == [3, 3]
