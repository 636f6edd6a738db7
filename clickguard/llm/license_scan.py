"""Licence notices in whole texts, found by ordered signature rules.

Only the rules whose keyword a text holds are searched for in it. Matches are taken from
left to right: one that lies inside the last kept gives way, and of two that overlap the
earlier rule stays. All of it is Spark SQL expressions on each row: nothing is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.license_rules import license_rules

#: What stands between words: everything in ASCII but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that every scan reports, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _keywords() -> list[str]:
    """A word of every rule and phrase: a text without any of them holds none."""
    return sorted({r.keyword for r in license_rules()} | {"cc", "general", "reserved"})


def _detections(words: Column, present: Column) -> Column:
    """Matches of all rules: start and end (characters), rule number and label, in order of start."""
    by_keyword: dict[str, list[Column]] = {}
    for i, r in enumerate(license_rules()):
        by_keyword.setdefault(r.keyword, []).append(
            F.struct(F.lit(i).alias("number"), F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern")))
    groups = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*rules).alias("rules")) for k, rules in by_keyword.items()])

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        parts = F.arrays_zip(F.split(words, rule["pattern"], -1).alias("gap"), found.alias("match"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,past:int,number:int,label:string>>").alias("found"))
        return F.aggregate(parts, start, lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
            F.when(part["match"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"),
                (-done["at"] - F.length(part["gap"]) - F.length(part["match"])).alias("past"),
                rule["number"].alias("number"), rule["label"].alias("label"))))).alias("found")), lambda done: done["found"])

    likely = F.filter(groups, lambda g: F.array_contains(present, g["keyword"]))
    return F.array_sort(F.flatten(F.transform(F.flatten(F.transform(likely, lambda g: g["rules"])), places)))


def _resolved(detections: Column) -> Column:
    """Labels left after suppression, and the characters that they cover."""
    last = F.struct(F.lit(0).alias("start"), F.lit(0).alias("past"), F.lit(-1).alias("number"), F.lit(None).cast("string").alias("label"))
    start = F.struct(last.alias("last"), F.lit(0).alias("covered"), F.array().cast("array<string>").alias("labels"))

    def kept(done: Column) -> tuple[Column, Column]:
        """Covered characters and labels with those of the last match, which no other can replace any more."""
        return ((done["covered"] - done["last"]["past"] - done["last"]["start"]).alias("covered"),
                F.array_union(done["labels"], F.array_compact(F.array(done["last"]["label"]))).alias("labels"))

    def step(done: Column, found: Column) -> Column:
        last, end = done["last"], -done["last"]["past"]
        replaces = (-found["past"] > end) & (found["number"] < last["number"])
        return (F.when(found["start"] >= end, F.struct(found.alias("last"), *kept(done)))
                .when(replaces, F.struct(found.alias("last"), done["covered"], done["labels"])).otherwise(done))

    return F.aggregate(detections, start, step, lambda done: F.struct(*reversed(kept(done))))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licence findings of each whole text.

    ``n_words``; ``n_base``, the places where the words of one of ``PHRASES`` follow
    each other, with the first and last word where one starts (from 0, else null);
    ``base_labels`` of those phrases; ``labels``, which adds those of all rules (both
    distinct, sorted and joined by commas); and ``score``, the share of the text that
    notices cover. Letter case counts for nothing in A-Z only. A null text counts as
    empty: no words, no labels, score 0. Columns already named like the new ones are
    replaced; repeated rows are scanned each on its own.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_split", F.array_remove(F.split(F.lower(raw), _BETWEEN, -1), ""))
    docs = docs.withColumn("_present", F.array_intersect(F.array(*map(F.lit, _keywords())), F.col("_split"))).withColumns({
        "n_words": F.size("_split").cast("long"),
        # each word with a space on both sides, so that neighbours share none
        "_words": F.when(F.size("_present") > 0, F.concat(F.lit(" "), F.array_join("_split", "  "), F.lit(" "))),
    })
    words = F.col("_words")
    marks = {p: F.lit("".join(f" {w} " for w in p.split())) for p in PHRASES}
    places = {p: ((F.length(words) - F.length(F.replace(words, m, F.lit("")))) / F.length(m)).cast("long") for p, m in marks.items()}
    first = {p: F.when(places[p] > 0, _spaces(F.substring_index(words, _text(p), 1)) / 2) for p in marks}
    last = {p: F.when(places[p] > 0, F.col("n_words") - _spaces(F.substring_index(words, _text(p), -1)) / 2 - len(p.split()))
            for p in marks}
    base = F.array_compact(F.array(*[F.when(places[p] > 0, F.lit(label)) for p, label in PHRASES.items()]))
    docs = docs.withColumns({
        "n_base": F.coalesce(sum(places.values(), F.lit(0)), F.lit(0)).cast("long"),
        "first_word": F.least(*first.values()).cast("long"),
        "last_word": F.greatest(*last.values()).cast("long"),
        "_base": F.coalesce(base, F.array().cast("array<string>")),
        "_found": F.when(words.isNotNull(), _resolved(_detections(words, F.col("_present")))),
    })
    labels = F.array_union("_base", F.coalesce(F.col("_found.labels"), F.array().cast("array<string>")))
    return docs.withColumns({
        "base_labels": F.array_join(F.array_sort("_base"), ","),
        "labels": F.array_join(F.array_sort(labels), ","),
        "score": F.coalesce(F.col("_found.covered") / F.length(words), F.lit(0.0)),
    }).drop("_split", "_present", "_words", "_base", "_found")


def _text(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())
