"""Rules that tell running text from junk: repetition rules and a robust outlier test.

Some faults show in a text on its own (``measure_texts``). Others show only against
its peers: word length, capitals, signs and punctuation of a text are compared with
those of the texts of the same language and source. Their centre and spread are
minimum-covariance-determinant estimates, taken from the three quarters of a group
that lie closest together, so a group that is half junk still describes its clean
half. All of it is Spark SQL: the text statistics never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.shared import written

MIN_WORDS = 20
#: Highest share of words, in percent, that may stand in repeated runs of WINDOW words.
MAX_REPEATED = 30
WINDOW = 8

#: Statistics compared within a group, and the least spread that each is taken to
#: have: a value that hardly varies in a group would otherwise reject small changes.
STATISTICS = {"_word_length": 0.08, "_capitals": 0.06, "_signs": 0.06, "_stops": 0.06}
#: Share of a group that its estimates rest on.
CORE = 0.75
#: Squared distance from which a text is rejected. The median of a group is 3.36.
CUTOFF = 60.0
#: A group of fewer texts is judged by its language, a smaller language by all texts.
MIN_GROUP = 200
STEPS = 2

_SPACE = r"[\x20\x09-\x0D]+"


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the repetition rules use, for whole texts.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of 8 that occur twice or more, the first place
    included. A null text has none of them.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n", -1), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != "")
    docs = docs.withColumns({"_words": F.array_remove(F.split(raw, _SPACE, -1), ""), "_lines": lines})
    # codes of runs of 2, 4 and 8 words, each from two codes of half the length
    docs = docs.withColumn("_runs", F.transform("_words", lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        later = F.lit(half)
        docs = docs.withColumn("_runs", F.transform("_runs", lambda x, i: F.xxhash64(x, F.get("_runs", i + later))))
    runs = F.when(F.size("_words") >= WINDOW, F.slice("_runs", 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(1))))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(raw) - F.length(F.regexp_replace(raw, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": runs,
    })
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    docs = docs.withColumn("_sorted", F.when(repeated, F.array_sort(F.transform(
        "_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    twice = F.filter("_sorted", lambda x, i: (x["run"] == F.get("_sorted", i + 1)["run"]) | (
        (i > 0) & (x["run"] == F.get("_sorted", i - 1)["run"])))
    docs = docs.withColumn("_starts", F.array_sort(F.transform(twice, lambda x: x["at"])))
    # runs that start less than 8 words apart share words
    covered = F.aggregate("_starts", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")), lambda done, at: F.struct(
        at.alias("last"), (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n")), lambda done: done["n"])
    return (docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_runs", "_sorted", "_starts"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _statistics(text: str) -> dict[str, Column]:
    """Transformed ratios of a measured text, each spread evenly over clean texts of any length."""
    raw = F.coalesce(F.col(text), F.lit(""))
    words = F.greatest(F.col("n_words"), F.lit(1))

    def count(kinds: str) -> Column:
        return F.length(raw) - F.length(F.regexp_replace(raw, f"[{kinds}]+", ""))

    return {
        "_word_length": F.log((F.col("word_chars") + 5) / (words + 1)),
        "_capitals": F.sqrt(count("A-Z") / (F.col("word_chars") + 1)),
        "_signs": F.sqrt(F.least(F.lit(1.0), (F.col("n_symbols") + count("!?=@^~")) / words)),
        "_stops": F.sqrt(F.least(F.lit(1.0), count(",.;:") / words)),
        "_weight": words / (words + 100.0),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution through the group's triangular factor."""
    names, solved = list(STATISTICS), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mid_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"low_{i}_{j}") * y
        solved.append(rest / F.col(f"low_{i}_{i}"))
    return reduce(lambda a, b: a + b, [y * y for y in solved])


def _factor(groups: DataFrame) -> DataFrame:
    """Cholesky factor ``low`` of each group's covariance ``cov``, its least spread included."""
    floors = list(STATISTICS.values())
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"low_{i}_{k}") * F.col(f"low_{j}_{k}")
            entry = F.sqrt(F.greatest(rest + floors[i] ** 2, F.lit(floors[i] ** 2))) if i == j else rest / F.col(f"low_{j}_{j}")
            groups = groups.withColumn(f"low_{i}_{j}", entry)
    return groups.drop(*[c for c in groups.columns if c.startswith("cov_")])


def group_estimates(measured: DataFrame) -> DataFrame:
    """Robust centre and spread of the text statistics for each ``_lang`` and ``_source``.

    Levels above serve small groups: a row with a null ``_source`` covers a whole
    language, one with a null ``_lang`` too covers everything. Each step keeps the
    closest three quarters of a group and estimates anew from them. Sums and
    quantile sketches are combined before any row moves, so no group is too large.
    """
    names = list(STATISTICS)
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(a.alias("_lang"), b.alias("_source")) for a, b in (
        (F.col("_lang"), F.col("_source")), (F.col("_lang"), none), (none, none))])
    stats = measured.where(F.col("n_words") >= MIN_WORDS).select(F.explode(levels).alias("level"), *names).select(
        F.to_json("level").alias("level"), "level.*", *names)

    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names]
    groups = stats.groupBy("level").agg(*quartiles)
    groups = groups.select("level", *[F.col(n)[1].alias(f"mid_{i}") for i, n in enumerate(names)], *[
        (F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}")
        for i, n in enumerate(names) for j in range(i + 1)])
    groups = written(_factor(groups), "text-groups")
    for _ in range(STEPS):
        near = stats.join(groups, "level").select("level", *names, _distance().alias("distance"))
        reach = written(near.groupBy("level").agg(F.percentile_approx("distance", CORE, 1000).alias("reach")), "text-reach")
        core = near.join(reach, "level").where("distance <= reach")
        groups = core.groupBy("level").agg(*[F.avg(n).alias(f"mid_{i}") for i, n in enumerate(names)], *[
            F.covar_pop(n, names[j]).alias(f"cov_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
        groups = written(_factor(groups), "text-groups")
    # the core is narrower than the group: scale distances so that their median is that of a normal distribution
    median = stats.join(groups, "level").groupBy("level", "_lang", "_source").agg(
        F.percentile_approx(_distance(), 0.5, 1000).alias("median"), F.count("*").alias("texts"))
    return written(groups.join(median, "level").withColumn("_scale", 3.357 / F.greatest("median", F.lit(3.357 / 4))).drop("median"),
                   "text-groups")


def _key(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                        columns: list[str] | None = None) -> DataFrame:
    """Add the counts of ``measure_texts``, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false for a text that fails a repetition rule or lies beyond CUTOFF
    from its group. A short text's ratios vary more, so its distance counts for less.
    Null and empty texts fail. A null language or source is a group like any other.
    The result has the given ``columns`` of ``docs``, all by default; those named like
    the new ones are replaced. Repeated rows are judged each on its own. Texts are
    read once: the measured rows are kept in the shared folder.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    columns = [c for c in columns or docs.columns if c not in new]
    measured = measure_texts(docs.drop(*new), text)
    measured = measured.withColumns(_statistics(text) | {"_lang": _key(lang), "_source": _key(source)})
    measured = written(measured.select(*columns, *new[:5], *STATISTICS, "_weight", "_lang", "_source"), "text-statistics")

    groups = group_estimates(measured)
    fits = groups.where((F.col("texts") >= MIN_GROUP) | F.col("_lang").isNull())
    fit = F.struct(*[c for c in groups.columns if c.startswith(("mid_", "low_")) or c == "_scale"])
    own = fits.where("_source is not null").select("_lang", "_source", fit.alias("_own"))
    wider = fits.where("_source is null and _lang is not null").select("_lang", fit.alias("_wider"))
    widest = fits.where("_lang is null").select(fit.alias("_widest"))
    judged = (measured.join(own, ["_lang", "_source"], "left").join(wider, "_lang", "left")
              .join(F.broadcast(widest), how="left").withColumn("_fit", F.coalesce("_own", "_wider", "_widest"))
              .select(*columns, *new[:5], *STATISTICS, "_weight", "_fit.*"))
    judged = judged.withColumns({"base_failed": base_failed(), "distance": F.coalesce(
        _distance() * F.col("_scale") * F.col("_weight"), F.lit(0.0))})
    return judged.select(*columns, *new[:7], (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"))
