"""Operators that compare texts with each other or learn from them."""

import math
import random
import re
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from clickguard.llm import decontamination, language_id, lm_scoring, similar_sets

#: Made up for the tests: three invented languages that share letters.
SYLLABLES = {"aa": "ka lo mi ne tu".split(), "bb": "str ing eth owd fla".split(), "cc": "éa où ça lê ün".split()}


def _text(rng, kind, n=80):
    return " ".join("".join(rng.choice(SYLLABLES[kind]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, k), k) for i, k in enumerate(list(SYLLABLES) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(df.where("doc_id < 60"))
    found = language_id.identify_languages(df.where("doc_id >= 60"), profiles).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.lang_pred for r in language_id.identify_languages(odd, profiles).collect()} == {"und"}
    nothing = language_id.learn_profiles(df.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(df, nothing).collect()} == {"und"}


def test_missing_languages_are_filled(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, k), k if i % 4 else None, k) for i, k in enumerate(list(SYLLABLES) * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.with_language(spark, df, "").collect()
    assert len(found) == len(rows) and all(r.lang == r.source for r in found)


def test_letters_of_every_script_count_and_signs_do_not():
    texts = ["\U0001E900\U0001E901", "\U00010330", "\U0001D400", "\u3002", "\uFF01\uFF0C", "\U0001F600", "é1", "\u0915\u093F", None]
    _, letters = language_id.bundle(pa.array(texts), language_id.letter_vectors())
    assert letters.tolist() == [2, 1, 1, 0, 0, 0, 1, 1, 0]


def test_scores_and_exact_base(spark):
    rng = random.Random(3)
    texts = [_text(rng, "aa", 50) for _ in range(40)]
    train = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "text string")
    test = [texts[0], _text(rng, "bb", 5), None, "", "KA lo"]
    model, counts = lm_scoring.train_model(train)
    seen = Counter(w for t in [*texts, *texts, ""] for w in [*t.split(), None])
    total, kinds = sum(seen.values()), len(seen)
    df = spark.createDataFrame(list(enumerate(test)), "doc_id long, text string")
    rows = {r.doc_id: r for r in lm_scoring.score_texts(df, model, counts).collect()}
    assert model.tokens == total and len(rows) == len(test)
    for i, t in enumerate(test):
        words = [*re.findall(r"\S+", (t or "").lower()), None]
        base = sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert abs(rows[i].base_score - base) < 1e-6 and rows[i].score <= 0
    assert rows[0].score > rows[0].base_score


def test_scores_do_not_depend_on_how_the_filter_is_held(spark, monkeypatch):
    rng = random.Random(6)
    texts = [_text(rng, kind, 30) for kind in SYLLABLES for _ in range(20)] + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def scores():
        rows = lm_scoring.score_texts(df, *lm_scoring.train_model(df)).collect()
        assert len(rows) == len(texts)
        return {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows}

    whole = scores()
    monkeypatch.setattr(lm_scoring, "MAX_BITS", 1 << 10)
    assert scores() == whole


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "ONE two", "one two three"]
    for _ in range(12):
        words = _text(rng, "bb", rng.randint(20, 120)).split()
        for edits in (0, 0, 1, 2, 3, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = _text(rng, "cc", 1)
            texts.append(" ".join(copy))
    passage = _text(rng, "aa", 60)
    texts += [f"{passage} {_text(rng, 'bb', 60)}" for _ in range(40)]
    _expect_all_links(spark, texts)


def test_copies_of_copies_are_linked_through_what_they_share(spark):
    rng = random.Random(9)
    texts = [_text(rng, "bb", 120)]
    for _ in range(160):  # edits and cuts pile up, so that many texts are far from the first
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = _text(rng, "cc", 1)
        if rng.random() < 0.2:
            start = rng.randrange(len(words))
            del words[start:start + rng.randint(1, 15)]
        texts.append(" ".join(words))
    _expect_all_links(spark, texts)


def _expect_all_links(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similar_sets.join_similar(df).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_no_texts_have_no_links(spark):
    assert similar_sets.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edited_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    items = [_text(rng, "aa", 25) for _ in range(10)]
    docs, want = [(0, None), (1, "")], {0: set(), 1: set()}
    for i in range(2, 40):
        item = rng.randrange(10)
        passage = list(items[item].upper() if i % 4 == 0 else items[item])
        for _ in range(len(passage) // 15 if i % 2 else 0):
            passage[rng.randrange(len(passage))] = "x"
        clean = i % 5 == 0
        docs.append((i, f"{_text(rng, 'bb')} {'' if clean else ''.join(passage)} {_text(rng, 'cc')}"))
        want[i] = set() if clean else {str(item)}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "a")], "item_id long, text string")
    assert {r.doc_id: {x.item_id for x in r.leaks} for r in decontamination.find_leaks(df, benchmark).collect()} == want
