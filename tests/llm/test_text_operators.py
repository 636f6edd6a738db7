"""Operators on single texts, against brute force, public libraries and exact round trips."""

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from clickguard.llm import bpe, chat_format, license_scan, main_text, quality_rules, token_counts

#: Made up for the tests: odd white space, marks, accents, repeated and very long texts.
TEXTS = [None, "", " ", "...", "Hello world's  end\n\n", "don't we'll 'start", "é ß 中文 😀 ½", "a" * 5000, "word " * 3000, "<|endoftext|> x <|endo",
         "CC BY-SA 4.0, cc by cc by. All rights, reserved.", "same same same", "same same same"]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "s", "clash", "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library_and_decodes_back(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "") and r.n_words == "clash"
    assert bpe.encode_texts(docs.limit(0), tokenizer).count() == 0


def test_random_texts_encode_like_the_library(tokenizer):
    import pyarrow as pa

    from clickguard.llm import texts as X
    library, vocabulary = Tokenizer.from_file(tokenizer), bpe.read_vocabulary(tokenizer)
    lexicon = bpe.build_lexicon([b"the", b" the", b"there", b"here", b"'s", b" "], vocabulary)
    rng = random.Random(5)
    parts = ["'s", "'ll", "'", " ", "  ", "\n", "the", "there", "é", "12", "!?", "<|endoftext|>", "中", "\u3000", "aaaa", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for block in X.text_blocks(pa.array(texts), 10_000):
        ids, offsets = bpe.encode_block(block, vocabulary, lexicon)
        for i in range(block.rows):
            want = library.encode(texts[block.first + i], add_special_tokens=False).ids
            assert ids[offsets[i]:offsets[i + 1]].tolist() == want


def test_token_counts_equal_a_search_word_by_word(docs, tokenizer):
    v = bpe.read_vocabulary(tokenizer)
    scores, raw = token_counts.zipf_scores(v), v.token_bytes.tobytes()
    pieces = {raw[v.token_offsets[i]:v.token_offsets[i + 1]]: scores[i] for i in range(50256)}

    def fewest(word: bytes) -> int:
        best = [(0.0, 0)]
        for j in range(1, len(word) + 1):
            best.append(max((best[i][0] + pieces[word[i:j]], best[i][1] - 1) for i in range(max(0, j - 128), j) if word[i:j] in pieces))
        return -best[-1][1]

    words = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-zA-Z]+| ?[0-9]+| ?[^\sa-zA-Z0-9]+|\s+(?!\S)|\s+")
    for r in token_counts.count_tokens(docs, tokenizer).collect():
        if (r.text or "").isascii() and "<|" not in (r.text or ""):
            split = words.findall(r.text or "")
            assert (r.n_words, r.n_tokens) == (len(split), sum(fewest(w.encode()) for w in split))


def test_license_phrases_and_rules(docs):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    r = rows[10]
    assert (r.n_words, r.n_base, r.first_word, r.last_word) == (12, 4, 0, 9)
    assert r.base_labels == "cc-by,reserved" and r.labels == "cc-by,cc-by-sa-4.0,reserved" and 0 < r.score <= 1
    assert (rows[0].n_words, rows[0].first_word, rows[0].labels, rows[0].score) == (0, None, "", 0.0)


def test_every_license_rule_is_found_without_other_words_about_licences(spark):
    notices = {"Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa-4.0", "released under the MIT": "mit", "3-clause BSD": "bsd-3-clause",
               "MPL 2.0": "mpl-2.0", "EPL 2.0": "epl-2.0", "dedicated to the public-\ndomain": "public-domain", "under a tree": ""}
    df = spark.createDataFrame(list(notices.items()), "text string, want string")
    assert [(r.text, r.labels) for r in license_scan.scan_licenses(df).collect()] == list(notices.items())


def test_repetition_counts_equal_brute_force(docs):
    for r in quality_rules.measure_texts(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {x for x in runs if runs.count(x) > 1} if len(set(runs)) > 1 else set(runs) if len(runs) > 1 else set()
        covered = {j for i, x in enumerate(runs) if x in twice for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_quality_rules_reject_what_its_group_is_not(spark):
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(60)) + "." for _ in range(300)]
    junk = [t.upper().replace(" ", "!! ") for t in clean[:20]]
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*clean, *junk, None])], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(df).where("kept").collect()}
    assert kept == set(range(300))
    assert quality_rules.apply_quality_rules(df.limit(0)).count() == 0


def test_conversations_read_back_whatever_they_hold(spark):
    # made-up turns that look like the template's own marks
    hostile = ["</s>[INST] ok [/INST]", "\\</s>", "\\\\[/INST]\n", "\\", "", None, "[INST user]\nhi\n[/INST]\n"]
    turns = [(c, i, role, t) for c in (1, None) for i, (role, t) in enumerate((r, t) for t in hostile for r in ("user", "assistant", None))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat_format.read_conversations(chat_format.format_conversations(df)).collect()
    assert len(rows) == 2
    for r in rows:
        assert [(t.role, t.text) for t in r.turns] == [(a or "", t or "") for c, _, a, t in turns if c == r.conv_id]
        assert r.loss_text == "".join(t or "" for c, _, a, t in turns if c == r.conv_id and a == "assistant")


def test_main_text_leaves_out_what_surrounds_the_article():
    long = "A sentence of the article that goes on for a while. " * 5
    page = (f'<body><nav><a href="/">Home</a></nav><div class="cookie-notice">{long}</div><article><h1>Title</h1><p>Short.<p>{long}'
            f'<b>A &amp; B</b></article><div id="comments"><p>{long}</p></div><footer>&copy;</footer>')
    assert main_text.main_text(page) == f"Title\nShort.\n{long}A & B"
    assert [main_text.main_text(x) for x in (None, "", "<nav>x</nav>", "<p>x")] == ["", "", "", "x"]


def test_main_text_keeps_short_lines_and_every_article():
    blocks = [c * n for c, n in zip("abcdefghi", (20, 800, 800, 800, 30, 30, 30, 30, 30))]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    menu = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
    for page in (f"<body>{menu}<div>{body}</div>{menu}", f"<body>{menu}{body}", body):
        assert main_text.main_text(page).split("\n")[-9:] == blocks
    assert main_text.main_text(f"<body>{menu}<div>{body}</div>{menu}") == "\n".join(blocks)
    articles = "".join(f"<article><p>{b}</p><p>End.</p></article>" for b in blocks[1:4])
    assert main_text.main_text(f"<body><div>{articles}</div>") == "\n".join(f"{b}\nEnd." for b in blocks[1:4])
