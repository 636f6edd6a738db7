"""Byte-pair encoding and decoding of whole texts.

Frequent words are looked up in a minimal acyclic transducer: an automaton that
shares prefixes and suffixes and whose edge outputs add up to the word's place in
a table of token ids. It is built once, written to the shared folder and
memory-mapped by every Python worker. All other words are merged exactly, pair by
pair in rank order, many words at a time.
"""

from __future__ import annotations

import json
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import texts as X
from clickguard.llm.shared import write_shared_file
from clickguard.session import ship_package

#: Most words in the lexicon. A word enters when it makes up at least one part in
#: this many of all words, so the lexicon can't outgrow it.
LEXICON_WORDS = 50_000

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
NO_RANK = np.int64(1 << 40)


class Vocabulary(NamedTuple):
    """Merge rules and token strings of a byte-level BPE tokenizer.

    Token ``i`` is ``token_bytes[token_offsets[i]:token_offsets[i + 1]]``.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (byte-level BPE in JSON). Special tokens keep their ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    byte_ids = np.zeros(256, dtype=np.int64)
    for char, byte in to_byte.items():
        byte_ids[byte] = ids[char]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
    merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
    strings = {i: bytes(to_byte[c] for c in s) for s, i in ids.items()} | {i: s for s, i in special.items()}
    tokens = [strings.get(i, b"") for i in range(max(strings) + 1)]
    return Vocabulary(byte_ids, keys[order], order.astype(np.int64), merged[order],
                      np.frombuffer(b"".join(tokens), np.uint8),
                      np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64), special)


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for cp in range(0x110000):
        c = unicodedata.category(chr(cp))[0]
        if c == "L":
            kinds[cp] = LETTER
        elif c == "N":
            kinds[cp] = NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8 bytes and the byte each starts at."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int64)
    wide = np.flatnonzero(lead >= 0xC0)
    if len(wide):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        p, b = at[wide], lead[wide]
        one, two, three = padded[p + 1] & 63, padded[p + 2] & 63, padded[p + 3] & 63
        lead[wide] = np.where(b < 0xE0, (b & 31) << 6 | one, np.where(
            b < 0xF0, (b & 15) << 12 | one << 6 | two, (b & 7) << 18 | one << 12 | two << 6 | three))
    return lead, at


def split_words(block: X.Block, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Byte position where each word starts (words tile the texts) and the special token's id, or -1.

    The rule: a contraction ('s 't 're 've 'm 'll 'd); else a run of letters, of
    numbers or of other characters, each with one space before it if there is
    one; else white space, whose last character stays with what follows it.
    """
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = _find_special(block, special)
    chars, at = _code_points(data)
    kind = _char_classes()[chars]
    n = len(chars)
    edge = np.zeros(len(data) + 1, dtype=bool)  # where a text, or a piece beside a special token, starts
    edge[block.offsets] = True
    for start, length, _ in found:
        edge[[start, start + length]] = True
    edge = edge[at]

    first = edge.copy()
    first[1:] |= kind[1:] != kind[:-1]
    starts = first.copy()
    runs = np.flatnonzero(first)
    ends = np.append(runs[1:], n)
    follows = np.append(~edge[runs[1:]], False)  # another run of the same piece comes after this one
    space = kind[runs] == SPACE
    last = ends[space & follows] - 1
    starts[last] = True  # the last white space before a word
    joined = last[chars[last] == 32]
    starts[joined + 1] = False

    quote = np.flatnonzero(first[:-1] & (chars[:-1] == 39) & starts[:-1] & (kind[1:] == LETTER) & ~edge[1:])
    if len(quote):
        second, third = chars[quote + 1], np.append(chars, 0)[quote + 2]
        short = np.isin(second, [ord(c) for c in "stmd"])
        long = np.isin(second * 256 + third, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        long &= ~np.append(first, True)[quote + 2]
        size = np.where(short, 1, np.where(long, 2, 0))
        quote, size = quote[size > 0], size[size > 0]
        starts[quote + 1] = False
        rest = quote + 1 + size
        starts[rest[rest < n]] = True

    begin = at[starts]
    ids = np.full(len(begin), -1, dtype=np.int64)
    if found:
        keep = np.ones(len(begin), dtype=bool)
        for start, length, token in found:
            i, j = np.searchsorted(begin, [start, start + length])
            ids[i], keep[i + 1:j] = token, False
        begin, ids = begin[keep], ids[keep]
    return begin, ids


def _find_special(block: X.Block, special: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """Special tokens in the texts: (byte position, length, id), none across two texts."""
    raw, found = block.data.tobytes(), []
    for token, i in special.items():
        at = raw.find(token)
        while at >= 0:
            row = np.searchsorted(block.offsets, at, side="right")
            if at + len(token) <= block.offsets[row]:
                found.append((at, len(token), i))
                at = raw.find(token, at + len(token))
            else:
                at = raw.find(token, at + 1)
    return sorted(found)


def merge_words(vocabulary: Vocabulary, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words laid end to end in ``data``, and the number of ids of each.

    In each pass every word merges all places of its lowest-ranked pair, from the
    left. A merged pair only forms pairs of higher rank, so this is the order of
    merging one pair at a time.
    """
    def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        i = np.minimum(np.searchsorted(vocabulary.pair_keys, key), len(vocabulary.pair_keys) - 1)
        return np.where(vocabulary.pair_keys[i] == key, i, -1)

    count = np.zeros(len(length), dtype=np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    word = np.repeat(np.arange(len(length)), length)
    token = vocabulary.byte_ids[data]
    rule = np.full(len(token), -1)
    if len(token) > 1:
        rule[:-1] = ranks(token[:-1], token[1:])
        rule[:-1][word[:-1] != word[1:]] = -1
    while len(token):
        rank = np.where(rule >= 0, vocabulary.pair_ranks[rule], NO_RANK)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        least = np.minimum.reduceat(rank, starts)
        size = np.diff(np.append(starts, len(token)))
        over = np.repeat(least == NO_RANK, size)
        if over.any():
            done.append((word[over], token[over]))
            word, token, rule, rank = word[~over], token[~over], rule[~over], rank[~over]
            size, least = size[least < NO_RANK], least[least < NO_RANK]
            if not len(token):
                break
        here = rank == np.repeat(least, size)
        # in a run of equal tokens, pairs overlap: take every other one from the left
        i = np.arange(len(here))
        run = np.maximum.accumulate(np.where(here & ~np.append(False, here[:-1]), i, 0))
        here &= (i - run) % 2 == 0
        token[here] = vocabulary.pair_ids[rule[here]]
        keep = ~np.append(False, here[:-1])
        changed = here[keep]
        word, token, rule = word[keep], token[keep], rule[keep]
        changed |= np.append(changed[1:], False)
        left = np.flatnonzero(changed)
        right = np.minimum(left + 1, len(token) - 1)
        rule[left] = np.where((right > left) & (word[left] == word[right]), ranks(token[left], token[right]), -1)
    if not done:
        return np.zeros(0, np.int64), count
    word, token = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    np.add.at(count, word, 1)
    return token[order], count


class Lexicon(NamedTuple):
    """The transducer's edges, sorted by (state, byte), final states, and the words' ids."""

    edges: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray


def build_lexicon(words: list[bytes], vocabulary: Vocabulary) -> Lexicon:
    """Compile words into a minimal acyclic transducer.

    Words are added in sorted order; a state is frozen once no later word can
    change it and replaced by an equal one if there is one. A state's count of
    words gives each edge its output: the words that sort before those behind it.
    """
    words = sorted(set(words) - {b""})
    frozen: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in frozen:
            frozen[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
        return frozen[key]

    path: list[list] = [[False, []]]
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(node)))

    for w in words:
        common = next((i for i, (a, b) in enumerate(zip(previous, w)) if a != b), min(len(previous), len(w)))
        close(common)
        path.extend([False, []] for _ in w[common:])
        path[-1][0] = True
        previous = w
    close(0)
    root = freeze(path[0])
    order = [root, *(s for s in range(len(states)) if s != root)]  # the root becomes state 0
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    edges = []
    for s in order:
        before = int(states[s][0])
        for byte, target in states[s][1]:
            edges.append((place[s] << 8 | byte, place[target], before))
            before += sizes[target]
    table = np.array(edges, dtype=np.int64).reshape(-1, 3)
    data = np.frombuffer(b"".join(words), np.uint8)
    ids, count = merge_words(vocabulary, data, np.array([len(w) for w in words], dtype=np.int64))
    return Lexicon(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(),
                   np.array([states[s][0] for s in order]), np.concatenate([[0], np.cumsum(count)]), ids)


def look_up(lexicon: Lexicon, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Place of each word in the lexicon, or -1: all words step through the transducer together."""
    place = np.full(len(start), -1, dtype=np.int64)
    if not len(lexicon.edges):
        return place
    alive, state, output = np.arange(len(start)), np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    depth = 0
    while len(alive):
        ended = length[alive] == depth
        accepted = ended & lexicon.final[state]
        place[alive[accepted]] = output[accepted]
        alive, state, output = alive[~ended], state[~ended], output[~ended]
        key = state << 8 | data[start[alive] + depth]
        i = np.minimum(np.searchsorted(lexicon.edges, key), len(lexicon.edges) - 1)
        known = lexicon.edges[i] == key
        alive, state, output = alive[known], lexicon.targets[i[known]], output[known] + lexicon.outputs[i[known]]
        depth += 1
    return place


def encode_block(block: X.Block, vocabulary: Vocabulary, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and each text's offset among them."""
    begin, special = split_words(block, vocabulary.special)
    if not len(begin):
        return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
    end = np.append(begin[1:], len(block.data))
    code = X.range_hashes(X.byte_codes(block.data), begin, end)
    _, sample, which = np.unique(code, return_index=True, return_inverse=True)
    start, length = begin[sample], (end - begin)[sample]
    place = look_up(lexicon, block.data, start, length)
    ids_start, ids_count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    known = place >= 0
    ids_start[known] = lexicon.id_offsets[place[known]]
    ids_count[known] = lexicon.id_offsets[place[known] + 1] - ids_start[known]
    merged, count = merge_words(vocabulary, X.gather_ranges(block.data, start[~known], length[~known]), length[~known])
    ids_start[~known] = len(lexicon.ids) + np.cumsum(count) - count
    ids_count[~known] = count
    table = np.concatenate([lexicon.ids, merged, np.sort(list(vocabulary.special.values()))]).astype(np.int32)
    word_start, word_count = ids_start[which], ids_count[which]
    marked = special >= 0
    if marked.any():
        tail = np.sort(list(vocabulary.special.values()))
        word_start[marked] = len(lexicon.ids) + len(merged) + np.searchsorted(tail, special[marked])
        word_count[marked] = 1
    ids = X.gather_ranges(table, word_start, word_count)
    before = np.concatenate([[0], np.cumsum(word_count)])
    return ids, before[np.searchsorted(begin, block.offsets)]


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                   most: int = LEXICON_WORDS) -> list[bytes]:
    """Words that make up at least one part in ``most`` of all words of the corpus.

    A block of texts reports only the words that reach half that share in it, so
    few rows move. That may undercount a word near the limit, which costs a little
    time later and changes no ids.
    """
    special = vocabulary.special

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.text_blocks(batch.column(0)):
                begin, _ = split_words(block, special)
                end = np.append(begin[1:], len(block.data))[:len(begin)]
                code = X.range_hashes(X.byte_codes(block.data), begin, end)
                _, sample, n = np.unique(code, return_index=True, return_counts=True)
                often = n * 2 * most >= len(begin)
                often &= n > 1
                words = [block.data[begin[i]:end[i]].tobytes() for i in sample[often]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([*words, None], pa.binary()),
                    pa.array([*n[often].tolist(), len(begin)], pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    # the row without a word holds the number of all words
    rows = counts.orderBy(F.col("word").isNotNull(), F.desc("n"), "word").limit(most + 1).collect()
    return [bytes(r.word) for r in rows[1:] if r.n * most >= rows[0].n]


def _share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Write the lexicon to the shared folder and hand it to every executor; returns the file's name."""
    parts = [np.asarray(p, dtype=np.int64) for p in lexicon]
    flat = np.concatenate([np.array([len(p) for p in parts], dtype=np.int64), *parts])
    name = f"lexicon-{uuid.uuid4().hex[:12]}.bin"
    write_shared_file(spark, name, flat.tobytes())
    return name


@lru_cache(maxsize=2)
def _open_lexicon(name: str) -> Lexicon:
    flat = np.memmap(SparkFiles.get(name), dtype=np.int64, mode="r")
    sizes = flat[:len(Lexicon._fields)]
    ends = len(sizes) + np.cumsum(sizes)
    parts = [flat[e - n:e] for e, n in zip(ends, sizes)]
    return Lexicon(*parts)._replace(final=np.array(parts[3], dtype=bool))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver.
    A special token's string in a text becomes that token. Null and empty texts
    get an empty array. A column already named ``ids`` is replaced. Repeated rows
    are encoded each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(tokenizer)
    name = _share_lexicon(spark, build_lexicon(frequent_words(docs, vocabulary, text), vocabulary))
    shared = spark.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c != ids]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    at = kept.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.text_blocks(batch.column(at)):
                tokens, offsets = encode_block(block, shared.value, _open_lexicon(name))
                rows = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, X.list_column(pa.array(tokens, pa.int32()), offsets)], schema.names)

    return docs.select(*kept).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Add the text that each array of token ids stands for.

    Special tokens are written out; bytes that are no valid UTF-8 become U+FFFD.
    A null or empty array gives an empty text. A column already named ``text`` is
    replaced.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    kept = [c for c in rows.columns if c != text]
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(text, T.StringType())])
    at = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column(at)
                tokens = column.flatten().to_numpy(zero_copy_only=False)
                count = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
                v = shared.value
                length = np.diff(v.token_offsets)[tokens]
                data = X.gather_ranges(v.token_bytes, v.token_offsets[tokens], length)
                offsets = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(count)])]
                texts = X.text_column(data, offsets)
                try:
                    texts.validate(full=True)
                except pa.ArrowInvalid:
                    texts = pa.array([data[a:b].tobytes().decode("utf-8", "replace")
                                      for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return rows.select(*kept).mapInArrow(decode, schema)
