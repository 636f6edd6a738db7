"""Language-model scores of whole texts, from a word-pair model held in a Bloom filter.

The filter keeps the counts of words and word pairs in steps that grow with the
count (``LEVELS``): an entry of step 5 is stored as five members, and probing for
one member after the other until one is missing gives the step back. So a count
takes a few bits, whatever the words are. Up to ``MAX_BITS`` the filter is one array
that every worker holds. A larger one stays in the shared folder, cut into blocks by
code, and the codes of the texts are sent to their blocks: no count is left out.

The probability of a word after another is a Dirichlet-smoothed ratio of counts:
``(c(h, w) + STRENGTH * P(w)) / (c(h) + STRENGTH)``, with
``P(w) = (c(w) - d + d * V / (V + 1)) / N`` for the word alone; ``d`` is the usual
absolute discount taken from the counts of words seen once and twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import texts as X
from clickguard.llm.shared import release_exchanges, written
from clickguard.session import ship_package

#: Most bits of a filter that is broadcast (128 MB). A larger one is looked up block by block.
MAX_BITS = 1 << 30
BITS_PER_MEMBER = 10
PROBES = 3
#: Fewest blocks of the filter. A task builds whole blocks, and none depends on another.
BLOCKS = 4096
#: Most bits of a block (1 MB); beyond that there are more blocks.
BLOCK_BITS = 1 << 23
#: Words whose exact counts are broadcast: those with at least one part in this many of all tokens.
FREQUENT_WORDS = 1 << 21
STRENGTH = 2000.0

END, START = np.uint64(1), np.uint64(2)
#: Counts up to EXACT are kept as they are, larger ones in steps that grow by GROWTH.
EXACT, GROWTH = 8, 1.2
#: Smallest count of each step.
LEVELS = np.unique(np.concatenate([np.arange(1, EXACT + 1), np.floor(EXACT * GROWTH ** np.arange(1, 180))])).astype(np.float64)
#: Count that each step stands for; step 0 is an entry never seen.
COUNTS = np.concatenate([[0.0], LEVELS])


class Filter(NamedTuple):
    """Bits in 64-bit cells, ``size`` cells to a block; without ``cells`` if they are too many for one array."""

    cells: np.ndarray | None
    size: int
    blocks: int


class Model(NamedTuple):
    filter: Filter
    tokens: int
    vocabulary: int
    discount: float
    texts: int
    frequent: np.ndarray
    counts: np.ndarray
    #: The filter's blocks as a table (``block``, ``cells``), if it is not one array.
    stored: DataFrame | None


def tokens_of(block: X.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and preceding code of every token of a block: the words of each text, then one end."""
    spans = X.word_spans(block)
    code = X.word_hashes(block, spans)
    count = np.bincount(spans.row, minlength=block.rows)
    last = np.cumsum(count + 1) - 1
    token = np.full(len(code) + block.rows, END, dtype=np.uint64)
    is_word = np.ones(len(token), dtype=bool)
    is_word[last] = False
    token[is_word] = code
    before = np.roll(token, 1)
    before[last - count] = START
    return np.repeat(np.arange(block.rows), count + 1), token, before


def pair_codes(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return X.mix(before * np.uint64(0xD1342543DE82EF95) + token)


def _place(code: np.ndarray, level: np.ndarray | int, block: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and bits of what stands for an entry's count reaching a step: one cell, so one look, for all probes."""
    member = X.mix(code + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    bits = np.zeros(len(member), dtype=np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << (member >> np.uint64(6 * i) & np.uint64(63))
    return block * size + ((member >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), bits


def block_of(code: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each code; ``blocks`` is a power of two, and sorted codes have sorted blocks."""
    return (code >> np.uint64(64 - blocks.bit_length() + 1)).astype(np.int64)


def insert(cells: np.ndarray, code: np.ndarray, step: np.ndarray) -> None:
    """Set the bits of steps 1 to ``step`` of each entry, in the cells of the entries' block."""
    which = np.repeat(np.arange(len(code)), step)
    level = np.arange(len(which)) - np.repeat(np.cumsum(step) - step, step)
    at, bits = _place(code[which], level, np.int64(0), len(cells))
    np.bitwise_or.at(cells, at, bits)


def find_steps(cells: np.ndarray, size: int, code: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Step of each entry's count: probe step after step until one is missing. ``cells`` begins with block 0."""
    step = np.zeros(len(code), dtype=np.uint8)
    left = np.arange(len(code))
    for level in range(len(LEVELS)):
        at, bits = _place(code, level, block, size)
        found = np.flatnonzero(cells[at] & bits == bits)
        if not len(found):
            break
        left, code, block = left[found], code[found], block[found]
        step[left] = level + 1
    return step


def look_up(table: Filter, code: np.ndarray) -> np.ndarray:
    """Count of each entry, rounded down to its step."""
    return COUNTS[find_steps(table.cells, table.size, code, block_of(code, table.blocks))]


def _count(docs: DataFrame, share: int = 1, blocks: int = BLOCKS) -> DataFrame:
    """Counts of all tokens (``kind`` 0) and of the word pairs whose code falls in one part of ``share`` (1).

    Every batch adds up its own texts, so a word or pair sends one row a batch at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = [], []
            for block in X.text_blocks(batch.column(0)):
                _, token, before = tokens_of(block)
                code = pair_codes(before, token)
                found[0].append(token)
                found[1].append(code[code % np.uint64(share) == 0] if share > 1 else code)
            for kind, codes in enumerate(found):
                codes, n = np.unique(np.concatenate(codes or [np.zeros(0, np.uint64)]), return_counts=True)
                for i in range(0, len(codes), 1 << 16):
                    part = codes[i:i + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(part), kind, np.int8)), pa.array(block_of(part, blocks).astype(np.int32)),
                        pa.array(part.view(np.int64)), pa.array(n[i:i + (1 << 16)])], ["kind", "block", "code", "n"])

    return docs.mapInArrow(count, "kind byte, block int, code long, n long")


def train_model(docs: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """Count the tokens and word pairs of all texts; returns the model and all words' exact counts."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(text).cast("string"))
    # all tokens, and a sample by code of the word pairs: it tells how many members the filter will have
    share = 64
    counted = written(_count(docs, share).groupBy("kind", "code").agg(F.sum("n").alias("n")), "word-counts")
    counts = counted.where("kind = 0").select("code", "n")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("vocabulary"), F.count_if(F.col("n") == 1).alias("once"),
                       F.count_if(F.col("n") == 2).alias("twice"), F.max(F.when(F.col("code") == 1, F.col("n"))).alias("texts")).first()
    tokens = total.tokens or 0
    # steps are few, so this is a short table however large the corpus
    step = F.when(F.col("n") < EXACT, F.col("n")).otherwise(F.floor(EXACT + F.log(F.col("n") / EXACT) / F.log(F.lit(GROWTH))))
    sizes = counted.groupBy("kind", step.cast("int").alias("step")).agg(F.count("*").alias("entries")).collect()
    members = sum(row.entries * row.step * (share if row.kind else 1) for row in sizes)
    blocks = BLOCKS
    while members * BITS_PER_MEMBER > blocks * BLOCK_BITS:
        blocks *= 2
    size = int(members * BITS_PER_MEMBER * 1.05) // blocks // 64 + 1
    whole = members * BITS_PER_MEMBER <= MAX_BITS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, np.ndarray] = {}
        for batch in batches:
            code = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            level = np.searchsorted(LEVELS, batch.column(2).to_numpy(zero_copy_only=False), side="right")
            home = block_of(code, blocks)
            order = np.argsort(home, kind="stable")
            edges = np.flatnonzero(np.diff(home[order], prepend=-1))
            for part in np.split(order, edges[1:]) if len(order) else ():
                block = int(home[part[0]])
                insert(built.setdefault(block, np.zeros(size, np.uint64)), code[part], level[part])
        for block, cells in built.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([cells.tobytes()], pa.binary())], ["block", "cells"])

    # words and pairs go to their block of the filter, so that one task sets all of its bits
    # a task holds all of its blocks, so a filter of many gets more tasks: one for every 32 MB at least
    tasks = () if whole else (max(int(spark.conf.get("spark.sql.shuffle.partitions")), members * BITS_PER_MEMBER >> 28),)
    entries = _count(docs, blocks=blocks).repartition(*tasks, "block").groupBy("block", "code").agg(F.sum("n").alias("n"))
    # written first: a local iterator alone would have the blocks built one partition after the other
    filled = written(entries.mapInArrow(build, "block int, cells binary"), "count-filter")
    cells = np.zeros(blocks * size, dtype=np.uint64) if whole else None
    for row in filled.toLocalIterator() if whole else ():
        cells[row.block * size:(row.block + 1) * size] = np.frombuffer(row.cells, np.uint64)

    often = counts.where(F.col("n") * FREQUENT_WORDS >= tokens).toArrow()
    code, n = (often.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(code.astype(np.int64).view(np.uint64))
    discount = total.once / max(1, total.once + 2 * total.twice)
    return Model(Filter(cells, size, blocks), tokens, total.vocabulary, discount, total.texts or 0,
                 code.astype(np.int64).view(np.uint64)[order], n[order], None if whole else filled), counts


def log_probabilities(model: Model, look: Callable[[np.ndarray], np.ndarray], before: np.ndarray, words: np.ndarray,
                      which: np.ndarray) -> np.ndarray:
    """log10 of the model's probability of each token ``words[which]`` after the one before it.

    ``look`` gives the filter's counts of codes.
    The tokens are those of whole texts in order, so each but a text's first follows its neighbour.
    """
    seen = look(words)[which]
    history = np.where(before == START, model.texts, np.roll(seen, 1))
    pairs, at = np.unique(pair_codes(before, words[which]), return_inverse=True)
    both = np.minimum(look(pairs)[at], np.minimum(seen, history))
    d, v = model.discount, model.vocabulary
    alone = (np.maximum(seen - d, 0) + d * v / (v + 1)) / model.tokens if d and model.tokens else (seen + 1) / (model.tokens + v + 1)
    return np.log10((both + STRENGTH * alone) / (history + STRENGTH))


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """Score whole texts: adds ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is log10 of the text's probability under the model, its end included;
    ``base_score`` that under single words with add-one smoothing, from exact counts:
    frequent words' are at hand in every worker, the others' are joined.
    ``n_known`` counts tokens that the training texts hold. A null text counts as
    empty: one token, its end. Repeated rows are scored each on its own; columns
    already named like the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model._replace(stored=None))
    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in new and c != text]
    fields = [T.StructField(n, t) for n, t in (
        ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType()),
        ("_row", T.LongType()), ("_rare", T.ArrayType(T.LongType())))]
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields])

    def score_batch(batch: pa.RecordBatch, look: Callable[[np.ndarray], np.ndarray], number: int) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for block in X.text_blocks(batch.column(len(kept))):
            row, token, before = tokens_of(block)
            words, which = np.unique(token, return_inverse=True)
            at = np.minimum(np.searchsorted(m.frequent, words), max(0, len(m.frequent) - 1))
            known = m.frequent[at] == words if len(m.frequent) else np.zeros(len(words), dtype=bool)
            base = np.where(known, np.log10(m.counts[at] + 1.0), 0.0) if len(m.frequent) else np.zeros(len(words))
            known, base = known[which], base[which]
            total = [np.bincount(row, weights=w, minlength=block.rows)
                     for w in (known, base, log_probabilities(m, look, before, words, which))]
            size = np.bincount(row, minlength=block.rows)
            rare = pa.array(token[~known].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=block.rows))])
            rows, first = batch.slice(block.first, block.rows), number + block.first
            yield pa.RecordBatch.from_arrays([
                *rows.columns[:-1], pa.array(size), pa.array(total[0].astype(np.int64)),
                pa.array(total[1] - size * np.log10(m.tokens + m.vocabulary + 1.0)), pa.array(total[2]),
                pa.array(np.arange(first, first + block.rows)), X.list_column(rare, offsets)], schema.names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = partial(look_up, shared.value.filter)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            yield from score_batch(batch, look, number)
            number += batch.num_rows

    def score_pack(pack: pa.Table, found: pa.Table) -> pa.Table:
        code, step = (np.frombuffer(b"".join(found.column(c).to_pylist()), t) for c, t in (("codes", np.uint64), ("steps", np.uint8)))
        order = np.argsort(code)
        code, count = code[order], COUNTS[step[order]]
        rows = pa.RecordBatch.from_struct_array(pack.column("row").combine_chunks())
        return pa.Table.from_batches(score_batch(rows, lambda c: count[np.searchsorted(code, c)], pack.column("pack")[0].as_py()))

    docs = docs.select(*kept, text)
    if model.stored is None:
        scored = docs.mapInArrow(score, schema)
    else:
        packs, found = _look_up_stored(docs, model)
        scored = packs.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(score_pack, schema)
    return _add_rare(scored, counts, kept, new)


def _look_up_stored(docs: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """Look up all codes of the texts, the last column, in the stored blocks of the filter.

    Returns the texts in packs (``pack``, ``row``) and the steps that each pack needs
    (``pack``, ``codes``, ``steps``). A pack asks for a code once, however often it holds it.
    """
    size, blocks = model.filter.size, model.filter.blocks
    schema = T.StructType([T.StructField("pack", T.LongType()), T.StructField("row", docs.schema),
                           T.StructField("block", T.IntegerType()), T.StructField("codes", T.BinaryType())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in X.text_blocks(batch.column(batch.num_columns - 1)):
                _, token, before = tokens_of(block)
                code = np.unique(np.concatenate([token, pair_codes(before, token)]))
                home = block_of(code, blocks)
                edges = np.flatnonzero(np.diff(home, prepend=-1))
                rows = batch.slice(block.first, block.rows).to_struct_array()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), number)), rows, pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())], schema.names)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(edges), number)), pa.nulls(len(edges), rows.type), pa.array(home[edges].astype(np.int32)),
                    _binary_column(code, np.append(edges, len(code)) * 8)], schema.names)
                number += block.rows

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        code = np.frombuffer(b"".join(asked.column("codes").to_pylist()), np.uint64)
        cells = np.frombuffer(stored.column("cells")[0].as_py(), np.uint64) if stored.num_rows else np.zeros(size, np.uint64)
        step = find_steps(cells, size, code, np.zeros(len(code), np.int64))
        ends = np.cumsum(pc.binary_length(asked.column("codes")).to_numpy() // 8)
        return pa.table({"pack": asked.column("pack"), "codes": asked.column("codes"),
                         "steps": _binary_column(step, np.concatenate([[0], ends]))})

    # written, so that texts and codes come from the same packs
    asked = written(docs.mapInArrow(ask, schema), "model-lookups")
    found = (asked.where("block IS NOT NULL").select("pack", "block", "codes").groupBy("block")
             .cogroup(model.stored.groupBy("block")).applyInArrow(answer, "pack long, codes binary, steps binary"))
    return asked.where("block IS NULL").select("pack", "row"), found


def _binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _add_rare(scored: DataFrame, counts: DataFrame, kept: list[str], new: list[str]) -> DataFrame:
    """Look up the exact counts of the rare words and add what they make to each text's base score."""
    # every text sends one row of its own besides its rare words, under a code that no other text shares
    own = F.struct(F.xxhash64("_row").alias("code"), F.lit(0).alias("weight"))
    words = F.transform("_rare", lambda c: F.struct(c.alias("code"), F.lit(1).alias("weight")))
    rows = scored.select("_row", F.explode(F.concat(F.array(own), words)).alias("_word"), F.struct(*kept, *new).alias("_all"))
    rows = rows.select("_row", F.when(F.col("_word.weight") == 0, F.col("_all")).alias("_text"), F.col("_word.code").alias("code"),
                       F.col("_word.weight").alias("weight"))
    found = rows.join(counts, "code", "left").groupBy("_row").agg(
        F.first("_text", ignorenulls=True).alias("_text"),
        F.sum(F.col("weight") * (F.coalesce("n", F.lit(0)) > 0).cast("long")).alias("_known"),
        F.sum(F.col("weight") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("_base"))
    return found.select(*[F.col(f"_text.{c}").alias(c) for c in kept], "_text.n_tokens",
                        (F.col("_text.n_known") + F.col("_known")).alias("n_known"),
                        (F.col("_text.base_score") + F.col("_base")).alias("base_score"), "_text.score")
