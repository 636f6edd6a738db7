"""Near copies by SimHash: 64-bit fingerprints of texts that differ in two bits at most.

Two fingerprints that close agree in one of three groups of bits, but equal thresholds
would waste work where a group's value is common. The thresholds of a fingerprint
therefore differ by group:

* Bits that tend to agree form a group, so that the other groups tell texts apart.
* Thresholds above -1 (a group not looked at) may add up to zero over three groups and
  still miss nothing. Each fingerprint takes those for which the known sizes of the
  lists predict the fewest rows, found by dynamic programming.
* A fingerprint looks up the values within its threshold and is compared with the
  fingerprints that have them.

A value that many fingerprints have, as the copies of one text do, would give pairs by
the square of their number. Those fingerprints meet at their 65 one-bit variants
instead: two that differ in two bits have a variant in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm.components import connected_components
from clickguard.llm.shared import written
from clickguard.session import ship_package

WORDS, SEED, BITS = 3, 42, 64
#: Bits in which linked fingerprints may differ, and the groups that the bits are dealt to.
DISTANCE, GROUPS = 2, 3
#: A value's fingerprints are compared one by one up to this many; FEW is the least number worth knowing.
LIST, FEW = 64, 16

_ONE = np.uint64(1)
_VARIANTS = np.append(np.uint64(0), _ONE << np.arange(BITS, dtype=np.uint64))


def text_fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """Each bit is the majority over the hashes of all word runs, repeats included; 0 without words."""
    word = (text or b"").lower().split()
    if not word:
        return 0
    runs = zip(*(islice(word, i, None) for i in range(words))) if len(word) >= words else iter([word])
    n, ones = 0, np.zeros(BITS, np.int64)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in islice(runs, 1 << 16)), np.uint64)
        if not len(hashes):
            return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])
        n += len(hashes)
        ones += _bits(hashes).sum(axis=0, dtype=np.int64)


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its ``fingerprint``, a 64-bit integer."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "fingerprint")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([text_fingerprint(t) for t in batch.column(len(kept)).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes.view(np.int64))], schema.names)

    return docs.select(*kept, F.col(text).cast("string").cast("binary")).mapInArrow(sign, schema)


def bit_groups(prints: DataFrame) -> list[int]:
    """The bits as masks of ``GROUPS`` groups, bits that agree most often together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.pad(_bits(batch.column(0).to_numpy().view(np.uint64)), ((0, 0), (0, 1)), constant_values=1).astype(np.float32)
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel().astype(t)) for a, t in ((i, np.int32), (j, np.int32), (total, np.int64))], ["i", "j", "n"])

    both = np.zeros((BITS + 1, BITS + 1))
    for row in prints.select("fingerprint").mapInArrow(count, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        both[row.i, row.j] = row.n
    share = both / max(1.0, both[BITS, BITS])
    mean = share[BITS, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs((share[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(alike, 0)
    left, masks = list(range(BITS)), []
    for group in range(GROUPS, 0, -1):
        chosen = [max(left, key=lambda b: alike[b, left].max())]
        while len(chosen) < -(-len(left) // group):
            chosen.append(max((b for b in left if b not in chosen), key=lambda b: alike[b, chosen].sum()))
        left = [b for b in left if b not in chosen]
        masks.append(sum(1 << b for b in chosen))
    return masks


def _flips(mask: int, radius: int) -> np.ndarray:
    """All ways to flip exactly ``radius`` bits of the mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return np.array([sum(c) for c in combinations(bits, radius)], np.uint64)


class _Lists:
    """Sizes of the longer lists by value; those not held are short."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(values)
        self.values, self.sizes = np.append(values[order], ~np.uint64(0)), np.append(sizes[order], 0)

    def size(self, values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.values, values)
        return np.where(self.values[at] == values, self.sizes[at], 1)


def choose_thresholds(codes: np.ndarray, masks: list[int], lists: list[_Lists]) -> np.ndarray:
    """The threshold of every fingerprint (row) in every group (column), -1 for a group not looked at.

    Steps above -1 are shared out: ``DISTANCE + 1`` of them over all groups find every
    fingerprint within ``DISTANCE``. A list costs its size, and a crowded one the variants.
    """
    steps = DISTANCE + 1
    price = np.zeros((len(masks), steps + 1, len(codes)))
    for g, mask in enumerate(masks):
        for radius in range(steps):
            reached = (codes & np.uint64(mask))[:, None] ^ _flips(mask, radius)
            size = lists[g].size(reached)
            price[g, radius + 1] = price[g, radius] + 1 + np.where(size > LIST, len(_VARIANTS), size).sum(axis=1) - (radius == 0)
    best = np.full((steps + 1, len(codes)), np.inf)
    best[0] = 0
    taken = np.zeros((len(masks), steps + 1, len(codes)), np.int64)
    for g in range(len(masks)):
        options = np.array([[best[total - k] + price[g, k] if k <= total else np.full(len(codes), np.inf) for k in range(steps + 1)]
                            for total in range(steps + 1)])
        taken[g], best = options.argmin(axis=1), options.min(axis=1)
    thresholds, left = np.zeros((len(codes), len(masks)), np.int64), np.full(len(codes), steps)
    for g in reversed(range(len(masks))):
        k = taken[g][left, np.arange(len(codes))]
        thresholds[:, g], left = k - 1, left - k
    return thresholds


def _lookups(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Rows ``(part, value, code, looks, listed)``: where a fingerprint is listed and where it looks.

    Part -1 holds the variants of fingerprints that have or look up a crowded value.
    """
    values = prints.select(F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(np.uint64(m).astype(np.int64).item())) for m in masks))).alias("part", "value"))
    # At most 2**22 values of each group exist, so this table stays below 150 MB at any input size.
    long = values.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") >= FEW).toArrow()
    part, value, size = (long.column(i).to_numpy() for i in range(3))
    shared = prints.sparkSession.sparkContext.broadcast([(value[part == g].view(np.uint64), size[part == g]) for g in range(len(masks))])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [_Lists(*pair) for pair in shared.value]

        def rows(part: int, value: np.ndarray, code: np.ndarray, looks: np.ndarray | bool, listed: bool) -> pa.RecordBatch:
            n = len(code)
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(n, part, np.int32)), pa.array(value.view(np.int64)), pa.array(code.view(np.int64)),
                pa.array(np.broadcast_to(looks, n)), pa.array(np.full(n, listed))], ["part", "value", "code", "looks", "listed"])

        for batch in batches:
            codes = batch.column(0).to_numpy().view(np.uint64)
            own = np.stack([lists[g].size(codes & np.uint64(m)) for g, m in enumerate(masks)])
            thresholds = np.zeros((len(codes), len(masks)), np.int64)
            worth = np.flatnonzero(own.max(axis=0) >= FEW)  # looking up neighbours costs more than short lists do
            for some in np.array_split(worth, 1 + len(worth) // 4096):
                thresholds[some] = choose_thresholds(codes[some], masks, lists)
            crowded = (own > LIST).any(axis=0)
            for g, m in enumerate(masks):
                short = own[g] <= LIST
                yield rows(g, codes[short] & np.uint64(m), codes[short], thresholds[short, g] >= 0, True)
                for radius in range(1, DISTANCE + 1):
                    flips, far = _flips(m, radius), np.flatnonzero(thresholds[:, g] >= radius)
                    value = ((codes[far] & np.uint64(m))[:, None] ^ flips).ravel()
                    owner = np.repeat(far, len(flips))
                    full = lists[g].size(value) > LIST
                    crowded[owner[full]] = True
                    yield rows(g, value[~full], codes[owner[~full]], True, False)
            met = codes[crowded]
            yield rows(-1, (met[:, None] ^ _VARIANTS).ravel(), np.repeat(met, len(_VARIANTS)), True, True)

    return prints.select("fingerprint").mapInArrow(look, "part int, value long, code long, looks boolean, listed boolean")


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that tie together all distinct fingerprints within ``DISTANCE`` bits.

    Fingerprints that share a variant are tied to one of them, not each to each.
    """
    rows = written(_lookups(prints, bit_groups(prints)), "simhash-lookups")
    listed = rows.where("listed and part >= 0").groupBy("part", "value").agg(F.collect_list(F.struct("code", "looks")).alias("list"))
    near = f"bit_count(x.code ^ code) <= {DISTANCE}"
    within = listed.where("size(list) > 1").select("list", F.inline("list")).select(
        F.col("code").alias("a"), F.explode(F.expr(f"filter(list, x -> x.code > code and (x.looks or looks) and {near})")).alias("b"))
    across = rows.where("not listed").select("part", "value", "code").join(listed, ["part", "value"]).select(
        F.col("code").alias("a"), F.explode(F.expr(f"filter(list, x -> {near})")).alias("b"))
    shared = rows.where("part = -1").groupBy("value").agg(F.collect_list("code").alias("codes")).where("size(codes) > 1").select(
        F.array_min("codes").alias("a"), F.explode("codes").alias("b"))
    return within.union(across).select("a", "b.code").union(shared).toDF("a", "b").where("a != b").distinct()


def join_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to every row, and leave out its text.

    A-Z are lower-cased and words split at white space. ``component_id`` is the smallest
    ``doc_id`` that links reach, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like any other; a text of one or two words is one run.
    Repeated rows are copies of each other, and an empty table gives an empty one. Columns
    already named like the new ones are replaced.
    """
    signed = written(add_fingerprints(docs.drop("component_id"), text), "simhash-fingerprints")
    prints = written(signed.groupBy("fingerprint").agg(F.min(doc_id).alias("_least")), "simhash-distinct")
    groups = connected_components(link_fingerprints(prints)).select(F.col("node").alias("fingerprint"), F.col("component").alias("_group"))
    grouped = written(prints.join(groups, "fingerprint", "left").withColumn("_group", F.coalesce("_group", "fingerprint")), "simhash-groups")
    least = grouped.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return signed.join(grouped.join(least, "_group").select("fingerprint", "component_id"), "fingerprint").select(*signed.columns, "component_id")
