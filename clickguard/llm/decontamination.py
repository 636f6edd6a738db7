"""Passages of a benchmark in training texts, edited ones included.

A passage of n bytes that reappears with at most e edits shares at least
``n + 1 - q * (e + 1)`` of its runs of q bytes, and all of them lie in a narrow
diagonal band: their places in text and passage differ by nearly the same amount.
Counting shared runs by band leaves few places to look at, and there a banded
alignment finds the true number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm import texts as X
from clickguard.session import ship_package

#: Greatest length of the runs: eight bytes make one 64-bit number. Short passages take shorter runs.
Q = 8
#: Edits allowed, as a share of the passage.
EDIT_RATE = 0.1
#: Most bytes of passages that are searched for at once, so the most that is broadcast is a few times that.
BLOCK_BYTES = 1 << 22
_TABLE_BITS = 22


class Passages(NamedTuple):
    """Passages end to end, and all their runs of ``q`` bytes, sorted: passage and place of each."""

    q: int
    ids: list
    data: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray


def run_length(size: int, edit_rate: float = EDIT_RATE) -> int:
    """The longest runs of which a passage of ``size`` bytes keeps one under all edits allowed."""
    return min(Q, size // (int(size * edit_rate) + 1))


def _runs(data: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from each place on, as one number."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    data = np.append(data, np.zeros(Q - q, np.uint8))
    return np.ndarray((len(data) - Q + 1,), "<u8", data, strides=(1,)) & np.uint64((1 << 8 * q) - 1)


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def index_passages(q: int, ids: list, texts: list[str], edit_rate: float = EDIT_RATE) -> Passages:
    """Index lower-cased passages whose ``run_length`` is ``q``."""
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    length = np.array([len(r) for r in raw], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = np.concatenate([*raw, np.zeros(0, np.uint8)])
    edits = (length * edit_rate).astype(np.int64)
    count = length - q + 1
    item = np.repeat(np.arange(len(ids)), count)
    place = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    runs = _runs(data, q)[offsets[item] + place]
    order = np.argsort(runs, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[_slot(runs)] = True
    return Passages(q, ids, data, offsets, edits, runs[order], item[order], place[order], table)


def align(text: np.ndarray, start: np.ndarray, passages: Passages, item: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a piece of the text, and where the piece ends.

    The piece begins within ``reach`` bytes of ``start``; the alignment stays in that
    band. All places are aligned together, a byte of their passages at a time.
    """
    width = 2 * int(reach.max()) + 1
    column = np.arange(width)
    length = np.diff(passages.offsets)[item]
    far = np.int32(1 << 20)
    outside = column[None, :] > 2 * reach[:, None]
    row = np.where(outside, far, np.int32(0))
    ramp = column.astype(np.int32)
    # no byte of a text is 255, so what lies beyond the texts matches nothing
    margin = int(reach.max()) + 1
    text = np.concatenate([np.full(margin, 255, np.uint8), text, np.full(margin + int(length.max()) + width, 255, np.uint8)])
    first = np.clip(start - reach + margin, 0, len(text) - width - int(length.max()))[:, None] + column
    edits, end = np.full(len(item), far), np.zeros(len(item), dtype=np.int64)
    for j in range(int(length.max())):
        wanted = passages.data[np.minimum(passages.offsets[item] + j, len(passages.data) - 1)]
        change = row + (text[first + j] != wanted[:, None])
        np.minimum(change[:, :-1], row[:, 1:] + np.int32(1), out=change[:, :-1])
        row = np.minimum.accumulate(change - ramp, axis=1) + ramp  # bytes that only the text has
        row[outside] = far
        done = length == j + 1
        if done.any():
            edits[done] = row[done].min(axis=1)
            end[done] = (start - reach + j + 1)[done] + row[done].argmin(axis=1)
    return edits, end


def find_passages(block: X.Block, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, passage, end (byte within the block) and edits of every passage found in lower-cased texts."""
    nothing = (np.zeros(0, np.int64),) * 4
    text = block.data
    runs = _runs(text, passages.q)
    at = np.flatnonzero(passages.table[_slot(runs)])
    row = X.rows_of(at, block.offsets)
    whole = at + passages.q <= block.offsets[row + 1]
    at, row = at[whole], row[whole]
    first = np.searchsorted(passages.runs, runs[at], side="left")
    count = np.searchsorted(passages.runs, runs[at], side="right") - first
    entry = X.gather_ranges(np.arange(len(passages.runs)), first, count)
    if not len(entry):
        return nothing
    at, row, item = np.repeat(at, count), np.repeat(row, count), passages.item[entry]
    diagonal = at - passages.place[entry] + len(passages.data)  # never negative
    # bands twice as wide as the edits allow, each half over the next, so one of them holds all shared runs
    half = np.maximum(passages.edits, 8)[item]
    found = []
    for shift in (0, 1):
        band = (diagonal + shift * half) // (2 * half)
        key = (row * len(passages.ids) + item) * np.int64(1 << 26) + band
        keys, sample, shared = np.unique(key, return_index=True, return_counts=True)
        i = item[sample]
        needed = np.diff(passages.offsets)[i] + 1 - passages.q * (passages.edits[i] + 1)
        enough = shared >= np.maximum(needed, 1)
        middle = band[sample] * 2 * half[sample] - shift * half[sample] + half[sample] - len(passages.data)
        found.append((row[sample][enough], i[enough], middle[enough], half[sample][enough], shared[enough]))
    row, item, middle, half, shared = (np.concatenate(x) for x in zip(*found))
    if not len(row):
        return nothing
    # where two overlapping bands hold the same runs, one alignment will do
    order = np.lexsort((middle, item, row))
    row, item, middle, half, shared = (x[order] for x in (row, item, middle, half, shared))
    twin = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (np.diff(middle) == half[1:]) & (shared[1:] == shared[:-1])
    keep = np.append(True, ~twin)
    row, item, middle, half = row[keep], item[keep], middle[keep], half[keep]
    edits, end = align(text, middle, passages, item, half + passages.edits[item])
    good = (edits <= passages.edits[item]) & (end <= block.offsets[row + 1])
    good &= end - np.diff(passages.offsets)[item] >= block.offsets[row] - passages.edits[item]
    row, item, end, edits = row[good], item[good], end[good], edits[good]
    # both bands, or neighbours, may report one place: keep the best of those that overlap
    order = np.lexsort((edits, end // np.maximum(np.diff(passages.offsets)[item], 1), item, row))
    row, item, end, edits = row[order], item[order], end[order], edits[order]
    new = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(end) > passages.edits[item[1:]] * 2 + 1))[:len(row)]
    return row[new], item[new], end[new], edits[new]


def _passage_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[int, list, list[str]]]:
    """Lower-cased passages in blocks of bounded size, each with its length of runs."""
    blocks: dict[int, tuple[list, list[str]]] = {}
    size = 0
    for row in benchmark.where(F.length(text) >= Q).select(F.col(item_id).cast("string"), text).distinct().toLocalIterator():
        passage = pc.utf8_lower(pa.scalar(row[1])).as_py()
        ids, texts = blocks.setdefault(run_length(len(passage.encode())), ([], []))
        ids.append(row[0])
        texts.append(passage)
        size += len(passage)
        if size > BLOCK_BYTES:
            yield from ((q, *block) for q, block in blocks.items())
            blocks, size = {}, 0
    yield from ((q, *block) for q, block in blocks.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark passages in each whole text, an empty array if there are none.

    Each has the passage's ``item_id`` (a string), ``start`` and ``end`` in characters
    (``start`` to within the edits) and ``edits``, the bytes changed, added or left out,
    at most a tenth of the passage; letter case counts for nothing. The benchmark is
    searched for in blocks of bounded size, each against all texts. Null and empty
    texts hold no passage; null passages and those below eight characters are in no
    text. A column already named ``leaks`` is replaced; repeated rows are searched
    each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = [c for c in docs.columns if c != "leaks"]
    at = kept.index(text)
    leak = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
    kind = "array<struct<item_id:string,start:int,end:int,edits:int>>"
    schema = docs.select(*kept, F.array().cast(kind).alias("leaks")).schema
    docs = docs.select(*kept, F.array().cast(kind).alias("leaks"))

    for q, ids, texts in _passage_blocks(benchmark, item_id, item_text):
        shared = spark.sparkContext.broadcast(index_passages(q, ids, texts))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            length = np.diff(passages.offsets)
            for batch in batches:
                for block in X.text_blocks(pc.utf8_lower(batch.column(at))):
                    part = batch.slice(block.first, block.rows)
                    leaks = part.column(len(kept)).to_pylist()
                    for row, item, end, edits in zip(*find_passages(block, passages)):
                        first = block.offsets[row]
                        begin = max(end - length[item], first)
                        chars = [int(np.count_nonzero((block.data[first:x] & 0xC0) != 0x80)) for x in (begin, end)]
                        leaks[row].append({"item_id": passages.ids[item], "start": chars[0], "end": chars[1], "edits": int(edits)})
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(leaks, pa.list_(leak))], part.schema.names)

        docs = docs.mapInArrow(search, schema)
    return docs
