"""Array operations over whole Arrow text columns: blocks of rows, word spans, hashes.

The operators that run inside Spark's Arrow batches share these helpers. They
work on the UTF-8 bytes of many texts at once, so no Python code runs per word.
A block holds whole texts only; a text longer than the block size is a block of
its own, and takes about 50 times its size in memory while it is worked on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

#: Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for every byte but the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Texts of consecutive rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Words of a block, in order: row within the block and byte range."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(block: Block, is_word: np.ndarray = NOT_SPACE) -> Spans:
    """Maximal runs of word bytes; a run ends where its row ends."""
    inside = is_word[block.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = block.offsets[:-1], block.offsets[1:] - 1
    filled = last >= first
    first, last = first[filled], last[filled]
    starts[first] = inside[first]
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Spans(rows_of(start, block.offsets), start, np.flatnonzero(ends) + 1)


def rows_of(position: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that each of the sorted byte positions belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(position, offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= BLOCK_BYTES + 1:
            _powers[int(base)] = table
    return table


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]`` (unsigned 64-bit codes), equal for equal ranges.

    One running sum serves every range, so overlapping ranges cost nothing extra.
    """
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_STEP, n + 1)[:n], out=total[1:])
    hashed = (total[end] - total[start]) * _power_table(_STEP_INVERSE, n + 1)[start]
    return mix(hashed + (end - start).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte, for ``range_hashes``."""
    return _BYTE_CODES[data]


def word_hashes(block: Block, spans: Spans, lower: bool = True) -> np.ndarray:
    """64-bit hash of every word, of its A-Z lower-cased form by default."""
    return range_hashes(byte_codes(LOWER[block.data] if lower else block.data), spans.start, spans.end)


def gather_ranges(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for all ranges."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(start - (ends - length), length) + np.arange(total)]


def list_column(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over UTF-8 bytes."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data)),
    ]).cast(pa.string())
