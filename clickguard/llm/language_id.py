"""Language identification with high-dimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is the product
of its letters' vectors, each permuted by its place in the run, so that ``abc`` and
``bac`` differ. A text's vector is the sum over all its runs, a language's that of
all its texts; a text gets the language whose vector makes the smallest angle with
its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import texts as X
from clickguard.llm.bpe import _code_points
from clickguard.session import ship_package

#: Length of the vectors. The cosine of two unrelated texts is about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 1024
#: Letters are told apart by this many codes; a space, digit or sign is code 0.
CODES = 128
UNDETERMINED = "und"


class Profiles(NamedTuple):
    """The learned languages, by name, and the unit vector of each."""

    languages: list[str]
    vectors: np.ndarray


def letter_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2, (CODES, dimensions), dtype=np.int8) * 2 - 1


@lru_cache(maxsize=1)
def _letter_table() -> tuple[np.ndarray, np.ndarray]:
    """Code of every code point, and whether it is a letter. Marks, such as vowel signs, have codes but are none."""
    kinds = np.array([unicodedata.category(chr(cp))[0] for cp in range(0x110000)])
    # letters beyond a-z share the codes from 27 on; neighbours in an alphabet get different ones
    table = np.where(np.isin(kinds, ["L", "M"]), 27 + np.arange(0x110000) % (CODES - 27), 0).astype(np.uint8)
    table[97:123] = np.arange(1, 27)
    return table, kinds == "L"


def _letter_codes(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts end to end, each with a 0 before and after; offsets; letters per text."""
    lowered = pc.utf8_lower(pc.fill_null(text.cast(pa.large_string()), ""))
    table, is_letter = _letter_table()
    counts = []
    codes = []
    for block in X.text_blocks(lowered):
        chars, at = _code_points(block.data)
        code = table[chars].astype(np.int64)
        row = X.rows_of(at, block.offsets)
        counts.append(np.bincount(row[is_letter[chars]], minlength=block.rows))
        length = np.bincount(row, minlength=block.rows) + 2
        ends = np.cumsum(length)
        out = np.zeros(ends[-1], dtype=np.int64)
        out[np.arange(len(at)) + 2 * row + 1] = code
        codes.append((out, length))
    lengths = np.concatenate([n for _, n in codes])
    return np.concatenate([c for c, _ in codes]), np.concatenate([[0], np.cumsum(lengths)]), np.concatenate(counts)


def bundle(text: pa.Array, letters: np.ndarray, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the run vectors of each text, or of each group of texts, and the letters in each text.

    A run has a letter in its middle, so a word's first and last letters show, and
    spaces or signs in a row count for nothing.
    """
    codes, offsets, count = _letter_codes(text)
    middle = np.flatnonzero(codes)
    row = X.rows_of(middle, offsets)
    if group is not None:
        row = group[row]
        order = np.argsort(row, kind="stable")
        row, middle = row[order], middle[order]
    rows = len(text) if group is None else int(group.max(initial=-1)) + 1
    run = (codes[middle - 1] * CODES + codes[middle]) * CODES + codes[middle + 1]
    seen = np.zeros(CODES ** 3, dtype=np.int32)
    seen[run] = 1
    kinds = np.flatnonzero(seen)
    seen[kinds] = np.arange(len(kinds))
    which = seen[run]
    a, b, c = kinds // CODES ** 2, kinds // CODES % CODES, kinds % CODES
    bound = (np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]).astype(np.float32)
    vectors = np.zeros((rows, letters.shape[1]), dtype=np.float32)
    step = max(1, (1 << 22) // max(1, len(kinds)))  # a few texts at a time keep the table of run counts small
    for start in range(0, rows, step):
        i, j = np.searchsorted(row, [start, start + step])
        part = min(step, rows - start)
        table = np.bincount((row[i:j] - start) * len(kinds) + which[i:j], minlength=part * len(kinds))
        vectors[start:start + part] = table.reshape(part, -1).astype(np.float32) @ bound
    return vectors, count


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Bundle the vectors of all labelled texts by language.

    Rows without a language, and texts without a letter, teach nothing. Each task
    sums its texts before anything moves; the driver gets one vector a language.
    """
    ship_package(labelled.sparkSession)
    letters = letter_vectors()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in X.text_blocks(batch.column(0)):
                part = batch.slice(block.first, block.rows)
                names = part.column(1).dictionary_encode()
                vectors, _ = bundle(part.column(0), letters, names.indices.to_numpy(zero_copy_only=False))
                for name, vector in zip(names.dictionary.to_pylist(), vectors):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                ["lang", "vector"])

    rows = (labelled.where(F.col(lang).isNotNull()).select(F.col(text).cast("string"), F.col(lang).cast("string"))
            .mapInArrow(add_up, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("vector"))
            .orderBy("lang").collect())
    vectors = np.array([[e.x for e in r.vector] for r in rows], dtype=np.float64).reshape(len(rows), DIMENSIONS)
    known = np.linalg.norm(vectors, axis=1) > 0
    languages, vectors = [r.lang for r, k in zip(rows, known) if k], vectors[known]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles(languages, vectors)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's vector (0 to 1).

    A null text, one without a letter, and any text if nothing was learned, gets
    ``und`` and 0. Of equally near languages the first by name wins. Columns
    already named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    letters = letter_vectors()
    languages = np.array([*profiles.languages, UNDETERMINED], dtype=object)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    at = kept.index(text)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.text_blocks(batch.column(at)):
                part = batch.slice(block.first, block.rows)
                best, score = np.full(block.rows, len(languages) - 1), np.zeros(block.rows)
                if len(languages) > 1:
                    vectors, count = bundle(part.column(at), letters)
                    near = vectors @ profiles.vectors.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                    best = np.where(count > 0, near.argmax(axis=1), best)
                    score = np.where(count > 0, np.clip(near.max(axis=1), 0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages[best], pa.string()), pa.array(score)], schema.names)

    return docs.select(*kept).mapInArrow(identify, schema)
