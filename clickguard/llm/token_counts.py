"""Number of tokens in each text under a unigram language model of tokens.

The best split of a word is the one with the highest sum of token scores. Words
that begin alike share that work: the distinct words of a block of texts form a
trie, the best score of each prefix is computed once, and the count of tokens at
a word's last node serves every place where the word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickguard.llm import texts as X
from clickguard.llm.bpe import Vocabulary, read_vocabulary, split_words
from clickguard.session import ship_package

_BASE = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """Hashes of all tokens, sorted, with their scores, and the longest token's length."""

    codes: np.ndarray
    scores: np.ndarray
    longest: int


def zipf_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Log probability of each token if frequency falls in inverse proportion to its id.

    Ids follow the order in which merges were learned, from frequent to rare.
    Single bytes are there so that every text has a split; they count as rarest.
    """
    length = np.diff(vocabulary.token_offsets)
    rank = np.arange(1, len(length) + 1, dtype=np.float64)
    rank[length == 1] = len(length)
    return -np.log(rank) - np.log(np.sum(1 / rank))


def piece_table(vocabulary: Vocabulary, scores: np.ndarray) -> Pieces:
    length = np.diff(vocabulary.token_offsets)
    text = vocabulary.token_bytes.tobytes()
    usable = length > 0
    usable[list(vocabulary.special.values())] = False
    codes = np.zeros(len(length), dtype=np.uint64)
    for i in np.flatnonzero(usable):
        code = 0
        for byte in text[vocabulary.token_offsets[i]:vocabulary.token_offsets[i + 1]]:
            code = (code * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        codes[i] = code
    codes, scores = codes[usable], scores[usable]
    order = np.argsort(codes)
    return Pieces(codes[order], scores[order], int(length[usable].max()))


def count_word_tokens(data: np.ndarray, start: np.ndarray, length: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Tokens in the best split of each word ``data[start:start + length]``; of equal splits, the shortest.

    One step handles one level of the trie. ``codes``, ``best`` and ``count`` hold,
    for each node, the hash, best score and token count of its last prefixes, the
    nearest first.
    """
    result = np.zeros(len(start), dtype=np.int64)
    word, node = np.arange(len(start)), np.zeros(len(start), dtype=np.int64)
    codes, best, count = np.zeros((1, 1), np.uint64), np.zeros((1, 1)), np.zeros((1, 1), np.int32)
    powers = np.cumprod(np.full(pieces.longest, _BASE))
    depth = 0
    while True:
        ended = length[word] == depth
        result[word[ended]] = count[node[ended], 0]
        word, node = word[~ended], node[~ended]
        if not len(word):
            return result
        step = data[start[word] + depth].astype(np.int64)
        edges, node = np.unique(node << 8 | step, return_inverse=True)
        parent, byte = edges >> 8, (edges & 255).astype(np.uint64)
        code = codes[parent, 0] * _BASE + byte + np.uint64(1)
        codes, best, count = codes[parent], best[parent], count[parent]
        last = code[:, None] - codes * powers[:codes.shape[1]]  # the last 1, 2, 3 ... bytes of each prefix
        i = np.minimum(np.searchsorted(pieces.codes, last), len(pieces.codes) - 1)
        score = np.where(pieces.codes[i] == last, best + pieces.scores[i], -np.inf)
        top = score.max(axis=1)
        fewest = np.where(score == top[:, None], count, np.iinfo(np.int32).max).min(axis=1) + 1
        keep = pieces.longest - 1
        codes = np.column_stack([code, codes[:, :keep]])
        best = np.column_stack([top, best[:, :keep]])
        count = np.column_stack([fewest.astype(np.int32), count[:, :keep]])
        depth += 1


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (long) for each whole text; no rows are exchanged.

    ``tokenizer`` is the path of a byte-level tokenizer file; its split rule gives
    the words and its token ids the scores. A special token's string counts as one
    word and one token. Null and empty texts have none. Columns already named
    ``n_words`` or ``n_tokens`` are replaced; repeated rows are counted each on
    its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(tokenizer)
    special = vocabulary.special
    shared = spark.sparkContext.broadcast(piece_table(vocabulary, zipf_scores(vocabulary)))
    kept = [c for c in docs.columns if c not in ("n_words", "n_tokens")]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    at = kept.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.text_blocks(batch.column(at)):
                begin, token = split_words(block, special)
                length = np.diff(np.append(begin, len(block.data)))[:len(begin)]
                code = X.range_hashes(X.byte_codes(block.data), begin, begin + length)
                _, sample, which = np.unique(code, return_index=True, return_inverse=True)
                tokens = count_word_tokens(block.data, begin[sample], length[sample], shared.value)[which]
                tokens[token >= 0] = 1
                row = X.rows_of(begin, block.offsets)
                words = np.bincount(row, minlength=block.rows)
                total = np.bincount(row, weights=tokens, minlength=block.rows).astype(np.int64)
                rows = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(words), pa.array(total)], schema.names)

    return docs.select(*kept).mapInArrow(count, schema)
