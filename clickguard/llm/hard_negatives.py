"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Scores are inner products. A cover tree needs distances, so each vector gets one more
component that brings all to the same length; on that sphere, inner products with a
query fall as the angle grows. A node of the tree covers its rows within an angle, at
most half as wide as its parent's, which bounds their scores from both sides. A search
takes the node with the best bound first, leaves out nodes whose scores are outside of
what is sought, and works out the rows of the remaining leaves exactly.

Rows form one tree for every few thousand. Queries are sent to all of them in blocks of
bounded size, and each task returns its best rows only. Where the vectors have no
clusters that angles could tell apart, a tree is one leaf, and all its rows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.shared import written
from clickguard.session import ship_package

#: Rows of a tree, rows that a leaf may hold without a try to split it, and children that a node may have.
TREE, LEAF, CHILDREN = 4096, 128, 64
#: Bytes of query vectors sent to the executors at once, and queries that go down a tree together.
QUERY_BYTES, TOGETHER = 1 << 26, 512


class Node(NamedTuple):
    """Rows ``first`` to ``last`` lie within ``angle`` of row ``centre``; a leaf has no children."""

    centre: int
    angle: float
    first: int
    last: int
    children: range


class Tree:
    """A cover tree over the rows of ``vectors``, which it reorders."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        square = (vectors ** 2).sum(axis=1)
        self.length = max(1.0, np.sqrt(square.max()))
        raised = np.column_stack([vectors, np.sqrt(np.maximum(self.length ** 2 - square, 0))]) / self.length
        order = np.arange(len(ids))
        self.nodes: list[Node] = []
        ranges = [(0, len(ids))]
        for first, last in ranges:  # grows while it is read
            rows = order[first:last]
            angle = _angles(raised[rows], raised[rows[0]])
            owner = self._split(raised[rows], angle) if len(rows) > LEAF else None
            children = range(0)
            if owner is not None:
                order[first:last] = rows[np.argsort(owner, kind="stable")]
                edges = first + np.append(0, np.cumsum(np.bincount(owner)))
                children = range(len(ranges), len(ranges) + len(edges) - 1)
                ranges += list(zip(edges[:-1].tolist(), edges[1:].tolist()))
            self.nodes.append(Node(int(rows[0]), float(angle.max()), first, last, children))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres = vectors[[node.centre for node in self.nodes]]
        self.angles = np.array([node.angle for node in self.nodes])

    @staticmethod
    def _split(rows: np.ndarray, near: np.ndarray) -> np.ndarray | None:
        """The child of each row, so that every child is half as wide; None if that takes too many."""
        goal, owner = near.max() / 2, np.zeros(len(rows), np.int64)
        for child in range(1, CHILDREN + 1):
            if near.max() <= goal:
                return owner if child > 1 else None
            angle = _angles(rows, rows[near.argmax()])
            owner[angle < near] = child
            near = np.minimum(near, angle)
        return None

    def bounds(self, nodes: range, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a row below each node (column) can have."""
        scale = np.maximum(lengths, 1e-9)[:, None] * self.length
        angle = np.arccos(np.clip(queries @ self.centres[nodes.start:nodes.stop].T / scale, -1, 1))
        reach = self.angles[nodes.start:nodes.stop] + 1e-6
        return (scale * (np.cos(np.minimum(angle + reach, np.pi)) - 1e-6), scale * (np.cos(np.maximum(angle - reach, 0)) + 1e-6))


def _angles(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ centre, -1, 1))


class Search:
    """The best ``k`` rows of each query so far: a score between ``low`` and ``high``, and the label the same or another."""

    def __init__(self, queries: dict[str, np.ndarray], k: int, same_label: bool) -> None:
        self.ids, self.labels, self.vectors = queries["anchor_id"], queries["label"], queries["vector"]
        self.low, self.high = queries["low"], queries["high"]
        self.lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.k, self.same_label = k, same_label
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.zeros((len(self.ids), k), np.int64)

    def least(self, rows: np.ndarray) -> np.ndarray:
        """What a row must score to be among a query's best."""
        return np.maximum(self.low[rows], self.scores[rows, -1])

    def look_in(self, tree: Tree) -> None:
        for first in range(0, len(self.ids), TOGETHER):
            rows = np.arange(first, min(first + TOGETHER, len(self.ids)))
            waiting = [(0.0, 0, rows, np.full(len(rows), np.inf))]
            while waiting:
                _, number, rows, most = heappop(waiting)
                rows = rows[most >= self.least(rows)]
                node = tree.nodes[number]
                if len(rows) and not node.children:
                    self._compare(tree, node, rows)
                elif len(rows):
                    least, most = tree.bounds(node.children, self.vectors[rows], self.lengths[rows])
                    open_ = (most >= self.least(rows)[:, None]) & (least <= self.high[rows, None])
                    for i in np.flatnonzero(open_.any(axis=0)):
                        heappush(waiting, (-most[open_[:, i], i].max(), node.children[i], rows[open_[:, i]], most[open_[:, i], i]))

    def _compare(self, tree: Tree, node: Node, rows: np.ndarray) -> None:
        part = slice(node.first, node.last)
        score = self.vectors[rows] @ tree.vectors[part].T
        fits = ((tree.labels[part] == self.labels[rows, None]) == self.same_label) & (tree.ids[part] != self.ids[rows, None])
        fits &= (score >= self.least(rows)[:, None]) & (score <= self.high[rows, None])
        if score.shape[1] > self.k:
            fits &= score >= np.partition(np.where(fits, score, -np.inf), -self.k, axis=1)[:, -self.k, None]
        query, at = np.nonzero(fits)
        touched = np.unique(query)
        if not len(touched):
            return
        query = np.append(query, np.repeat(touched, self.k))
        scores = np.append(score[fits], self.scores[rows[touched]])
        found = np.append(tree.ids[part][at], self.found[rows[touched]])
        order = np.lexsort((found, -scores, query))
        query, scores, found = query[order], scores[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.scores[rows[query[best]], place[best]] = scores[best]
        self.found[rows[query[best]], place[best]] = found[best]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def _best_rows(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best ``rows`` of every query: ``anchor_id``, ``positive_id``, ``found``, ``score`` and ``rank``."""
    queries = written(queries, "negative-queries")
    n, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = 1 + n * 8 * (width or 0) // QUERY_BYTES
    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks))
    schema = "anchor_id long, positive_id long, found long, score double"

    def search_block(number: int) -> DataFrame:
        sent = queries.where(block == number).toArrow().combine_chunks()
        arrays = {c: _matrix(sent[c].combine_chunks()) if c == "vector" else sent[c].to_numpy() for c in sent.column_names}
        shared = queries.sparkSession.sparkContext.broadcast(arrays)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Search(shared.value, k, same_label)
            for batch in batches:
                for first in range(0, batch.num_rows, TREE):
                    ids, labels, vectors = batch.slice(first, TREE).columns
                    state.look_in(Tree(ids.to_numpy(), labels.to_numpy(), _matrix(vectors)))
            query, place = np.nonzero(state.scores > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (
                shared.value["anchor_id"][query], shared.value["positive_id"][query], state.found[query, place], state.scores[query, place])],
                ["anchor_id", "positive_id", "found", "score"])

        return written(rows.select("vec_id", "label", "vector").mapInArrow(search, schema), "negative-candidates")

    found = reduce(DataFrame.union, map(search_block, range(blocks)))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), whole.alias("vector"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window below it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components
    times ``scale`` are rounded down, so that scores are whole numbers, exact below 2**53. An
    anchor's positives are the ``positives`` other rows of its label that score most. A negative
    scores ``least_percent`` to ``most_percent`` of the positive's score. Ties go to the smaller
    ``vec_id``. Rows with a null, or with a component that is null or not finite, take no part; a
    shorter vector counts as filled up with zeros. Anchors without positives, and positives
    without negatives, have no row.
    """
    ship_package(vectors.sparkSession)
    usable = _usable(vectors, scale).withColumn("_size", F.size("vector"))
    rows, width = usable.agg(F.count("*"), F.max("_size")).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), (width or 0) - F.col("_size")))
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, rows // (16 * TREE))
    usable = written(usable.select("vec_id", "label", filled.alias("vector")).repartitionByRange(parts, "label", "vec_id"), "negative-vectors")

    anchors = usable.join(vectors.where(is_anchor).select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    everything = [F.lit(bound).cast("double").alias(name) for name, bound in (("low", "-Infinity"), ("high", "Infinity"))]
    found = _best_rows(usable, anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", "vector", *everything), positives, True)
    pairs = written(found.select("anchor_id", F.col("found").alias("positive_id"), F.col("score").cast("long").alias("positive_score")), "positives")

    low, high = F.lit(least_percent) * F.col("positive_score"), F.lit(most_percent) * F.col("positive_score")
    hundred = F.lit(100)
    window = [((low + F.pmod(-low, hundred)) / hundred).alias("low"), ((high - F.pmod(high, hundred)) / hundred).alias("high")]
    windows = pairs.join(anchors, "anchor_id").select("anchor_id", "positive_id", "label", "vector", *window).where("low <= high")
    return _best_rows(usable, windows, negatives, False).join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"))
