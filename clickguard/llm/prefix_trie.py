"""Conversations that begin alike, as a tree: what sharing their first turns would save.

A node stands for a distinct sequence of first turns. Sums over a node's subtree come
from an Euler tour: each node has an arc that enters it and one that leaves it, and the
sum between the two is a difference of prefix sums along the tour. The tour is a linked
list over all arcs, ranked in two steps: parts of the list that lie within one partition
are added up there, and the rest by pointer jumping, whose passes grow with the
logarithm of what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.shared import written
from clickguard.operators.ordering import global_rank, previous_row
from clickguard.session import ship_package

#: Turns of one conversation, and arcs of the tour, that one task takes at a time.
TURNS, ARCS = 1024, 1 << 20

WORD = r"[^\x20\x09-\x0D]+"
_SUMS = ("position", "leaves", "saved")


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node; ``ends`` names the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``role`` and ``text``: each conversation's turns, numbered from 1.

    Turns are ordered by ``turn``, a null first; equal ones have a fixed order that depends
    on role and text. A null role or text is empty. Rows without ``conv_id`` are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ranked = global_rank(rows.withColumn("_tie", F.xxhash64("role", "text")), [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("_tie")])
    first = ranked.groupBy("conv_id").agg(F.min("rank").alias("_first"))
    return ranked.join(first, "conv_id").select("conv_id", (F.col("rank") - F.col("_first") + 1).alias("depth"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the keys of the sequence that it ends (``a``, ``b``) and of the one before it.

    A key is the exclusive or of the hashes of all turns so far, each hashed with its place;
    two keys of 64 bits tell sequences apart. Long conversations are taken in pieces.
    """
    rows = turns.select("conv_id", "depth", F.xxhash64("depth", "role", "text").alias("ha"), F.xxhash64("text", "role", "depth").alias("hb"),
                        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.expr(f"depth div {TURNS}").alias("piece"))
    rows = written(rows, "trie-turns")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(F.bit_xor("ha").alias("a"), F.bit_xor("hb").alias("b"))
    pieces = pieces.select("conv_id", "piece", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = rows.join(pieces, ["conv_id", "piece"]).select(
        "conv_id", "depth", "words", "ha", "hb", *(F.bit_xor(f"h{c}").over(so_far).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"))
    return keyed.select("conv_id", "depth", "words", "a", "b", *(F.col(c).bitwiseXOR(F.col(f"h{c}")).alias(f"up_{c}") for c in "ab"))


def _add_up_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the list within one partition; ``before`` then names an arc elsewhere, or nothing."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("arc")
    arc, before = table["arc"].to_numpy(), table["before"].fill_null(-1).to_numpy().copy()
    sums = np.stack([table[c].to_numpy() for c in _SUMS])
    at = np.minimum(np.searchsorted(arc, before), len(arc) - 1)
    pointer = np.where(arc[at] == before, at, -1)
    while len(live := np.flatnonzero(pointer >= 0)):
        to = pointer[live]
        sums[:, live] += sums[:, to]
        before[live] = before[to]
        pointer[live] = pointer[to]
    yield pa.RecordBatch.from_arrays([pa.array(arc), pa.array(before, mask=before < 0), *map(pa.array, sums)], ["arc", "before", *_SUMS])


def rank_list(arcs: DataFrame, block: int = ARCS) -> DataFrame:
    """Prefix sums of ``position``, ``leaves`` and ``saved`` along a linked list.

    Each row names the one before it; the first has a null ``before``.
    """
    runs = arcs.repartitionByRange(1 + arcs.count() // block, "arc").mapInArrow(_add_up_runs, arcs.select("arc", "before", *_SUMS).schema)
    runs = written(runs, "tour-runs")
    ends = written(runs.join(runs.select(F.col("before").alias("arc")).distinct(), "arc", "left_semi"), "tour-jumps")
    while ends.where("before is not null").first():
        ends = written(_jump(ends, ends), "tour-jumps")
    return _jump(runs, ends)


def _jump(rows: DataFrame, to: DataFrame) -> DataFrame:
    to = to.select(F.col("arc").alias("before"), F.col("before").alias("_further"), *(F.col(c).alias(f"_{c}") for c in _SUMS))
    return rows.join(to, "before", "left").select(
        "arc", F.col("_further").alias("before"), *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _SUMS))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The tree of all conversations' first turns, with sums over every subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as ``numbered_turns``
    does; other columns are ignored. ``conversations`` may name further ``conv_id`` without
    turns. A node belongs to all conversations that begin with its turns and is named by the
    smallest of them and its depth; the root has depth 0. Nodes have ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``: over the subtree, the words of each
    node's last turn times the conversations beyond the first. A node lies below another when
    its ``enter`` and ``leave`` lie between the other's. Without conversations there is no node.
    """
    ship_package(turns.sparkSession)
    prefixes = written(_prefixes(numbered_turns(turns)), "trie-prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast(ids.schema[0].dataType)).where("conv_id is not null"))
    zero = F.lit(0).cast("long")
    every = prefixes.union(ids.distinct().select("conv_id", *[zero] * 4, *[F.lit(None).cast("long")] * 2))
    nodes = every.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"))
    nodes = global_rank(nodes, [F.col("conv_id"), F.col("depth")], "node")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                         F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    nodes = written(nodes.join(above, ["depth", "up_a", "up_b"], "left"), "trie-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.max("node").alias("last"))
    siblings = previous_row(nodes.where("parent is not null").select("parent", "node", "conv_id"), ["parent"], "node", "conv_id", [], ARCS)
    nodes = written(nodes.join(children, "node", "left").join(siblings.select("node", F.col("_prev.node").alias("sibling")), "node", "left")
                    .fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")
    one, leaf = F.lit(1).cast("long"), (F.col("n_children") == 0).cast("long")
    enter = nodes.select((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("sibling") + 1, 2 * F.col("parent")).alias("before"),
                         one.alias("position"), leaf.alias("leaves"), "saved")
    leave = nodes.select((2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * F.col("last") + 1, 2 * F.col("node")).alias("before"), one, zero, zero)
    tour = rank_list(written(enter.union(leave), "tour"))
    sums = tour.groupBy(F.expr("arc div 2").alias("node")).agg(
        F.min("position").alias("enter"), F.max("position").alias("leave"),
        *((F.max(c) - F.min(c)).alias(f"_{c}") for c in ("leaves", "saved")))
    result = nodes.join(sums, "node").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", (F.col("_leaves") + leaf).alias("n_leaves"),
        (F.col("_saved") + F.col("saved")).alias("saved_tokens"), "enter", "leave")
    last = every.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    return PrefixTrie(result, last.join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("conv_id", "node"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` at each ``node``, ascending and joined by commas.

    A digest needs its ids in order, so they are joined to pieces in parallel first, and
    the pieces of a node pass through one task, one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, conv = (batch.column(i).to_numpy() for i in range(2))
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1])[:len(node)])
            pieces = [",".join(map(str, part.tolist())) for part in np.split(conv, first[1:])] if len(node) else []
            yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(conv[first]), pa.array(pieces, pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == current:
                    running.update(b",")
                else:
                    done += [(current, running.hexdigest())] if running else []
                    current, running = node, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([running.hexdigest()])], ["node", "sha256"])

    ids = ends.select("node", F.col("conv_id").cast("long")).repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ids.mapInArrow(join, "node long, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node long, sha256 string")
