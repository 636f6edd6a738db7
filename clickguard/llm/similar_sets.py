"""Texts whose sets of word runs have a Jaccard similarity above a threshold, exactly.

Two sets that similar share one of their first few elements under any order that
holds for all sets. Here elements of one set alone come first and frequent ones last,
so texts that only quote the same passages are not brought together. What the relation
of sets to each other can tell is not computed again:

* Equal sets are one set from the start.
* Of all sets that share an element, a few leaders are compared with the others: those
  with the fewest rare elements, which lie in the middle of a group of near copies.
* Sets that have half or more in common with one leader are its family. How they relate
  to each other follows from where each differs from the leader: two sets differ in what
  only one of the two differences holds. So a family is joined on differences alone, and
  sets that differ too much in ways of their own are left out before that.
* Sets of different families meet in the lists of elements. A list is skipped as far as
  it belongs to one family; only sets outside of its largest family meet the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import texts as X
from clickguard.llm.components import connected_components
from clickguard.llm.shared import release_exchanges, written
from clickguard.session import ship_package

#: Words in a run, and the least similarity in percent.
WORDS, PERCENT = 5, 80
#: An element in this many sets counts as frequent and comes last in the order; a
#: larger corpus takes a higher number, so that at most MAX_FREQUENT elements are broadcast.
FREQUENT, MAX_FREQUENT = 30, 1 << 21
#: Size of the bit tables that keep elements and sets without a partner out of the exchange.
TABLE_BITS = 27

#: Leaders of each list, and how many of all its leaders a set is compared with.
LEADERS = 3


class Sets(NamedTuple):
    """Distinct runs of each text of a block, sorted: ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    signature: np.ndarray


def shingle_sets(block: X.Block, words: int = WORDS) -> Sets:
    """A text of fewer words has one run, all of its words; one without words has none."""
    spans = X.word_spans(block)
    code = X.word_hashes(block, spans)
    first = np.searchsorted(spans.row, np.arange(block.rows + 1))
    last = first[spans.row + 1]
    start = np.arange(len(code))
    keep = (start + words <= last) | (start == first[spans.row])
    start, row = start[keep], spans.row[keep]
    runs = X.range_hashes(code, start, np.minimum(start + words, last[keep]))
    edges = np.searchsorted(row, np.arange(block.rows + 1))
    for i in np.flatnonzero(np.diff(edges) > 1):  # many small sorts take a fraction of one by row and run
        runs[edges[i]:edges[i + 1]].sort()
    new = np.append(True, (runs[1:] != runs[:-1]) | (row[1:] != row[:-1]))[:len(runs)]
    runs, row = runs[new], row[new]
    offsets = np.searchsorted(row, np.arange(block.rows + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(X.mix(runs))])
    size = np.diff(offsets)
    return Sets(runs, offsets, X.mix(total[offsets[1:]] - total[offsets[:-1]] + size.astype(np.uint64)))


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Sets]]:
    """Element, set within the block and size of the set, for the distinct sets of each block."""
    for batch in batches:
        for block in X.text_blocks(batch.column(0)):
            sets = shingle_sets(block)
            size = np.diff(sets.offsets)
            _, own = np.unique(sets.signature, return_index=True)
            own = own[size[own] > 0]
            yield X.gather_ranges(sets.codes, sets.offsets[own], size[own]), np.repeat(own, size[own]), size, sets


def _shared_elements(texts: DataFrame, elements: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit table of the elements in two sets or more, and the frequent elements, sorted.

    Elements go by the top 27 to 59 of their bits, 32 of them kept: two that agree in
    those count as one, which may cost a comparison and never loses one.
    """
    parts = 1 << min(TABLE_BITS - 6, max(4, (elements >> 21).bit_length()))
    shift = np.uint64(64 - parts.bit_length() + 1)
    low = np.uint64(int(shift) - 32)
    often = max(FREQUENT, elements // MAX_FREQUENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, *_ in _blocks(batches):
            codes = np.sort(codes)
            edges = np.searchsorted((codes >> shift).astype(np.int64), np.arange(parts + 1))
            codes = (codes >> low).astype(np.uint32)
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([
                pa.array(filled.astype(np.int32)),
                pa.array([codes[edges[i]:edges[i + 1]].tobytes() for i in filled], pa.binary())], ["part", "codes"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for b in batches for c in b.column(1)])
        codes, n = np.unique(codes, return_counts=True)
        table = np.zeros((1 << TABLE_BITS) // parts, dtype=bool)
        table[codes[n > 1] >> np.uint32(32 - TABLE_BITS + parts.bit_length() - 1)] = True
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(table, bitorder="little").tobytes()], pa.binary()),
            pa.array([codes[n >= often].tobytes()], pa.binary())], ["part", "bits", "frequent"])

    merged = texts.mapInArrow(send, "part int, codes binary").groupBy("part").applyInArrow(
        merge, "part int, bits binary, frequent binary")
    table, frequent = np.zeros((1 << TABLE_BITS) // 8, np.uint8), [np.zeros(0, np.uint64)]
    for row in merged.toLocalIterator():
        width = len(table) // parts
        table[row.part * width:(row.part + 1) * width] = np.frombuffer(row.bits, np.uint8)
        frequent.append((np.uint64(row.part) << np.uint64(32)) + np.frombuffer(row.frequent, np.uint32).astype(np.uint64))
    del merged
    release_exchanges(texts.sparkSession)
    return table, np.sort(np.concatenate(frequent))


def _has(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _first_elements(texts: DataFrame, elements: int, percent: int, shared: Broadcast) -> DataFrame:
    """The elements by which each set finds those like it: ``element``, ``set`` and ``size``.

    ``own`` counts the set's elements that no other set has, ``rarity`` is the share of its
    elements that are not frequent, those of its own counting twice.
    """
    parts = 1 << min(TABLE_BITS - 6, max(4, (elements >> 21).bit_length()))
    shift = np.uint64(32 - parts.bit_length() + 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        for codes, own, size, sets in _blocks(batches):
            short = codes >> shift
            at = np.minimum(np.searchsorted(frequent, short), max(0, len(frequent) - 1))
            late = frequent[at] == short if len(frequent) else np.zeros(len(codes), dtype=bool)
            met = _has(table, _slot(codes))
            alone = np.bincount(own, weights=~met, minlength=len(size)).astype(np.int32)
            rarity = (np.bincount(own, weights=~late, minlength=len(size)) + alone) / np.maximum(size, 1)
            order = np.argsort(own * 4 + met + late, kind="stable")  # codes of a set are sorted already
            codes, own, met = codes[order], own[order], met[order]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            n = size[own]
            keep = (place <= n - -(-percent * n // 100)) & met
            yield pa.RecordBatch.from_arrays([
                pa.array(codes[keep].view(np.int64)), pa.array(sets.signature[own[keep]].view(np.int64)),
                pa.array(n[keep].astype(np.int32)), pa.array(alone[own[keep]]), pa.array(rarity[own[keep]])],
                ["element", "set", "size", "own", "rarity"])

    return texts.mapInArrow(choose, "element long, set long, size int, own int, rarity double").distinct()


def _needed_sets(texts: DataFrame, sources: DataFrame, wanted: DataFrame, shared: Broadcast) -> DataFrame:
    """Size and shared elements of the sets in ``wanted``, and of a few more that share their bits.

    ``sources`` names a text for each set by its hash, so that no other text is cut into runs again.
    """
    slots = sources.join(wanted.distinct(), "set", "left_semi").select(F.shiftrightunsigned("text_hash", 64 - TABLE_BITS).alias("slot")).select(
        F.expr("slot div 32768").alias("bucket"), (F.col("slot") % 32768).alias("bit"))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in slots.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        table[row.bucket * 4096:(row.bucket + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    wanted_bits = texts.sparkSession.sparkContext.broadcast(table)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # a task sends each set once
        needed = (b.filter(pa.array(_has(wanted_bits.value, _slot(b.column(1).to_numpy().view(np.uint64))))) for b in batches)
        for _, _, size, sets in _blocks(needed):
            hit = np.array([i for i in np.flatnonzero(size) if not (s := int(sets.signature[i])) in sent and not sent.add(s)], dtype=np.int64)
            values = X.gather_ranges(sets.codes, sets.offsets[hit], size[hit])
            met = _has(shared.value[0], _slot(values))
            offsets = np.concatenate([[0], np.cumsum(met)])[np.concatenate([[0], np.cumsum(size[hit])])]
            yield pa.RecordBatch.from_arrays([
                pa.array(sets.signature[hit].view(np.int64)), pa.array(size[hit].astype(np.int32)),
                X.list_column(pa.array(values[met].view(np.int64)), offsets)], ["set", "size", "elements"])

    return texts.mapInArrow(send, "set long, size int, elements array<long>").groupBy("set").agg(
        F.first("size").alias("size"), F.first("elements").alias("elements"))


def _least_shared(size: Column, other: Column, percent: int) -> Column:
    """How many first elements two sets of these sizes share if they are similar enough.

    All that two sets have in common lies in the first elements of both or in the rest
    of one. Null if their sizes alone rule it out.
    """
    small, large = F.least(size, other), F.greatest(size, other)
    least = F.ceil(percent * (small + large) / (100.0 + percent) - 1e-9) - F.ceil(percent * large / 100.0 - 1e-9) + 1
    return F.when(100 * small >= percent * large, F.greatest(least, F.lit(1)))


def _compared(texts: DataFrame, sources: DataFrame, pairs: DataFrame, percent: int, shared: Broadcast) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` with their sizes, shared elements, and whether they are ``similar``."""
    pairs = written(pairs, "set-pairs")
    sets = written(_needed_sets(texts, sources, pairs.select(F.explode(F.array("a", "b")).alias("set")), shared), "sets")
    left, right = (sets.select(F.col("set").alias(x), F.col("size").alias(f"{x}_size"), F.col("elements").alias(f"{x}_elements")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("a_elements", "b_elements")))
    return both.withColumn("similar", 100 * F.col("common") >= percent * (F.col("a_size") + F.col("b_size") - F.col("common")))


def _pairs_with_leaders(first: DataFrame) -> DataFrame:
    """Each set (``b``) with the leaders (``a``) that share most of its lists and may have half in common with it."""
    rank = F.struct("rarity", "set", "size", "own")
    third = F.pmod(F.xxhash64("set"), F.lit(LEADERS))
    leaders = first.groupBy("element").agg(F.array_compact(F.array(*(
        F.min(F.when(third == i, rank)) for i in range(LEADERS)))).alias("leaders"))
    met = first.join(leaders, "element").select("set", "size", "own", "rarity", F.explode("leaders").alias("leader"))
    most = F.least(F.col("size") - F.col("own"), F.expr("leader.size - leader.own"))
    met = met.where((F.col("set") != F.col("leader.set")) & (3 * most >= F.col("size") + F.col("leader.size")))
    pairs = met.groupBy("set", "rarity", "leader").agg((-F.count("*")).alias("order"))
    best = pairs.groupBy("set", "rarity").agg(F.sort_array(F.collect_list(F.struct("order", "leader"))).alias("best"))
    return best.select(F.col("set").alias("b"), F.col("rarity").alias("b_rarity"), F.explode(F.slice("best", 1, LEADERS)).alias("best")).select(
        F.col("best.leader.set").alias("a"), F.col("best.leader.rarity").alias("a_rarity"), "b", "b_rarity")


def _families(compared: DataFrame) -> DataFrame:
    """Each set that has half or more in common with a more central leader, and where it differs from it.

    A set's ``excess`` is the size of that difference less the set's share of the difference that two
    similar sets may have. Two sets of a family are similar if their excesses add up to no more than
    twice what their differences share.
    """
    near = compared.where((3 * F.col("common") >= F.col("a_size") + F.col("b_size"))
                          & (F.struct("a_rarity", "a") < F.struct(F.col("b_rarity").alias("a_rarity"), F.col("b").alias("a"))))
    difference = F.concat(F.array_except("a_elements", "b_elements"), F.array_except("b_elements", "a_elements"))
    return near.groupBy(F.col("b").alias("set")).agg(F.min(F.struct(
        "a_rarity", F.col("a").alias("family"), F.col("b_size").alias("size"),
        (F.col("b_size") - F.size("b_elements")).alias("own"), difference.alias("difference"))).alias("near")).select(
            "set", "near.family", "near.size", "near.own", "near.difference")


def _excess(size: Column, difference: Column, percent: int) -> Column:
    return ((100 + percent) * difference - (100 - percent) * size).cast("long")


def _links_to_centres(families: DataFrame, percent: int) -> DataFrame:
    """Links of each family's sets with the one of least excess.

    Two sets whose excesses add up to nothing are similar whatever their differences share,
    and then both are similar to that one.
    """
    sets = families.select("family", "set", _excess(F.col("size"), F.col("own") + F.size("difference"), percent).alias("excess"))
    centre = sets.groupBy("family").agg(F.min(F.struct("excess", "set")).alias("centre"))
    return sets.join(centre, "family").where("set != centre.set and excess + centre.excess <= 0").select(
        F.col("centre.set").alias("a"), F.col("set").alias("b"))


def _links_in_families(families: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The other links between sets of a family, found by what their differences share."""
    sets = families.join(groups, F.col("set") == F.col("node"), "left").withColumns({
        "group": F.coalesce("component", "set"),
        "excess": _excess(F.col("size"), F.col("own") + F.size("difference"), percent)}).drop("node", "component")
    mixed = sets.groupBy("family").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("family")
    lists = sets.join(mixed, "family").select("family", "set", "group", "excess", F.explode("difference").alias("element"))
    several = lists.groupBy("family", "element").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    lists = written(lists.join(several, ["family", "element"]), "set-differences")

    # what a set can make up for at most: a partner's excess must not be higher
    reach = lists.groupBy("family", "set", "group", "excess").agg(
        (2 * (100 + percent) * F.count("*") - F.col("excess")).alias("reach"))
    sizes = reach.groupBy("family", "group").agg(
        F.count("*").alias("n"), F.min("excess").alias("least"), F.max("reach").alias("most"))
    # the largest group of a family is one side, all other groups the other; those meet each other too
    top = sizes.groupBy("family").agg(F.max(F.struct("n", "group")).alias("top")).select("family", F.col("top.group").alias("top"))
    limits = sizes.join(top, "family").groupBy("family", "top").agg(
        F.min(F.when(F.col("group") != F.col("top"), F.col("least"))).alias("least"),
        F.max(F.when(F.col("group") != F.col("top"), F.col("most"))).alias("most"), F.max("most").alias("most_of_all"))
    able = reach.join(limits, "family").where(F.when(
        F.col("group") == F.col("top"), (F.col("reach") >= F.col("least")) & (F.col("excess") <= F.col("most"))
    ).otherwise(F.col("excess") <= F.col("most_of_all"))).select("family", "set", "reach")
    pairs = _across(lists.join(able, ["family", "set"]), ["family", "element"], "group", ["excess", "reach"]).where(
        "excess <= a_reach and a_excess <= reach")
    return pairs.groupBy(F.least("a", "set").alias("a"), F.greatest("a", "set").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.col("a_excess") + F.col("excess")).alias("excess")).where(
            2 * (100 + percent) * F.col("shared") >= F.col("excess")).select("a", "b")


def _across(lists: DataFrame, keys: list[str], group: str, others: list[str]) -> DataFrame:
    """Pairs of sets in a list that belong to different groups; lists of one group are skipped.

    Only sets outside of a list's largest group look for partners. The one that looks is ``a``, its
    columns start with ``a_``; in another list the same two may stand the other way round.
    """
    largest = lists.groupBy(*keys, group).count().groupBy(*keys).agg(
        F.max(F.struct("count", group)).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    mixed = lists.join(largest.select(*keys, F.col(f"top.{group}").alias("top")), keys)
    outside = mixed.where(F.col(group) != F.col("top")).select(
        *keys, F.col("set").alias("a"), *(F.col(c).alias(f"a_{c}") for c in [group, *others]))
    return outside.join(mixed, keys).where((F.col(group) != F.col(f"a_{group}")) & ((F.col(group) == F.col("top")) | (F.col("a") < F.col("set"))))


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every row, and leave out its text.

    Texts are split at white space and A-Z are lower-cased. Two texts are linked when
    the distinct five-word runs that they share make up ``percent`` of those that
    either has; ``component_id`` is the smallest ``doc_id`` that links reach. Null and
    empty texts have no runs and no links. Repeated rows are linked like other copies.
    Columns already named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, "n_shingles", "component_id")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_shingles", T.LongType()), T.StructField("_set", T.LongType()),
                           T.StructField("_text_hash", T.LongType())])
    string = F.col(text).cast("string")
    texts = docs.select(string.alias("text"), F.xxhash64(string).alias("text_hash"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.text_blocks(batch.column(len(kept))):
                sets = shingle_sets(block)
                rows = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([
                    *rows.columns[:-2], pa.array(np.diff(sets.offsets)), pa.array(sets.signature.view(np.int64)),
                    rows.columns[-1]], schema.names)

    signed = written(docs.select(*kept, string, F.xxhash64(string)).mapInArrow(sign, schema), "set-signatures")
    sources = signed.groupBy(F.col("_set").alias("set")).agg(F.min("_text_hash").alias("text_hash"))
    elements = signed.agg(F.sum("n_shingles")).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(_shared_elements(texts.select("text"), elements))
    first = written(_first_elements(texts.select("text"), elements, percent, shared), "set-elements")
    lists = first.groupBy("element").count().where("count > 1").select("element")
    first = written(first.join(lists, "element", "left_semi"), "set-elements")

    compared = written(_compared(texts, sources, _pairs_with_leaders(first), percent, shared), "set-comparisons")
    families = written(_families(compared), "set-families")
    links = written(compared.where("similar").select("a", "b").union(_links_to_centres(families, percent)), "set-links")
    groups = connected_components(links)
    links = links.union(_links_in_families(families, groups, percent))

    named = first.join(families.select("set", "family"), "set", "left").join(groups, F.col("set") == F.col("node"), "left").select(
        "element", "set", "size", "own", F.coalesce("family", "set").alias("family"), F.coalesce("component", "set").alias("group"))
    most = F.least(F.col("size") - F.col("own"), F.col("a_size") - F.col("a_own"))
    pairs = (_across(written(named, "set-elements"), ["element"], "family", ["size", "own", "group"])
             .where((F.col("group") != F.col("a_group")) & ((100 + percent) * most >= percent * (F.col("size") + F.col("a_size"))))
             .groupBy(F.least("a", "set").alias("a"), F.greatest("a", "set").alias("b")).agg(
                 F.count("*").alias("shared"), F.first(_least_shared(F.col("size"), F.col("a_size"), percent)).alias("least"))
             .where("shared >= least").select("a", "b"))
    groups = connected_components(links.union(_compared(texts, sources, pairs, percent, shared).where("similar").select("a", "b")))

    groups = groups.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    named = signed.join(groups, F.col("_set") == F.col("_node"), "left").withColumn("_group", F.when(
        F.col("n_shingles") > 0, F.coalesce("_component", "_set"))).drop("_node", "_component")
    smallest = named.where("_group is not null").groupBy("_group").agg(F.min(doc_id).alias("_least"))
    return named.join(smallest, "_group", "left").select(
        *kept, "n_shingles", F.coalesce("_least", doc_id).alias("component_id"))
