"""Exact n-gram Jaccard join of documents, as groups of linked documents.

Every text becomes the set of its word shingles. Sets that reach the similarity share a signature of a
partitioned hash range (:mod:`wayfarer.llm.set_partition`); signatures are matched in one shuffle, and
every proposed pair is verified on the full sets.

Groups of copies are never expanded into pairs. Equal sets count as one from the start. Among different
sets, each first meets a few leaders; only sets that are still in different groups although they
share a signature are then compared with each other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import component_links
from wayfarer.llm.membership import key_bitmap, may_hold
from wayfarer.llm.set_partition import difference_bound, signatures
from wayfarer.llm.words import distinct, hash_words, mix, shingles, slices
from wayfarer.session import materialize, without_leftovers

#: A set's parity sketch has this many 64-bit words.
SKETCH = 16


def _sets(texts: pa.Array, size: int):
    """The shingle set of every text, as ascending hashes."""
    words, first = hash_words(texts)
    for low, high in zip(first[:-1], first[1:]):
        yield distinct(shingles(words[low:high], size))


def _set_key(elements: np.ndarray) -> int:
    """A 64-bit name of the set; equal sets have equal names."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _nested(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _profiles(size: int, percent: int):
    """Arrow function: per document its set's name, size and, once per task and set, its signatures."""
    def run(batches):
        seen: set[int] = set()
        nothing = np.zeros(0, np.uint64)
        for batch in slices(batches):
            nodes, counts, keys = [], [], []
            for elements in _sets(batch.column(1), size):
                node = _set_key(elements) if len(elements) else None
                new = node is not None and node not in seen
                seen.add(node)
                nodes.append(node)
                counts.append(len(elements))
                keys.append(signatures(elements, percent) if new else nothing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), _nested(keys)],
                names=["id", "node", "n", "keys"])
    return run


def _sketch(elements: np.ndarray) -> np.ndarray:
    """Parities of the set's elements in 1,024 buckets: two sketches differ in no more bits than the sets in elements."""
    odd = np.bincount((elements >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64)


def _members(size: int, bitmap: np.ndarray):
    """Arrow function: full sets and sketches of the documents whose set may be in the bitmap."""
    def run(batches):
        seen: set[int] = set()
        for batch in slices(batches):
            nodes, sets, sketches = [], [], []
            for elements in _sets(batch.column(0), size):
                if len(elements) and (node := _set_key(elements)) not in seen \
                        and may_hold(bitmap, np.array([node]).view(np.uint64))[0]:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(elements)
                    sketches.append(_sketch(elements))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), _nested(sets), _nested(sketches)],
                                             names=["node", "elements", "sketch"])
    return run


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    left = members.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    right = members.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _grouped(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The signature table with each set's group, without signatures whose sets are all in one group."""
    if groups is not None:
        shared = (shared.select("key", "node").join(groups, "node", "left")
                  .select("key", "node", F.coalesce("component", "node").alias("group")))
    else:
        shared = shared.select("key", "node", F.col("node").alias("group"))
    by_key = Window.partitionBy("key")
    return (shared.withColumn("low", F.min("group").over(by_key)).withColumn("high", F.max("group").over(by_key))
            .filter("low <> high"))


def _differing() -> Column:
    """Bits in which the sketches of the sides a and b differ: a lower bound of the sets' difference."""
    return reduce(lambda x, y: x + y, (F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
                                       for i in range(SKETCH)))


def _fits(percent: int) -> Column:
    """Whether the sketches of the sides a and b allow the similarity."""
    return _differing() * (100 + percent) <= (100 - percent) * (F.col("a.n") + F.col("b.n"))


def _link(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame | None:
    """(node, component) of all sets that link with a smaller node.

    Rounds with leaders go on while they link a tenth of the sets or more, so their number grows with
    the logarithm of a group's size; one comparison of all that is still apart completes the result.
    """
    sketches = members.select("node", F.size("elements").alias("n"), "sketch")
    few = members.count() / 10
    groups, linked = None, few
    while True:
        open_ = materialize(_grouped(shared, groups))
        if open_.isEmpty():
            return groups
        last = linked < few
        pairs = _apart(open_, sketches, percent) if last else _closest_leaders(open_, sketches, percent)
        found = materialize(_verified(pairs, members, percent))
        linked = found.count()
        if groups is not None:
            found = found.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = component_links(found)
        if last:
            return groups


def _closest_leaders(open_: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each set, the most similar one among a few leaders of the signatures that it shares.

    Every signature has one leader, the first of its sets in one of eight random orders, so that a set
    meets several leaders however many others it is similar to.
    """
    first = F.min(F.struct(F.xxhash64("node", F.col("key").bitwiseAND(F.lit(7))).alias("h"), "node", "group"))
    met = (open_.withColumn("lead", first.over(Window.partitionBy("key"))).filter("lead.group <> group")
           .select(F.col("node").alias("x"), F.col("lead.node").alias("y")).distinct())
    return (met.join(sketches.alias("a"), F.col("x") == F.col("a.node")).join(sketches.alias("b"), F.col("y") == F.col("b.node"))
            .filter(_fits(percent)).groupBy("x").agg(F.min_by("y", F.struct(_differing(), "y")).alias("y"))
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def _apart(open_: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different groups that share a signature and whose sketches allow the similarity."""
    side = open_.select("key", "node", "group").join(sketches, "node")
    return (side.alias("a").join(side.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                                 & (F.col("a.group") != F.col("b.group")) & _fits(percent))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


@without_leftovers
def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row: its set size and the smallest id that links reach.

    Two documents link when ``100 * |intersection| >= percent * |union|`` for their sets of distinct
    runs of ``shingle_words`` words, A-Z taken as a-z. A shorter text is one shingle. A null text or one without words has an
    empty set and links with nothing. Repeated rows give repeated results; rows without an id are
    kept and never name a group. Other columns are not read. Sets are compared by 64-bit hashes.
    """
    picked = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = materialize(picked.mapInArrow(_profiles(shingle_words, percent), "id long, node long, n long, keys array<long>"))
    by_key = Window.partitionBy("key")
    entries = (profiles.filter(F.size("keys") > 0).select("node", F.explode("keys").alias("k"))
               .select("node", F.shiftright("k", 1).alias("key"), F.col("k").bitwiseAND(F.lit(1)).alias("search")))
    shared = materialize(
        entries.withColumn("low", F.min("node").over(by_key)).withColumn("high", F.max("node").over(by_key))
        .withColumn("searched", F.max("search").over(by_key))
        .filter("low <> high and searched = 1").select("key", "node").distinct())
    bitmap = key_bitmap(shared, "node")
    members = materialize(picked.select("text").mapInArrow(
        _members(shingle_words, bitmap), "node long, elements array<long>, sketch array<long>").dropDuplicates(["node"]))
    groups = _link(shared, members, percent)
    sets = profiles.select("id", F.col("n").alias("n_shingles"), "node")
    if groups is not None:
        sets = sets.join(groups, "node", "left").select(
            "id", "n_shingles", F.coalesce("component", "node").alias("node"))
    sets = materialize(sets)
    first = sets.filter("node is not null").groupBy("node").agg(F.min("id").alias("component_id"))
    return sets.join(first, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that remain when each group of near-duplicates keeps its smallest id.

    All columns are kept as they are. Rows that repeat an id are copies of it: one of them stays. Rows
    without an id stay.
    """
    groups = jaccard_groups(docs, id_column, text_column, shingle_words, percent)
    dropped = groups.filter(F.col("component_id") < F.col(id_column)).select(id_column).distinct()
    known = docs.filter(F.col(id_column).isNotNull())
    kept = known.join(dropped, id_column, "left_anti").dropDuplicates([id_column])
    return kept.select(docs.columns).unionAll(docs.filter(F.col(id_column).isNull()))
