"""Licence notices in documents: MinHash bands retrieve likely notices, the pairs of adjacent words that they share decide.

Texts are cut into overlapping windows, three strides wide, whose stride depends on the length of the notices looked
for. Of a window only the word pairs that some notice of that length holds are sketched, since no others can count.
A notice is retrieved for a window if they agree in one band or more, that is, in the least value of one hash function.

A pair at word a of a document and word p of a notice says that the notice starts near word a - p. The pairs
of one copy of a notice agree on the start, but for words that were added or left out, so they lie together
in a range of starts. These ranges are as wide as the notice is long: two notices in a row never share one.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.license_texts import NOTICES
from wayfarer.llm.small_tables import small_table
from wayfarer.session import materialize

#: A copy with added words may be this many times as long as the notice.
STRETCH = 1.5


def bands_needed(min_containment: float, miss: float = 1e-4) -> int:
    """Number of bands that overlook a notice in a window with a probability of ``miss`` at most.

    A stride is less than twice the shortest that lets three strides cover a stretched copy. So a window has
    fewer than ``3 * STRETCH`` times the notice's pairs, and in the worst case all of the others count against it.
    """
    similarity = min_containment / (1 + 3 * STRETCH - min_containment)
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def license_notices(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the built-in notices; a licence may have several."""
    return small_table(spark, NOTICES, license_id=pa.string(), text=pa.string())


def _pairs(table: DataFrame, text: str, *keep: Column) -> DataFrame:
    """One row per pair of adjacent words, with its position and hash; words are runs of letters and digits, case aside."""
    words = table.select(*keep, F.split(F.lower(F.trim(F.regexp_replace(text, "^[^\\p{L}\\p{N}]+", ""))), "[^\\p{L}\\p{N}]+").alias("words"))
    names = [c for c in words.columns if c != "words"]
    both = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))
    return (words.select(*names, F.posexplode(both).alias("at", "pair")).filter("pair.b <> ''")
            .select(*names, "at", F.xxhash64("pair.a", "pair.b").alias("pair")))


def _sketch(pairs: str, bands: int) -> Column:
    """MinHash: the least value of each of ``bands`` hash functions over the pairs."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, band))))


def _retrieve(pairs: DataFrame, known: DataFrame, min_containment: float) -> DataFrame:
    """(id, notice, at, pair): the known pairs of every window, for each notice that agrees with the window in a band."""
    bands = bands_needed(min_containment)
    notices = (known.groupBy("notice", "stride").agg(F.collect_set("pair").alias("pairs"))
               .select("notice", "stride", _sketch("pairs", bands).alias("known_sketch")))
    notices = materialize(notices.select("*", F.explode("known_sketch").alias("band")))
    sought = materialize(known.groupBy("stride", "pair").agg(F.lit(1).alias("one")).drop("one")
                         .join(known.groupBy("stride").agg(F.min("size").alias("least")), "stride"))
    last = F.floor(F.col("at") / F.col("stride"))
    windows = (pairs.join(sought, "pair").select("id", "stride", "least", "at", "pair", F.explode(F.array(last - 2, last - 1, last)).alias("window"))
               .groupBy("id", "stride", "least", "window").agg(F.collect_set(F.struct("at", "pair")).alias("places"))
               .withColumn("pairs", F.array_distinct("places.pair")).filter(F.size("pairs") >= F.col("least") * min_containment)
               .select("id", "stride", "places", _sketch("pairs", bands).alias("sketch")))
    agreed = windows.select("*", F.explode("sketch").alias("band")).join(notices, ["stride", "band"])
    # A window that agrees in several bands counts at the first of them.
    return (agreed.filter(F.array_intersect("sketch", "known_sketch")[0] == F.col("band"))
            .select("id", "notice", F.inline("places")))


def scan_licenses(docs: DataFrame, notices: DataFrame, min_containment: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, license_id, containment, first_word): the notices that each document holds.

    ``containment`` is the share of the notice's word pairs found in one place, at least ``min_containment`` (above 0);
    ``first_word`` is the position of the first of them. Where notices match the same words, the one that matches
    the most counts. Notices of fewer than two words, null and empty texts match nothing. Rows with the same id
    count as one document. Other columns are not read. A copy whose added words make it over ``STRETCH`` times as
    long as its notice may be missed, and any other with the probability of :func:`bands_needed`.
    """
    notice = _pairs(notices, "text", F.col("license_id"), F.xxhash64("license_id", "text").alias("notice")).withColumnRenamed("at", "place")
    sizes = notice.groupBy("notice").agg(F.count_distinct("pair").alias("size"), (F.max("place") + 1).alias("length"))
    # Strides are powers of two, so that notices of similar length share their windows.
    stride = F.pow(F.lit(2), F.ceil(F.log2(F.col("length") * STRETCH / 2))).cast("int")
    known = materialize(notice.join(sizes, "notice").withColumn("step", F.ceil(F.col("size") / 2)).withColumn("stride", F.greatest(F.lit(1), stride)))
    found = _retrieve(_pairs(docs, text_column, F.col(id_column).alias("id")), known, min_containment)
    hits = found.join(known, ["notice", "pair"])
    start = F.floor((F.col("at") - F.col("place")) / F.col("step"))
    found = (hits.select("id", "license_id", "notice", "size", "at", "pair", F.explode(F.array(start - 1, start)).alias("window"))
             .groupBy("id", "license_id", "notice", "size", "window").agg(F.collect_set("pair").alias("pairs"), F.collect_set("at").alias("places"))
             .withColumn("containment", F.size("pairs") / F.col("size")).filter(F.col("containment") >= min_containment))
    # Every word goes to the notice that matches the most words there; one that loses most of its words is part of another.
    match = F.struct(F.size("pairs").alias("matched"), "containment", "license_id", "notice", "window", F.size("places").alias("words"),
                     F.array_min("places").alias("first_word"))
    return (found.select("id", match.alias("match"), F.explode("places").alias("at"))
            .groupBy("id", "at").agg(F.max("match").alias("match"))
            .groupBy("id", "match").agg(F.count(F.lit(1)).alias("won")).filter(F.col("won") * 2 > F.col("match.words"))
            .groupBy("id", F.col("match.license_id").alias("license_id"))
            .agg(F.max("match.containment").alias("containment"), F.min("match.first_word").cast("long").alias("first_word"))
            .withColumnRenamed("id", id_column))
