"""Removal of boilerplate lines that recur across documents, by a fixed-depth template tree.

Numbers in a line are variable fields. The tree has one node per token count and pair of leading tokens.
A node holds several templates: a line belongs to the one made of the three quarters of its tokens that are
most frequent at their places in the node. Lines of one template share their constant tokens, and those are
more frequent than any value of a variable field.

A template recurs if unrelated documents hold it. Copies of one document are not unrelated: a document with
n near copies counts as an n-th. So the lines of a document that was copied a thousand times stay, for a
document-level operator to judge, unless enough other documents hold them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.membership import may_match
from wayfarer.session import materialize, without_leftovers

#: Share of a line's tokens that must agree with its template.
AGREEMENT = 0.75
#: Near copies have this part of their words in sentences that they share.
COPIED = 0.8


def _masked(text: Column) -> Column:
    """The text with every number as one variable field."""
    return F.regexp_replace(text, "[0-9]+", "0")


def _word_count(text: Column) -> Column:
    """One more than the text has spaces."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def _sentences(text: Column) -> Column:
    """(hash, words) of the text's different sentences; lines end sentences too."""
    parts = F.array_distinct(F.transform(F.split(F.replace(text, F.lit("\n"), F.lit(".")), "\\."), F.trim))
    return F.transform(F.array_remove(parts, ""), lambda s: F.struct(F.xxhash64(s).alias("sentence"), _word_count(s).alias("words")))


def _copies(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, copies) of the documents with near copies: the most documents that hold COPIED of its words alike.

    Sentences count by their words. So shared boilerplate makes no copies while a document has enough text of its
    own, however short its sentences are, and a few edits hide no copy.
    """
    total = F.aggregate("own", F.lit(0), lambda n, s: n + s["words"])
    # Written first, or Spark cuts the texts anew for each use and adds up the words for each sentence.
    own = materialize(docs.filter(F.col(text_column).isNotNull())
                      .select(F.xxhash64(id_column, text_column).alias("doc"), _sentences(F.col(text_column)).alias("own"))
                      .select("doc", total.alias("total"), "own"))
    held = own.select("doc", "total", F.inline("own"))
    shared = materialize(held.groupBy("sentence").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    counts = F.sort_array(F.collect_list(F.struct("copies", "words")), asc=False)
    state = F.struct((F.col("total") * COPIED).alias("left"), F.lit(1).cast("long").alias("copies"))
    # The most widely held sentences come first; the one that completes the share tells the number of copies.
    found = F.aggregate("counts", state, lambda at, s: F.when(at["left"] > 0, F.struct((at["left"] - s["words"]).alias("left"), s["copies"].alias("copies"))).otherwise(at))
    return (held.filter(may_match("sentence", shared)).join(shared, "sentence").groupBy("doc", "total").agg(counts.alias("counts"))
            .select("doc", found.alias("found")).filter("found.left <= 0").select("doc", "found.copies"))


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each document's distinct lines: (doc, line, node, n, words), with the hash, the node and the number of tokens."""
    # A document's own columns come before its lines are exploded, or Spark computes them for every line.
    # An outer explode gives the same rows, as no text is without lines; for others Spark first cuts each text
    # twice more, to leave out those without any.
    lines = (docs.filter(F.col(text_column).isNotNull())
             .select(F.xxhash64(id_column, text_column).alias("doc"), F.array_distinct(F.split(_masked(F.col(text_column)), "\n")).alias("lines"))
             .select("doc", F.explode_outer("lines").alias("line"))
             .select("doc", F.trim("line").alias("words")))
    start = F.substring_index("words", " ", 2)
    # Empty lines and lone brackets or rules are layout.
    return (lines.filter((F.octet_length(start) < F.octet_length("words")) | F.col("words").rlike("[\\p{L}\\p{N}]"))
            .withColumn("n", _word_count(F.col("words")))
            .select("doc", F.xxhash64("words").alias("line"), F.xxhash64("n", start).alias("node"), "n", "words"))


def _shared_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """(line, template) of the lines that may share a recurring template with other lines."""
    # Neither a node nor a constant token of a recurring template is in fewer documents than the template.
    nodes = materialize(lines.groupBy("node").agg(F.count(F.lit(1)).alias("held"), F.min("line").alias("low"), F.max("line").alias("high"))
                        .filter((F.col("held") >= min_documents) & (F.col("low") < F.col("high"))).select("node"))
    # Most lines are alone in their node; their words needn't be shuffled to find that out.
    variants = (lines.filter(F.col("n") * (1 - AGREEMENT) >= 1).filter(may_match("node", nodes)).join(nodes, "node")
                .groupBy("line", "node", "n").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("w")))
    tokens = materialize(variants.select("line", "node", "n", "w", F.posexplode_outer(F.split("words", " ")).alias("at", "token"))
                         .select("line", "n", "w", F.xxhash64("node", "at", "token").alias("token")))
    frequent = tokens.groupBy("token").agg((-F.sum("w")).alias("rank")).filter(F.col("rank") <= -min_documents)
    constants = F.ceil(F.col("n") * AGREEMENT).cast("int")
    return (tokens.join(frequent, "token").groupBy("line", "n").agg(F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("tokens"))
            .filter(F.size("tokens") >= constants)
            .select("line", F.xxhash64(F.slice("tokens", 1, constants)).alias("template")))


@without_leftovers
def _placed_lines(docs: DataFrame, min_documents: int, id_column: str, text_column: str) -> DataFrame:
    """(doc, line, template) of each document's distinct lines; a line without a template is its own."""
    lines = materialize(_lines(docs, id_column, text_column))
    return (lines.select("doc", "line").join(_shared_templates(lines, min_documents), "line", "left")
            .select("doc", "line", F.coalesce("template", "line").alias("template")))


@without_leftovers
def recurring_lines(docs: DataFrame, min_documents: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, lines): for each document with boilerplate, the hashes of its recurring lines.

    ``doc`` is ``xxhash64(id, text)``, so rows that share an id don't mix.
    """
    placed = _placed_lines(docs, min_documents, id_column, text_column)
    frequent = placed.groupBy("template").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_documents).select("template")
    held = materialize(placed.join(frequent, "template").join(_copies(docs, id_column, text_column), "doc", "left"))
    # The sum of n n-ths may fall short of one by a rounding error.
    recurring = (held.groupBy("template").agg(F.sum(1 / F.coalesce("copies", F.lit(1))).alias("unrelated"))
                 .filter(F.col("unrelated") >= min_documents - 1e-6).select("template"))
    return held.join(recurring, "template").groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without boilerplate lines, and ``dropped_lines``
    (in place of any column of that name).

    A line is boilerplate if ``min_documents`` unrelated documents hold its template; near copies count as one.
    Texts without such lines, null and empty texts stay as they are; a text of boilerplate alone becomes
    empty. Repeated rows are treated alike.
    """
    found = recurring_lines(docs, min_documents, id_column, text_column).withColumnsRenamed({"doc": "__doc", "lines": "__lines"})
    split = F.split(text_column, "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("__lines", F.xxhash64(F.trim(_masked(line)))))
    cleaned = (docs.withColumn("__doc", F.xxhash64(id_column, text_column)).join(found, "__doc", "left")
               .withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept)))
    text = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(F.array_join("__kept", "\n"))
    dropped = F.when(F.col("__lines").isNull(), 0).otherwise(F.size(split) - F.size("__kept"))
    return cleaned.select(*[text.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != "dropped_lines"], dropped.cast("long").alias("dropped_lines"))
