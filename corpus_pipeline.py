"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept. Intermediate results are Parquet tables in
the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import without_benchmark
from wayfarer.llm.harmonic_packing import pack_documents
from wayfarer.llm.jaccard_join import first_of_each_group
from wayfarer.llm.jobs import table, tokenizer_files
from wayfarer.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from wayfarer.llm.line_templates import drop_recurring_lines
from wayfarer.session import materialize, without_leftovers


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents written in one of the languages, or in any; those without text or letters go.

    A missing ``lang`` is filled in with the language found. Rows of one id are judged by their surest text;
    rows without an id stay as they are. In a table without any label, every text with letters stays.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    wanted = F.col("__lang") != UNDETERMINED if languages is None else F.col("__lang").isin(*languages)
    found = identify_languages(docs, model).groupBy("doc_id").agg(F.max_by("lang_pred", "score").alias("__lang"))
    judged = docs.join(found, "doc_id", "left").filter(wanted | F.col("doc_id").isNull())
    return judged.withColumn("lang", F.coalesce("lang", "__lang")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across unrelated documents; those of nothing else go.

    Null and empty texts hold no such lines and stay; repeated rows are treated alike.
    """
    cleaned = drop_recurring_lines(docs)
    return cleaned.filter("dropped_lines = 0 or trim(text) <> ''").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity of 0.8 or more.

    The smallest id of a group stays, and one row of each id. Texts without words are no duplicates.
    """
    return first_of_each_group(docs, shingle_words=5, percent=80)


def without_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that copy or paraphrase no benchmark item; null and empty texts do neither."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, laid out in sequences of 2,048 tokens; a null or empty text is an end mark alone."""
    return pack_documents(docs, *tokenizer_files())


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("benchmark copies", without_benchmark_copies),
    ("packing", packed),
]


@without_leftovers
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``. Only the result stays stored."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
