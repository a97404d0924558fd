"""One function per job: ``job(spark, data_dir)`` reads ``<data_dir>/<table>.parquet`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.bisector_clusters import bisector_clusters
from wayfarer.llm.decontamination import benchmark_overlaps
from wayfarer.llm.embedding_links import embedding_links
from wayfarer.llm.harmonic_packing import pack_documents
from wayfarer.llm.hilbert_shards import hilbert_shards
from wayfarer.llm.jaccard_join import jaccard_groups
from wayfarer.llm.keyed_tokens import read_documents, write_token_files
from wayfarer.llm.language_id import identify_languages, train_language_model
from wayfarer.llm.license_scan import license_notices, scan_licenses
from wayfarer.llm.line_templates import drop_recurring_lines
from wayfarer.llm.token_alignment import align_tokens, with_corpus_counts
from wayfarer.llm.url_rules import Rule, judge_urls
from wayfarer.session import scratch_dir

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_files() -> list[str]:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names, and its vocabulary by rank."""
    return [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents, chosen by id, is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 % or more."""
    return jaccard_groups(table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across unrelated documents."""
    return drop_recurring_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that documents carry."""
    return scan_licenses(table(spark, data_dir, "documents"), license_notices(spark))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return embedding_links(table(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), *tokenizer_files())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts, clustered by source, language and length, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    placed = hilbert_shards(table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        ["source", "lang", "n_chars"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages copied or paraphrased from the benchmark."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 40 clusters, with the exact spread of each cluster and a checksum of its centroid."""
    found = bisector_clusters(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def keyed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as binary files and read each one back by its id, with a checksum."""
    docs, folder = table(spark, data_dir, "documents"), scratch_dir(spark, "token-files")
    write_token_files(docs, folder, *tokenizer_files())
    return read_documents(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, and how usual its token pairs are in the corpus."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(table(spark, data_dir, "documents"), *tokenizer_files(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_corpus_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
