"""Each text operator applied to the landed tables, with the settings for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import (html_text, mixing, packing, passage_dedup, quality_rules, ranked_search,
                          secret_scan, sharding, simhash_dedup, toxicity)
from ratecast.llm.secret_scan import span_list
from ratecast.sources.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
MIX_LEVELS = ("domain", "lang", "source")
# Weights among siblings; all others have weight 1, so no source outweighs the rest by its size.
MIX_WEIGHTS = {"domain": {"article": 5.0, "note": 2.0, "book": 3.0},
               "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the plain patterns' spans, and all spans."""
    found = secret_scan.secret_spans(read_table(spark, base_dir, "documents"))
    plain = ("assign", "access", "hex")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts,
                        F.sha2(span_list("spans", plain), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of abusive language of every document, from a model of the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    return toxicity.severity(documents, toxicity.train(documents, read_table(spark, base_dir, "labels")))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.page_texts(read_table(spark, base_dir, "pages"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, of at most 64 MiB of text."""
    sizes = read_table(spark, base_dir, "documents").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return sharding.extendible_shards(sizes, ["doc_id"], "n_bytes", SHARD_BYTES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 1,024 tokens."""
    pieces = packing.tokenised_pieces(read_table(spark, base_dir, "documents"), capacity=1024)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of every document's text and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, base_dir, "documents"))


def text_domain(text: str = "text") -> Column:
    """Notes, articles or books, by length."""
    length = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(length < 1000, "note").when(length < 20_000, "article").otherwise("book")


def with_tokens(documents: DataFrame) -> DataFrame:
    """The documents' id, mixing levels and size in words."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), ""))
    return documents.select("doc_id", text_domain().alias("domain"), "lang", "source", words.alias("n_tokens"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to read in each epoch for the target weights of domains, languages and sources."""
    return mixing.mixed(with_tokens(read_table(spark, base_dir, "documents")), MIX_LEVELS, MIX_WEIGHTS)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of 3-word shingles, at most 2 bits apart."""
    groups = simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that occur before."""
    return passage_dedup.without_repeats(read_table(spark, base_dir, "documents"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=50)
