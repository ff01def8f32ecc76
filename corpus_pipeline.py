"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: poor texts go, one document of
each near-duplicate group stays, secrets are masked, sources are mixed to target weights,
and the result is packed into sequences of tokens.  Between stages the documents are
written as Parquet, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import mixing, packing, quality_rules, secret_scan, simhash_dedup
from ratecast.llm.frames import saved
from ratecast.llm.queries import MIX_LEVELS, MIX_WEIGHTS, with_tokens
from ratecast.sources.tables import read_table

SEQUENCE_TOKENS = 1024


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash_dedup.one_of_each(docs, shingle=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; ``n_chars`` follows the new text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents to the target weights; a document drawn in several epochs is there several times.

    Documents without an id are drawn by a hash of their columns.
    """
    keyed = docs.withColumn("_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64(*docs.columns)))
    drawn = mixing.drawn(keyed, mixing.mixed(with_tokens(keyed), MIX_LEVELS, MIX_WEIGHTS))
    return drawn.withColumn("doc_id", F.col("_id")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces with their place in the training sequences."""
    return packing.pack(packing.tokenised_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` table and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
