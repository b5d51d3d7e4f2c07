"""One function per job on the text tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import corpus, language_model, lexical_search, mixing, near_duplicates, pieces, quality_neighbours, quality_rules
from basketflow.llm import secrets, token_counts, toxicity, vector_search, whitening


def tokenizer_file(name: str, folder: str | None) -> str:
    """A tokenizer file in the given folder, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    return quality_neighbours.classify(corpus.documents(spark, data_dir), corpus.labels(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products, for every fiftieth vector."""
    return vector_search.top_products(corpus.embeddings(spark, data_dir), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secrets.secret_report(corpus.documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and byte-level BPE tokens of every document, and whether it is longer than 1024 tokens."""
    return token_counts.token_counts(corpus.documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.quality_rules(corpus.documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of the corpus."""
    return language_model.score_documents(corpus.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return mixing.mix_sources(corpus.documents(spark, data_dir))


def document_round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again: their number and digests of both."""
    return pieces.round_trip(corpus.documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(corpus.documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from confirmed toxic ones and unlabelled text."""
    return toxicity.classify(corpus.documents(spark, data_dir), corpus.labels(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted common terms."""
    return lexical_search.rank_documents(corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main components, in standard deviations.

    deviation is null where it exceeds 64 bits.
    """
    found = whitening.whiten(corpus.embeddings(spark, data_dir))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
