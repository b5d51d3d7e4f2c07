"""Readers of the text tables: documents, labels, conversations and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.inputs import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human judgements of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat turns: conv_id, turn, role, text."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors: vec_id, embedding, label."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of evaluation items: item_id, text."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
