"""Streaming readers of arriving log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketflow import schemas


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder``, read as a stream in arrival order.

    If ``pattern`` names a table that is a folder of part files, all files in it are read.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(path) or []
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if any(status.isDirectory() for status in found):
        return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def raw_event_stream(
    spark: SparkSession, folder: str, pattern: str = "raw_events*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, folder, schemas.RAW_SCHEMA, pattern, max_files_per_trigger)


def request_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "decision_requests*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    return file_stream(spark, folder, schemas.DECISION_REQUESTS_SCHEMA, pattern, max_files_per_trigger)
