"""Readers of the shop's input tables.

Each input table lives as ``<data_dir>/<name>.parquet``. Readers apply a
declared schema (no inference) and check the column names first, because a
declared schema binds by name and would silently fill a missing or renamed
column with NULL.
"""

from __future__ import annotations

import csv
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketflow import schemas

# Stands for an unquoted empty CSV cell while it is read, to tell it from a quoted one; no cell holds it.
CSV_NULL = "\u0000null\u0000"


class SchemaMismatch(ValueError):
    """An input table does not carry the expected columns."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_state(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of the files at ``path``; it changes when the input does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    top = jvm.org.apache.hadoop.fs.Path(path)
    files, found = top.getFileSystem(conf).listFiles(top, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def _check_columns(found: list[str], expected: tuple[str, ...], what: str) -> None:
    if sorted(found) != sorted(expected):
        missing = sorted(set(expected) - set(found))
        extra = sorted(set(found) - set(expected))
        raise SchemaMismatch(f"{what}: expected columns {list(expected)}; missing {missing}, unexpected {extra}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet with a declared schema after checking its column names (footer only)."""
    _check_columns(spark.read.parquet(path).columns, tuple(f.name for f in schema.fields), what)
    return spark.read.schema(schema).parquet(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw web log: nine nullable string columns, checked by name."""
    return read_declared(spark, path, schemas.RAW_SCHEMA, "raw log")


def _csv_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """Column names of each CSV file below ``path`` (a file, a folder or a pattern), from its first line."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found = [s for top in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path)) or [] for s in fs.listStatus(top.getPath())]
    files = [s.getPath() for s in found if s.isFile() and s.getPath().getName()[0] not in "_."]
    if not files:
        raise FileNotFoundError(f"no CSV files at {path}")

    def header(file) -> tuple[str, ...]:
        stream, codec = fs.open(file), codecs.getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        reader = jvm.java.io.BufferedReader(text)
        try:
            line = reader.readLine() or ""
        finally:
            reader.close()
        return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))

    with ThreadPoolExecutor(16) as pool:
        return dict(zip([f.toString() for f in files], pool.map(header, files)))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw web log as delivered: CSV files with a header, quote and escape both '"'.

    Columns bind by header name, so files may order them differently; all
    headers are checked first. An unquoted empty cell is NULL, a quoted one an
    empty string. Cells may hold line breaks, so each file is read by one task:
    deliver a large log as many files. Where lines end in CR LF, that pair
    inside a cell becomes a single LF.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in _csv_headers(spark, path).items():
        _check_columns(list(header), schemas.RAW_COLUMNS, f"raw log {file}")
        by_header.setdefault(header, []).append(file)
    reader = spark.read.options(
        header=True, multiLine=True, quote='"', escape='"', nullValue=CSV_NULL, emptyValue="", enforceSchema=True
    )
    parts = [
        reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(files).select(*schemas.RAW_COLUMNS)
        for header, files in by_header.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan if the session asks for it by ``basketflow.scan.partitions``.

    A log delivered as one large row group scans as one task, while cleaning
    is CPU-bound. Whoever runs jobs on such files sets the number of
    partitions; without the setting a scan keeps its own.
    """
    wanted = df.sparkSession.conf.get("basketflow.scan.partitions", None)
    return df.repartition(int(wanted)) if wanted else df


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_raw_log(spark, table_path(data_dir, "raw_events")))


def incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_declared(spark, table_path(data_dir, "incoming_lines"), schemas.INCOMING_LINES_SCHEMA, "incoming lines")
    )


def decision_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "decision_requests"), schemas.DECISION_REQUESTS_SCHEMA, "decision requests"
    )


def recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "recovery_outcomes"), schemas.RECOVERY_OUTCOMES_SCHEMA, "recovery outcomes"
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later events of the log as they reach the collector: arrived_at and the nine raw columns."""
    return spread(read_declared(spark, table_path(data_dir, "live_feed"), schemas.LIVE_FEED_SCHEMA, "live feed"))
