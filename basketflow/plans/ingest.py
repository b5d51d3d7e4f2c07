"""Ingest of delivered CSV files.

Each ingest run first commits the names of the new files as a batch, then
appends their bad lines to the quarantine and their cleaned records to the
clean event table under the same batch name (see
:class:`TableStore.append_batch`). A run stopped part-way leaves a batch whose
files are known; the next run completes it and writes only what is missing, so
nothing is lost or doubled. Single writer per table is assumed. Profiles and
catalog follow by :mod:`basketflow.plans.refresh`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow import schemas
from basketflow.operators import cleaning
from basketflow.sources import incoming
from basketflow.sources.tables import TableStore

INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + schemas.CLEAN_SCHEMA.fields
)
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType(), True)])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

APPENDED = "clean_logs_appended"
QUARANTINE = "incoming_line_quarantine"
FILES = "ingested_files"


def clean_records(records: DataFrame) -> DataFrame:
    """Accepted CSV records cleaned exactly as the raw log is, keeping file and line."""
    return cleaning.typed(records.where(cleaning.keep_condition()), keep=("file_name", "line_no"))


def appended(store: TableStore) -> DataFrame:
    """All committed appended records (file_name, line_no and the clean columns)."""
    return store.read_batches(APPENDED, INGESTED_SCHEMA)


def ingest(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append the cleaned records of files not yet taken in; quarantine their bad lines.

    Returns every appended record of the table, this run's and earlier ones.
    """
    known = store.read_batches(FILES, FILES_SCHEMA)
    new = lines.select("file_name").distinct().join(known, "file_name", "left_anti")
    if not new.isEmpty():
        store.append_batch(new, FILES, uuid.uuid4().hex)
    finished = store.batch_paths(APPENDED)
    for batch, path in store.batch_paths(FILES).items():
        if batch in finished:
            continue
        files = store.spark.read.schema(FILES_SCHEMA).parquet(path)
        # Parsed once for both outputs; lost cached blocks are recomputed from the lines.
        fresh = incoming.parse_lines(lines.join(files, "file_name", "left_semi")).persist()
        store.append_batch(incoming.quarantine(fresh), QUARANTINE, batch)
        store.append_batch(clean_records(incoming.records(fresh)), APPENDED, batch)
        fresh.unpersist()
    return appended(store)


def all_clean_events(store: TableStore, base: DataFrame) -> DataFrame:
    """The clean event table: the base clean events plus every appended record."""
    return base.select(*schemas.CLEAN_COLUMNS).unionByName(appended(store).select(*schemas.CLEAN_COLUMNS))


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users whose ranked top categories differ between two profile tables."""
    b = before.select("user_id", F.col("top_categories").alias("before"))
    a = after.select("user_id", F.col("top_categories").alias("after"))
    j = a.join(b, "user_id", "left")
    return j.where(~F.col("before").eqNullSafe(F.col("after"))).select("user_id", "before", "after")
