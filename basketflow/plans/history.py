"""One event history from all sources, with every event once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow import schemas
from basketflow.functions.parsing import parse_timestamp
from basketflow.operators import cleaning
from basketflow.operators.reports import utc_date
from basketflow.sources.tables import TableStore

HISTORY_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType(), True), *schemas.CLEAN_SCHEMA.fields, T.StructField("copies", T.LongType(), True)]
)


def distinct_events(sources: list[DataFrame]) -> DataFrame:
    """Clean events of several sources of raw records; records with nine equal cells are one event.

    Rows that cleaning drops go before the shuffle, and cells are parsed once an event.
    Equal records have the same day and hash, so one shuffle into ranges of these
    brings them together and leaves each task few days to write.
    """
    raw = reduce(DataFrame.unionByName, [s.select(*schemas.RAW_COLUMNS) for s in sources])
    timed = raw.where(cleaning.keep_condition()).withColumn("_time", parse_timestamp("timestamp"))
    placed = timed.select(utc_date("_time").alias("event_date"), F.xxhash64(*schemas.RAW_COLUMNS).alias("_hash"), *schemas.RAW_COLUMNS)
    together = placed.repartitionByRange("event_date", "_hash")
    events = together.groupBy("event_date", "_hash", *schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return cleaning.typed(events, keep=("event_date", "copies")).select("event_date", *schemas.CLEAN_COLUMNS, "copies")


def build_history(store: TableStore, sources: list[DataFrame]) -> DataFrame:
    """Replace the stored history, partitioned by day, by the events of all sources."""
    store.write(distinct_events(sources), "event_history", partition_by=["event_date"])
    return store.read("event_history", HISTORY_SCHEMA).select(*HISTORY_SCHEMA.fieldNames())
