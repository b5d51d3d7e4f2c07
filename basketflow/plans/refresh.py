"""Tables by key that are kept up to date from new files alone.

What a table says of a key, such as a user's favourite categories, follows from
a small state: scores that add up, or earliest values. The state of the base log
is measured once. Each later batch of events adds the state it gives by itself;
states are merged when read. A refresh therefore reads the new files and the
states, never the log again, and stores new rows only for the keys the files
touch. A reader takes the newest row of each key.

The record of a refresh makes its rows count. A refresh that stopped before it
is repeated with the same outcome; one without new files changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators import affinity, catalog
from basketflow.plans.ingest import APPENDED, INGESTED_SCHEMA
from basketflow.sources.tables import TableStore

FOLD_AFTER = 32  # refreshes after which states and rows are brought together, to keep reads short


@dataclass(frozen=True)
class KeyedTable:
    """How a table follows from events by way of a state that can be merged."""

    name: str
    key: str
    measure: Callable[[DataFrame], DataFrame]  # events -> state
    merge: Callable[[DataFrame], DataFrame]  # states of several sets of events -> state of all of them
    present: Callable[[DataFrame], DataFrame]  # state -> rows of the table


PROFILES = KeyedTable(
    "refreshed_profiles", "user_id", affinity.user_category_scores, affinity.added_scores, affinity.profiles_of_scores
)
CATALOG = KeyedTable(
    "refreshed_catalog", "item_id", catalog.earliest_labels, catalog.earlier_labels, catalog.catalog_of_labels
)


def _begin(store: TableStore, table: KeyedTable, state: DataFrame, log_state: str, counted: list[str]) -> dict:
    """Store a state and the rows that follow from it as a new starting point."""
    paths = {"state": store.write(state, f"{table.name}/state")}
    paths["rows"] = store.write(table.present(store.read(f"{table.name}/state", state.schema)), f"{table.name}/rows")
    record = {"log": log_state, "tables": paths, "since": uuid.uuid4().hex, "counted": counted, "applied": counted}
    store.record(table.name, record)
    return record


def _current(store: TableStore, table: KeyedTable, record: dict) -> DataFrame:
    """The newest row of every key."""
    schema = table.present(table.measure(store.spark.createDataFrame([], INGESTED_SCHEMA))).schema
    rows = store.read_recorded(record, "rows", schema)
    updates = store.read_batches(f"{table.name}/updates/{record['since']}", T.StructType([*schema, T.StructField("_refresh", T.IntegerType())]))
    values = [c for c in rows.columns if c != table.key]
    newest = updates.groupBy(table.key).agg(F.max_by(F.struct(*values), "_refresh").alias("_row"))
    return rows.join(newest, table.key, "left_anti").unionByName(newest.select(table.key, "_row.*"))


def refresh(store: TableStore, table: KeyedTable, base: DataFrame, log_state: str) -> DataFrame:
    """Bring a table up to date with all appended batches; returns all of its rows.

    ``base`` holds the events of the base log and ``log_state`` changes when they do.
    """
    record = store.last_record(table.name)
    if record is None or record["log"] != log_state or not store.complete(record):
        record = _begin(store, table, table.measure(base), log_state, [])
    state_schema = table.measure(base).schema
    changes, updates = (f"{table.name}/{part}/{record['since']}" for part in ("changes", "updates"))
    batches = store.batch_paths(APPENDED)
    for batch in sorted(set(batches) - set(record["counted"]) - set(store.batch_paths(changes))):
        store.append_batch(table.measure(store.spark.read.schema(INGESTED_SCHEMA).parquet(batches[batch])), changes, batch)
    pending = sorted(set(batches) - set(record["applied"]))
    if pending:
        added = store.batch_paths(changes)
        fresh = store.spark.read.schema(state_schema).parquet(*[added[batch] for batch in pending])
        states = store.read_recorded(record, "state", state_schema).unionByName(store.read_batches(changes, state_schema))
        touched = states.join(fresh.select(table.key).distinct(), table.key, "left_semi")
        number = len(store.batches(updates))
        store.append_batch(table.present(table.merge(touched)).withColumn("_refresh", F.lit(number)), updates, f"{number:06d}")
        record = record | {"applied": sorted(batches)}
        store.record(table.name, record)
        if number + 1 >= FOLD_AFTER:
            record = _begin(store, table, table.merge(states), log_state, record["applied"])
    return _current(store, table, record)
