"""Serving tables: publication, lookups and verification.

Each serving table is stored for lookups by key: range-partitioned and sorted
by it, with a Bloom filter on it, so a lookup of a few keys reads only the row
groups that hold them. A table is published by a record that names its new
version; a reader sees the previous or the new version as a whole, never a mix
or an empty table. The record also names the state of the log that the table
was made from, which tells whether it is up to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow import schemas
from basketflow.operators.baskets import both_directions
from basketflow.operators.selection import largest_rows
from basketflow.sources.tables import MissingTable, TableStore

SERVING_TABLES = ("user_profiles", "item_pairs", "product_catalog")

# The full pair table read from either item, for lookups of everything bought with an item.
BOUGHT_TOGETHER = "bought_together"
BOUGHT_TOGETHER_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType(), True),
        T.StructField("other_item_id", T.StringType(), True),
        T.StructField("pair_count", T.LongType(), True),
    ]
)

# Schema of each serving table, and the keys of its stored copies: one copy for each way to look it up.
SERVING_LAYOUT = {
    "user_profiles": (schemas.USER_PROFILES_SCHEMA, (("user_id",),)),
    "item_pairs": (schemas.ITEM_PAIRS_SCHEMA, (("item_1", "item_2"), ("item_2", "item_1"))),
    "product_catalog": (schemas.PRODUCT_CATALOG_SCHEMA, (("item_id",),)),
    BOUGHT_TOGETHER: (BOUGHT_TOGETHER_SCHEMA, (("item_id", "other_item_id"),)),
}


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by the lookup key (file-level clustering for pruning)."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def publish_table(store: TableStore, name: str, df: DataFrame, log_state: str | None = None) -> DataFrame:
    """Replace one serving table, in all its copies at once, and return it as stored.

    ``log_state`` tells what the table was made from; see :func:`is_published`.
    """
    schema, layouts = SERVING_LAYOUT[name]
    source, tables = df.select(*schema.fieldNames()), {}
    for keys in layouts:
        options = {f"parquet.bloom.filter.enabled#{keys[0]}": "true"}
        tables[keys[0]] = store.write(cluster_by_key(source, keys), f"serving/{name}/by_{keys[0]}", options=options)
        source = store.read(f"serving/{name}/by_{keys[0]}", schema)
    store.record(f"serving_{name}", {"log": log_state, "tables": tables})
    return read_serving(store, name)


def is_published(store: TableStore, name: str, log_state: str) -> bool:
    """Whether the serving table stands and was made from the log in this state."""
    record = store.last_record(f"serving_{name}")
    return record is not None and record["log"] == log_state and store.complete(record)


def publish_serving(
    store: TableStore,
    profiles: DataFrame,
    pairs: DataFrame,
    catalog: DataFrame,
    pair_limit: int = 50000,
    log_state: str | None = None,
) -> DataFrame:
    """Replace the three serving tables and report the rows each now holds.

    ``pairs`` is the full pair table as stored; the most frequent ``pair_limit`` of it are published.
    """
    top = largest_rows(pairs, "pair_count", ["item_1", "item_2"], pair_limit)
    counts = [
        publish_table(store, name, df, log_state).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
        for name, df in zip(SERVING_TABLES, (profiles, top, catalog), strict=True)
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_bought_together(store: TableStore, pairs: DataFrame, log_state: str | None = None) -> DataFrame:
    """Publish the full pair table for lookups by either item."""
    return publish_table(store, BOUGHT_TOGETHER, both_directions(pairs), log_state)


def read_serving(store: TableStore, name: str, columns: list[str] | None = None, key: str | None = None) -> DataFrame:
    """Chosen columns of a whole serving table, with its declared types, from the copy laid out for ``key``."""
    schema, layouts = SERVING_LAYOUT[name]
    record = store.last_record(f"serving_{name}")
    if record is None:
        raise MissingTable(f"serving table '{name}' was never published under {store.root}")
    df = store.read_recorded(record, key or layouts[0][0], schema)
    return df.select(*columns) if columns else df


def lookup(store: TableStore, name: str, keys: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows of a serving table with one of a few keys.

    Each key is an equality of its own, which Parquet checks against the Bloom
    filter of every row group. For many keys, join with :func:`read_serving`.
    """
    column = key or SERVING_LAYOUT[name][1][0][0]
    wanted = reduce(or_, [F.col(column) == k for k in keys], F.lit(False))
    return read_serving(store, name, key=column).where(wanted)


def lookup_pairs(store: TableStore, item: str, other: str | None = None) -> DataFrame:
    """Published pairs holding ``item`` on either side, or the one pair (item, other)."""
    if other is not None:
        a, b = sorted([item, other])
        return lookup(store, "item_pairs", [a]).where(F.col("item_2") == b)
    return lookup(store, "item_pairs", [item]).unionByName(lookup(store, "item_pairs", [item], "item_2"))


def verify_outputs(store: TableStore) -> DataFrame:
    """Headline figures of what the last finished campaign run stored, without recomputing anything.

    Raises MissingTable if no run has finished, or if one of its outputs is gone.
    """
    run = store.last_record("campaign_run")
    if run is None:
        raise MissingTable(f"cannot verify outputs: no finished campaign run under {store.root}; results are missing")
    clean = store.read_recorded(run, "clean_logs", schemas.CLEAN_SCHEMA)
    pairs = store.read_recorded(run, "item_pairs", schemas.ITEM_PAIRS_SCHEMA)
    profiles = store.read_recorded(run, "user_profiles", schemas.USER_PROFILES_SCHEMA, fmt="json")
    campaigns = store.read_recorded(run, "campaigns", schemas.CAMPAIGNS_SCHEMA)

    def figure(df: DataFrame, dataset: str, metric: str, value) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(
            F.lit(dataset).alias("dataset"), F.lit(metric).alias("metric"), "value"
        )

    parts = [
        figure(clean, "clean_logs", "rows", F.count(F.lit(1))),
        figure(pairs, "item_pairs", "rows", F.count(F.lit(1))),
        figure(pairs, "item_pairs", "max_pair_count", F.max("pair_count")),
        figure(profiles, "user_profiles", "rows", F.count(F.lit(1))),
        figure(campaigns, "campaigns", schemas.HIGH_DISCOUNT, F.count_if(F.col("campaign_type") == schemas.HIGH_DISCOUNT)),
        figure(
            campaigns, "campaigns", schemas.STANDARD_REMINDER, F.count_if(F.col("campaign_type") == schemas.STANDARD_REMINDER)
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
