"""The whole campaign run: raw log to stored outputs, serving tables and labels.

Stages communicate through stored tables: the clean event table is written
once (partitioned by event type, so purchase-only and cart-only stages read
only their partitions) and every later stage reads it back. Each output is
replaced atomically, so a rerun after a stop part-way leaves complete
outputs with no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketflow import schemas
from basketflow.operators import affinity, baskets, carts, catalog, cleaning, reports
from basketflow.operators.skew import heavy_keys
from basketflow.plans.serving import publish_serving
from basketflow.sources.tables import TableStore


def read_clean(store: TableStore) -> DataFrame:
    """The stored clean event table with its columns in the declared order."""
    return store.read("clean_logs", schemas.CLEAN_SCHEMA).select(*schemas.CLEAN_COLUMNS)


def store_campaigns(store: TableStore, campaigns: DataFrame) -> DataFrame:
    """Store the campaign table, and beside it the number of carts per campaign type."""
    store.write(campaigns.hint("rebalance"), "campaigns")
    stored = store.read("campaigns", schemas.CAMPAIGNS_SCHEMA)
    store.write(reports.campaign_counts(stored), "campaign_counts")
    return stored


def run_campaign(store: TableStore, raw: DataFrame, pair_limit: int = 50000) -> DataFrame:
    """Clean, derive pairs, profiles, catalog and campaigns, publish serving tables.

    ``raw`` is the nine-column raw log (already checked by name). Returns the
    stored campaign table; its row count per campaign type is stored beside it.
    Rebalancing before each write gives few files of even size. A record of the
    finished run names the versions of its outputs.
    """
    store.write(cleaning.sized(cleaning.clean_logs(raw)), "clean_logs", partition_by=["event_type"])
    clean = read_clean(store)

    store.write(baskets.item_pairs(clean).hint("rebalance"), "item_pairs")
    store.write(affinity.user_profiles(clean).hint("rebalance"), "user_profiles", fmt="json")
    store.write(catalog.product_catalog(clean).hint("rebalance"), "product_catalog", fmt="json")

    profiles = store.read("user_profiles", schemas.USER_PROFILES_SCHEMA, fmt="json")
    heavy = heavy_keys(carts.cart_rows(clean), "user_id")
    stored = store_campaigns(store, carts.assign_campaigns(carts.abandoned_carts(clean), profiles, heavy))

    publish_serving(
        store,
        profiles,
        store.read("item_pairs", schemas.ITEM_PAIRS_SCHEMA),
        store.read("product_catalog", schemas.PRODUCT_CATALOG_SCHEMA, fmt="json"),
        pair_limit,
    )
    outputs = ("clean_logs", "item_pairs", "user_profiles", "product_catalog", "campaigns", "campaign_counts")
    store.record("campaign_run", {"tables": {name: store.current_path(name) for name in outputs}})
    return stored
