"""Campaigns for carts that newly delivered files leave abandoned."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from basketflow import schemas
from basketflow.operators import carts
from basketflow.plans.ingest import APPENDED, all_clean_events, appended
from basketflow.sources.tables import TableStore

CAMPAIGNS = "campaigns"


def added_campaigns(store: TableStore) -> DataFrame:
    """Every campaign that nightly runs have added so far."""
    return store.read_batches(CAMPAIGNS, schemas.CAMPAIGNS_SCHEMA)


def all_campaigns(store: TableStore) -> DataFrame:
    """The campaigns of the whole log, where stored, and those added by nightly runs."""
    added = added_campaigns(store)
    return store.read(CAMPAIGNS, schemas.CAMPAIGNS_SCHEMA).unionByName(added) if store.exists(CAMPAIGNS) else added


def add_nightly_campaigns(store: TableStore, base: DataFrame, profiles: DataFrame) -> DataFrame:
    """Label carts first seen in delivered files and add them to the stored campaigns.

    A cart counts as known, and is left out, if the same user, session and item
    had one in the base log or already has a campaign from an earlier night.
    Purchases at any time, delivered or not, clear a cart. The rows are stored
    under a name made from the delivered batches, so a rerun adds nothing.
    """
    keys = list(carts.CART_KEYS)
    known = carts.cart_rows(base).select(*keys).unionByName(added_campaigns(store).select(*keys)).distinct()
    left = carts.abandoned_carts(all_clean_events(store, base), carts.distinct_carts(appended(store)).join(known, keys, "left_anti"))
    night = hashlib.sha1("\n".join(sorted(store.batch_paths(APPENDED))).encode()).hexdigest()
    store.append_batch(carts.assign_campaigns(left, profiles), CAMPAIGNS, night)
    return added_campaigns(store)
