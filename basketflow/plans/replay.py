"""Profiles and catalog as published once a day, and decisions answered from them.

A version is published at the start of each day on which somebody asks. It holds
what the events before that day say. Only rows that differ from the version
before are stored, under the date of the first version that has them; the
version of a date consists of the newest row of each key up to that date. So
storage grows with changes, not with users times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow import schemas
from basketflow.functions.scoring import event_weight, favourite_names
from basketflow.operators import carts, catalog
from basketflow.operators.affinity import profiles_from_scores
from basketflow.operators.reports import utc_date
from basketflow.operators.skew import heavy_keys, join_sliced
from basketflow.sources.tables import TableStore

PROFILES, CATALOG = "daily/user_profiles", "daily/product_catalog"

_PUBLISHED_ON = T.StructField("published_on", T.DateType(), True)
PROFILE_VERSIONS_SCHEMA = T.StructType([*schemas.USER_PROFILES_SCHEMA.fields, _PUBLISHED_ON])
CATALOG_VERSIONS_SCHEMA = T.StructType([*schemas.PRODUCT_CATALOG_SCHEMA.fields, _PUBLISHED_ON])


def first_version_after(time: str, dates: list[dt.date]) -> Column:
    """The first publication date that begins after an event's time, NULL if none does."""
    published = F.array(*[F.lit(d) for d in sorted(dates)]).cast("array<date>")
    # The event's day is the only element of an array, so that it is computed once and not for every date.
    return F.get(F.transform(F.array(utc_date(time)), lambda day: F.array_min(F.filter(published, lambda d: d > day))), F.lit(0))


def profile_versions(events: DataFrame, dates: list[dt.date]) -> DataFrame:
    """user_id, published_on and top_categories of every profile that a version changes.

    Scores are summed up per user, category and version; running totals then
    hold from one change of a category's score to the next.
    """
    scored = events.where(F.col("category").isNotNull()).withColumn("published_on", first_version_after("event_timestamp", dates))
    added = scored.where(F.col("published_on").isNotNull()).groupBy("user_id", "category", "published_on").agg(
        F.sum(event_weight("event_type", schemas.DEFAULT_WEIGHTS)).cast("long").alias("added")
    )
    by_date = Window.partitionBy("user_id", "category").orderBy("published_on")
    totals = added.withColumn("score", F.sum("added").over(by_date)).withColumn("until", F.lead("published_on").over(by_date))
    changed = added.groupBy("user_id").agg(F.collect_set("published_on").alias("dates"))
    holds = F.filter("dates", lambda d: (d >= F.col("published_on")) & (F.col("until").isNull() | (d < F.col("until"))))
    scores = totals.join(changed, "user_id").select(
        "user_id", "category", "score", F.explode(holds).alias("published_on")
    )
    versions = scores.select(F.struct("user_id", "published_on").alias("user_id"), "category", "score")
    return profiles_from_scores(versions, "category", 3, "top_categories").select("user_id.*", "top_categories")


def catalog_versions(events: DataFrame, dates: list[dt.date]) -> DataFrame:
    """item_id, published_on, category and brand of every catalog entry that a version changes.

    The earliest category and the earliest brand of an item stay what they are
    once there is one, so an item has at most two versions: without and with a brand.
    """
    labels = catalog.earliest_labels(events.where(F.col("event_timestamp").isNotNull())).select(
        "item_id",
        F.struct(first_version_after("first_category._ts", dates).alias("on"), F.col("first_category.v").alias("v")).alias("category"),
        F.struct(first_version_after("first_brand._ts", dates).alias("on"), F.col("first_brand.v").alias("v")).alias("brand"),
    )
    on = F.explode(F.array_distinct(F.filter(F.array("category.on", "brand.on"), lambda d: d.isNotNull())))
    rows = labels.withColumn("published_on", on)
    return rows.select(
        "item_id", "published_on", F.col("category.v").alias("category"),
        F.when(F.col("brand.on") <= F.col("published_on"), F.col("brand.v")).alias("brand"),
    )


def publish_daily(store: TableStore, events: DataFrame, dates: list[dt.date]) -> None:
    """Store the versions of all publication dates, partitioned by date."""
    for name, versions in ((PROFILES, profile_versions), (CATALOG, catalog_versions)):
        store.write(versions(events, dates).hint("rebalance", "published_on"), name, partition_by=["published_on"])


def as_published(versions: DataFrame, key: str, asked: DataFrame) -> DataFrame:
    """For each (key, asked_on) of ``asked`` the row that was current on that date; none if the key wasn't published yet."""
    rows = versions.join(asked.select(key, "asked_on").where(F.col(key).isNotNull()).distinct(), key).where("published_on <= asked_on")
    values = [c for c in versions.columns if c not in (key, "published_on")]
    newest = F.max_by(F.struct(*values), "published_on").alias("_row")
    return rows.groupBy(key, "asked_on").agg(newest).select(key, "asked_on", "_row.*")


def replay_decisions(store: TableStore, requests: DataFrame) -> DataFrame:
    """Answer every request row from the profiles and the catalog that were current on its date."""
    asked = requests.withColumn("asked_on", utc_date("requested_at"))
    profiles = as_published(store.read(PROFILES, PROFILE_VERSIONS_SCHEMA), "user_id", asked)
    products = as_published(store.read(CATALOG, CATALOG_VERSIONS_SCHEMA), "item_id", asked)
    p = profiles.select(F.struct("user_id", "asked_on").alias("_user"), favourite_names("top_categories").alias("_names"), F.lit(True).alias("_has_p"))
    c = products.select(F.struct("item_id", "asked_on").alias("_item"), F.col("category").alias("_cat"), F.col("brand").alias("_brand"), F.lit(True).alias("_has_c"))
    keyed = asked.withColumn("_user", F.struct("user_id", "asked_on")).withColumn("_item", F.struct("item_id", "asked_on"))
    found = join_sliced(keyed, p, "_user", heavy_keys(keyed, "_user"))
    found = join_sliced(found, c, "_item", heavy_keys(keyed, "_item"))
    return carts.decisions(found.withColumn("published_on", F.col("asked_on")), "published_on")
