"""Abandoned carts, campaign labels and decision requests.

Abandonment is a left anti equi-join on (user, session, item) against the
distinct purchase keys; both sides are hash-partitioned by the same three
keys, so the distinct on the purchase side adds no extra shuffle. Profile
joins are equi-joins on user_id: profiles grow with the user base and are not
broadcast by default. A kiosk account may hold a large share of the carts, and a
best-seller of the requests; callers pass such keys as ``heavy`` (see
:mod:`basketflow.operators.skew`), and their rows are dealt to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.scoring import campaign_label, favourite_names, is_favourite
from basketflow.operators.affinity import profile_names
from basketflow.operators.selection import first_rows
from basketflow.operators.skew import heavy_keys, join_sliced
from basketflow.schemas import PRODUCT_NOT_FOUND, PROFILE_NOT_FOUND

CART_KEYS = ("user_id", "session_id", "item_id")

# What carts, campaigns and the profiles behind them need of the clean events.
CART_COLUMNS = ("event_timestamp", *CART_KEYS, "event_type", "price", "category")


def cart_rows(clean: DataFrame) -> DataFrame:
    return clean.where((F.col("event_type") == "cart") & F.col("category").isNotNull())


def purchase_keys(clean: DataFrame) -> DataFrame:
    """Distinct (user, session, item) of purchases; category not required."""
    return clean.where(F.col("event_type") == "purchase").select(*CART_KEYS).distinct()


def distinct_carts(clean: DataFrame) -> DataFrame:
    """One row per carted (user, session, item) with its earliest cart row's category and time.

    Earliest: smallest time, NULL last, then smallest category, then smallest
    price (NULL last); the price of that row is kept as ``cart_price``.
    """
    pick = F.min(
        F.struct(
            F.col("event_timestamp").isNull().alias("_late"),
            F.col("event_timestamp").alias("event_timestamp"),
            F.col("category").alias("category"),
            F.col("price").isNull().alias("_unpriced"),
            F.col("price").alias("price"),
        )
    ).alias("first")
    g = cart_rows(clean).groupBy(*CART_KEYS).agg(pick)
    return g.select(
        *CART_KEYS,
        F.col("first.category").alias("category"),
        F.col("first.event_timestamp").alias("event_timestamp"),
        F.col("first.price").alias("cart_price"),
    )


def abandoned_carts(clean: DataFrame, carts: DataFrame | None = None) -> DataFrame:
    """Distinct carts with no purchase of the same user, session and item (any time)."""
    carts = distinct_carts(clean) if carts is None else carts
    return carts.join(purchase_keys(clean), list(CART_KEYS), "left_anti")


def label_carts(
    carts: DataFrame, profiles: DataFrame, category: str = "category", heavy: DataFrame | None = None
) -> DataFrame:
    """Adds campaign_type from the user's favourite names and the given category column."""
    names = profile_names(profiles).withColumnRenamed("profile_user_id", "user_id")
    joined = join_sliced(carts, names, "user_id", heavy)
    flag = is_favourite(F.coalesce("top_category_names", F.array().cast("array<string>")), F.col(category))
    return joined.withColumn("campaign_type", campaign_label(flag)).drop("top_category_names")


def assign_campaigns(abandoned: DataFrame, profiles: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """High_Discount when the cart event's category is a favourite, else Standard_Reminder."""
    return label_carts(abandoned, profiles, heavy=heavy).select(*CART_KEYS, "category", "campaign_type")


def capped_campaign_batch(clean: DataFrame, profiles: DataFrame, n: int = 200000) -> DataFrame:
    """Campaigns for the first n distinct carts by (user, session, item), cut before the purchase check."""
    batch = first_rows(distinct_carts(clean), list(CART_KEYS), n)
    abandoned = batch.join(purchase_keys(clean), list(CART_KEYS), "left_anti")
    return assign_campaigns(abandoned, profiles, heavy_keys(batch, "user_id"))


def recommend(
    requests: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    heavy_users: DataFrame | None = None,
    heavy_items: DataFrame | None = None,
) -> DataFrame:
    """Campaign or lookup error for every request row, using the catalog's category."""
    p = profiles.select("user_id", favourite_names("top_categories").alias("_names"), F.lit(True).alias("_has_p"))
    c = catalog.select("item_id", F.col("category").alias("_cat"), F.col("brand").alias("_brand"), F.lit(True).alias("_has_c"))
    with_profiles = join_sliced(requests, p, "user_id", heavy_users)
    return decisions(join_sliced(with_profiles, c, "item_id", heavy_items))


def decisions(found: DataFrame, *more: str) -> DataFrame:
    """Answers from requests with what was found for them: _names if _has_p, _cat and _brand if _has_c."""
    error = F.when(F.col("_has_p").isNull(), F.lit(PROFILE_NOT_FOUND)).when(
        F.col("_has_c").isNull(), F.lit(PRODUCT_NOT_FOUND)
    )
    ok = error.isNull()
    return found.select(
        "request_id",
        *more,
        "user_id",
        "item_id",
        F.when(ok, F.col("_cat")).alias("item_category"),
        F.when(ok, F.col("_brand")).alias("item_brand"),
        F.when(ok, F.col("_names")).alias("user_top_categories"),
        F.when(ok, campaign_label(is_favourite(F.col("_names"), F.col("_cat")))).alias("campaign_type"),
        error.alias("error"),
    )


def campaign_vs_catalog(
    campaigns: DataFrame, profiles: DataFrame, catalog: DataFrame, heavy: DataFrame | None = None
) -> DataFrame:
    """Carts whose label changes when the catalog's category replaces the cart's own."""
    c = catalog.select("item_id", F.col("category").alias("catalog_category"))
    with_cat = campaigns.join(c, "item_id", "left")
    relabelled = label_carts(
        with_cat.withColumnRenamed("campaign_type", "batch_label"), profiles, "catalog_category", heavy
    ).withColumnRenamed("campaign_type", "catalog_label")
    return relabelled.where(F.col("batch_label") != F.col("catalog_label")).select(
        "user_id",
        "session_id",
        "item_id",
        F.col("category").alias("cart_category"),
        "catalog_category",
        "batch_label",
        "catalog_label",
    )


def abandonment_rate(clean: DataFrame) -> DataFrame:
    """Per cart category: distinct carts, abandoned ones and their share."""
    carts = distinct_carts(clean)
    bought = purchase_keys(clean).withColumn("_bought", F.lit(True))
    flagged = carts.join(bought, list(CART_KEYS), "left")
    g = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(F.col("_bought").isNull()).alias("abandoned")
    )
    return g.select("category", "carts", "abandoned", (F.col("abandoned") / F.col("carts")).alias("rate"))


def abandoned_value_by_campaign(clean: DataFrame, profiles: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Number, priced number and total price of abandoned carts per campaign type."""
    labelled = label_carts(abandoned_carts(clean), profiles, heavy=heavy)
    return labelled.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count("cart_price").alias("priced"),
        F.coalesce(F.sum("cart_price"), F.lit(0.0)).alias("value"),
    )


# --- DuckDB statements (follow ``WITH clean AS (...)`` and the profile CTEs) -----

DISTINCT_CARTS_CTE = """
, carts AS (
  SELECT user_id, session_id, item_id,
    arg_min_null(category, (event_timestamp IS NULL, event_timestamp, category, price IS NULL, price)) AS category,
    arg_min_null(event_timestamp, (event_timestamp IS NULL, event_timestamp, category, price IS NULL, price)) AS event_timestamp,
    arg_min_null(price, (event_timestamp IS NULL, event_timestamp, category, price IS NULL, price)) AS cart_price
  FROM clean WHERE event_type = 'cart' AND category IS NOT NULL GROUP BY 1, 2, 3)
, bought AS (SELECT DISTINCT user_id, session_id, item_id FROM clean WHERE event_type = 'purchase')
, abandoned AS (
  SELECT c.* FROM carts c WHERE NOT EXISTS (
    SELECT 1 FROM bought b WHERE b.user_id = c.user_id AND b.session_id = c.session_id AND b.item_id = c.item_id))
"""

DISTINCT_CARTS_SQL = DISTINCT_CARTS_CTE + "SELECT user_id, session_id, item_id, category, event_timestamp FROM carts"

ABANDONED_CARTS_SQL = DISTINCT_CARTS_CTE + "SELECT user_id, session_id, item_id, category, event_timestamp FROM abandoned"

# Campaign statements follow ``WITH clean AS (...)`` plus the profile-name and catalog CTEs.
_LABEL = (
    "CASE WHEN list_contains(coalesce(n.top_category_names, []::VARCHAR[]), {cat}) "
    "THEN 'High_Discount' ELSE 'Standard_Reminder' END"
)

CAMPAIGNS_CTE = f"""
, campaigns AS (
  SELECT a.user_id, a.session_id, a.item_id, a.category, a.cart_price,
         {_LABEL.format(cat='a.category')} AS campaign_type
  FROM abandoned a LEFT JOIN names n ON n.user_id = a.user_id)
"""

ASSIGN_CAMPAIGNS_SQL = "SELECT user_id, session_id, item_id, category, campaign_type FROM campaigns"

CAMPAIGN_COUNTS_SQL = "SELECT campaign_type, count(*) AS count FROM campaigns GROUP BY 1"

ABANDONED_CART_VALUE_BY_CAMPAIGN_SQL = """
SELECT campaign_type, count(*) AS carts, count(cart_price) AS priced, coalesce(sum(cart_price), 0.0) AS value
FROM campaigns GROUP BY 1
"""

ABANDONMENT_RATE_BY_CATEGORY_SQL = """
SELECT c.category, count(*) AS carts, count(a.item_id) AS abandoned, count(a.item_id) / count(*) AS rate
FROM carts c LEFT JOIN abandoned a USING (user_id, session_id, item_id) GROUP BY c.category
"""

CAPPED_CAMPAIGN_BATCH_SQL = f"""
SELECT b.user_id, b.session_id, b.item_id, b.category, {_LABEL.format(cat='b.category')} AS campaign_type
FROM (SELECT * FROM carts ORDER BY user_id, session_id, item_id LIMIT 200000) b
LEFT JOIN names n ON n.user_id = b.user_id
WHERE NOT EXISTS (SELECT 1 FROM bought p
  WHERE p.user_id = b.user_id AND p.session_id = b.session_id AND p.item_id = b.item_id)
"""

CAMPAIGN_VS_CATALOG_DISAGREEMENT_SQL = f"""
SELECT * FROM (
  SELECT c.user_id, c.session_id, c.item_id, c.category AS cart_category, k.category AS catalog_category,
         c.campaign_type AS batch_label, {_LABEL.format(cat='k.category')} AS catalog_label
  FROM campaigns c LEFT JOIN catalog k ON k.item_id = c.item_id LEFT JOIN names n ON n.user_id = c.user_id)
WHERE batch_label <> catalog_label
"""

RECOMMEND_CTE = """
, decisions AS (
  SELECT r.request_id, r.user_id, r.item_id,
    CASE WHEN n.user_id IS NOT NULL AND k.item_id IS NOT NULL THEN k.category END AS item_category,
    CASE WHEN n.user_id IS NOT NULL AND k.item_id IS NOT NULL THEN k.brand END AS item_brand,
    CASE WHEN n.user_id IS NOT NULL AND k.item_id IS NOT NULL THEN n.top_category_names END AS user_top_categories,
    CASE WHEN n.user_id IS NOT NULL AND k.item_id IS NOT NULL THEN
      CASE WHEN list_contains(n.top_category_names, k.category) THEN 'High_Discount' ELSE 'Standard_Reminder' END END
      AS campaign_type,
    CASE WHEN n.user_id IS NULL THEN 'User profile not found'
         WHEN k.item_id IS NULL THEN 'Product not found' END AS error
  FROM decision_requests r LEFT JOIN names n ON n.user_id = r.user_id LEFT JOIN catalog k ON k.item_id = r.item_id)
"""

RECOMMEND_CAMPAIGN_SQL = "SELECT * FROM decisions"

REQUEST_DECISION_COUNTS_SQL = "SELECT campaign_type, error, count(*) AS requests FROM decisions GROUP BY 1, 2"
