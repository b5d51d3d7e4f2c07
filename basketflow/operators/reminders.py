"""Second messages for carts whose item has become cheaper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_carts(abandoned: DataFrame) -> DataFrame:
    """Of each user's abandoned carts of an item the latest one; NULL times last, ties to the smallest session."""
    late = F.struct(F.col("event_timestamp").isNull(), -F.unix_micros("event_timestamp"), "session_id", "cart_price")
    first = abandoned.groupBy("user_id", "item_id").agg(F.min(late).alias("_latest"))
    return first.select("user_id", "item_id", "_latest.session_id", "_latest.cart_price")


def current_prices(feed: DataFrame) -> DataFrame:
    """Each item's price above 0 that arrived last, the smallest of several at that time (feed: arrived_at and clean columns)."""
    newest = F.max(F.struct(F.col("arrived_at"), -F.col("price")))
    return feed.where("price > 0").groupBy("item_id").agg((-newest["col2"]).alias("current_price"))


def price_drop_reminders(abandoned: DataFrame, feed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Abandoned carts of items that now cost less, unless the user has bought the item since or before.

    ``purchases`` holds the user and item of every purchase known from any source.
    """
    cheaper = latest_carts(abandoned).join(current_prices(feed), "item_id").where(F.col("current_price") < F.col("cart_price"))
    left = cheaper.join(purchases.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    return left.select("user_id", "item_id", "session_id", "cart_price", "current_price")


PRICE_DROP_REMINDERS_SQL = """
, latest AS (
  SELECT user_id, item_id, session_id, cart_price FROM abandoned
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_timestamp DESC NULLS LAST, session_id) = 1)
, prices AS (
  SELECT item_id, price AS current_price FROM feed WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY arrived_at DESC, price) = 1)
SELECT user_id, item_id, session_id, cart_price, current_price FROM latest JOIN prices USING (item_id)
WHERE current_price < cart_price AND NOT EXISTS (
  SELECT 1 FROM purchases p WHERE p.user_id = latest.user_id AND p.item_id = latest.item_id)
"""
