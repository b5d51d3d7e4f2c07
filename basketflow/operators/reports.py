"""Report aggregations over the clean event table.

Each report is one or two hash aggregations with partial (map-side)
aggregation, so hot keys such as a kiosk account or a bot session reduce to
one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.schemas import CLEAN_COLUMNS


def _is(t: str):
    return F.col("event_type") == t


def event_type_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def category_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def campaign_counts(campaigns: DataFrame) -> DataFrame:
    return campaigns.groupBy("campaign_type").agg(F.count(F.lit(1)).alias("count"))


def session_summary(clean: DataFrame) -> DataFrame:
    """Users, event counts, time span and purchase value per session."""
    return clean.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("cart")).alias("carts"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("price"))), F.lit(0.0)).alias("purchase_value"),
    )


def conversion_funnel(clean: DataFrame) -> DataFrame:
    """Distinct sessions per category that viewed, carted and purchased it."""
    stage = clean.where(F.col("category").isNotNull()).select("category", "session_id", "event_type").distinct()
    return stage.groupBy("category").agg(
        F.count_if(_is("view")).alias("view_sessions"),
        F.count_if(_is("cart")).alias("cart_sessions"),
        F.count_if(_is("purchase")).alias("purchase_sessions"),
    )


def daily_event_counts(clean: DataFrame) -> DataFrame:
    """Events, distinct users and sessions per UTC date and event type."""
    return (
        clean.withColumn("event_date", utc_date("event_timestamp"))
        .groupBy("event_date", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def utc_date(c: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(c), F.current_timezone()))


def utc_hour(c: str):
    """A timestamp truncated to its whole UTC hour (hours are zone-independent except for
    fractional-hour offsets, so truncate in UTC and convert back)."""
    utc = F.to_utc_timestamp(F.col(c), F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc("hour", utc), F.current_timezone())


def hourly_event_counts(clean: DataFrame) -> DataFrame:
    """Events per UTC hour of event time and event type (NULL times excluded)."""
    return (
        clean.where(F.col("event_timestamp").isNotNull())
        .withColumn("hour_start", utc_hour("event_timestamp"))
        .groupBy("hour_start", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def category_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.where(_is("purchase"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        )
    )


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """One activity row per user, with the user's most frequent device."""
    activity = clean.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("cart")).alias("carts"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("price"))), F.lit(0.0)).alias("spend"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    devices = (
        clean.where(F.col("device").isNotNull())
        .groupBy("user_id", "device")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("device"))).getField("device").alias("top_device"))
    )
    return activity.join(devices, "user_id", "left")


def multi_user_sessions(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("session_id").agg(
        F.sort_array(F.collect_set("user_id")).alias("users"), F.count(F.lit(1)).alias("events")
    )
    return g.where(F.size("users") >= 2)


def device_tier_breakdown(clean: DataFrame) -> DataFrame:
    return clean.groupBy("device", "user_tier", "user_location").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(_is("purchase")).alias("purchases"),
    )


def referrer_conversion(clean: DataFrame) -> DataFrame:
    """Sessions touched by each referrer and how many of them purchased anything."""
    touched = clean.select("referrer", "session_id").distinct()
    buying = clean.where(_is("purchase")).select("session_id").distinct().withColumn("_buy", F.lit(1))
    g = touched.join(buying, "session_id", "left").groupBy("referrer").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_buy").alias("buying_sessions")
    )
    return g.select("referrer", "sessions", "buying_sessions", (F.col("buying_sessions") / F.col("sessions")).alias("rate"))


def repeat_purchases(clean: DataFrame) -> DataFrame:
    g = clean.where(_is("purchase")).groupBy("user_id", "item_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_timestamp").alias("first_bought_at"),
        F.max("event_timestamp").alias("last_bought_at"),
    )
    return g.where(F.col("sessions") >= 2)


def clean_preview(clean: DataFrame, n: int = 20) -> DataFrame:
    """The first n clean rows in a fixed total order, numbered from 1 (a top-n sample)."""
    order = [
        F.asc_nulls_last("event_timestamp"),
        *[F.asc(c) for c in ("session_id", "user_id", "event_type", "item_id")],
        *[F.asc_nulls_first(c) for c in CLEAN_COLUMNS[5:]],
    ]
    top = clean.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *CLEAN_COLUMNS)


def request_decision_counts(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("campaign_type", "error").agg(F.count(F.lit(1)).alias("requests"))


def recovery_rate_by_offer(outcomes: DataFrame) -> DataFrame:
    """Messages, opens, conversions and rate per (offer_pct, channel); copies counted once."""
    msgs = outcomes.dropDuplicates(["message_id"])
    g = msgs.groupBy("offer_pct", "channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("opened_at").alias("opened"),
        F.count_if(F.col("converted") == 1).alias("conversions"),
    )
    return g.select("offer_pct", "channel", "messages", "opened", "conversions", (F.col("conversions") / F.col("messages")).alias("rate"))


# --- DuckDB statements (follow ``WITH clean AS (...)``) ------------------------

CLEAN_EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS count FROM clean GROUP BY 1"
CLEAN_CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM clean GROUP BY 1"

SESSION_SUMMARY_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchase_value
FROM clean GROUP BY session_id
"""

CONVERSION_FUNNEL_BY_CATEGORY_SQL = """
SELECT category,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'view') AS view_sessions,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'cart') AS cart_sessions,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions
FROM clean WHERE category IS NOT NULL GROUP BY category
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, count(*) AS events,
  count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM clean GROUP BY 1, 2
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS events
FROM clean WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_REVENUE_SQL = """
SELECT category, count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0.0) AS revenue
FROM clean WHERE event_type = 'purchase' GROUP BY category
"""

USER_ACTIVITY_SUMMARY_SQL = """
, dev AS (
  SELECT user_id, arg_min(device, (-n, device)) AS top_device FROM (
    SELECT user_id, device, count(*) AS n FROM clean WHERE device IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT a.*, dev.top_device FROM (
  SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS spend,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
  FROM clean GROUP BY user_id) a LEFT JOIN dev USING (user_id)
"""

MULTI_USER_SESSIONS_SQL = """
SELECT session_id, list_sort(list(DISTINCT user_id)) AS users, count(*) AS events
FROM clean GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
"""

DEVICE_TIER_BREAKDOWN_SQL = """
SELECT device, user_tier, user_location, count(*) AS events, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM clean GROUP BY 1, 2, 3
"""

REFERRER_CONVERSION_SQL = """
, touched AS (SELECT DISTINCT referrer, session_id FROM clean)
, buying AS (SELECT DISTINCT session_id FROM clean WHERE event_type = 'purchase')
SELECT referrer, count(*) AS sessions, count(b.session_id) AS buying_sessions,
  count(b.session_id) / count(*) AS rate
FROM touched t LEFT JOIN buying b USING (session_id) GROUP BY referrer
"""

REPEAT_PURCHASES_SQL = """
SELECT user_id, item_id, count(DISTINCT session_id) AS sessions,
  min(event_timestamp) AS first_bought_at, max(event_timestamp) AS last_bought_at
FROM clean WHERE event_type = 'purchase' GROUP BY 1, 2 HAVING count(DISTINCT session_id) >= 2
"""

CLEAN_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_timestamp ASC NULLS LAST, session_id, user_id, event_type, item_id,
  price ASC NULLS FIRST, referrer ASC NULLS FIRST, device ASC NULLS FIRST, user_tier ASC NULLS FIRST,
  user_location ASC NULLS FIRST, category ASC NULLS FIRST, brand ASC NULLS FIRST, stock ASC NULLS FIRST) AS INTEGER) AS row_no,
  event_timestamp, session_id, user_id, event_type, item_id, price, referrer, device, user_tier, user_location,
  category, brand, stock
FROM clean ORDER BY row_no LIMIT 20
"""

RECOVERY_RATE_BY_OFFER_SQL = """
SELECT offer_pct, channel, count(*) AS messages, count(opened_at) AS opened,
  count(*) FILTER (WHERE converted = 1) AS conversions, count(*) FILTER (WHERE converted = 1) / count(*) AS rate
FROM (SELECT DISTINCT ON (message_id) * FROM recovery_outcomes) GROUP BY 1, 2
"""
