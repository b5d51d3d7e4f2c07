"""Declared schemas and fixed vocabularies of the clickstream tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the raw web log, in the order the collector writes them.
RAW_COLUMNS = (
    "timestamp",
    "session_id",
    "user_id",
    "event_type",
    "product_id",
    "price",
    "referrer",
    "user_metadata",
    "product_metadata",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The event types that cleaning keeps, compared exactly (case-sensitive, no trimming).
EVENT_TYPES = ("view", "cart", "purchase")

# Interest weight of each event type in category and brand scores.
DEFAULT_WEIGHTS = {"view": 1, "cart": 3, "purchase": 5}

# Campaign labels for abandoned carts and decision requests.
HIGH_DISCOUNT = "High_Discount"
STANDARD_REMINDER = "Standard_Reminder"

# Lookup errors of a decision request; a missing profile takes precedence.
PROFILE_NOT_FOUND = "User profile not found"
PRODUCT_NOT_FOUND = "Product not found"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("referrer", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("user_tier", T.StringType(), True),
        T.StructField("user_location", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("stock", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

REJECT_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])

ITEM_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("item_1", T.StringType(), True),
        T.StructField("item_2", T.StringType(), True),
        T.StructField("pair_count", T.LongType(), True),
    ]
)

CATEGORY_SCORE = T.StructType(
    [T.StructField("category", T.StringType(), True), T.StructField("score", T.LongType(), True)]
)

USER_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("top_categories", T.ArrayType(CATEGORY_SCORE, True), True),
    ]
)

PROFILE_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("profile_user_id", T.StringType(), True),
        T.StructField("top_category_names", T.ArrayType(T.StringType(), True), True),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("campaign_type", T.StringType(), True),
    ]
)

INCOMING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

DECISION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
    ]
)

LIVE_FEED_SCHEMA = T.StructType([T.StructField("arrived_at", T.TimestampType(), True), *RAW_SCHEMA.fields])

RECOVERY_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("offer_pct", T.IntegerType(), True),
        T.StructField("opened_at", T.TimestampType(), True),
        T.StructField("converted", T.IntegerType(), True),
    ]
)
