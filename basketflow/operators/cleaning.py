"""Cleaning of the raw web log and audits of the uncleaned log.

Cleaning is one projection and one filter over the scan: no shuffle, all
built-in expressions, so it fuses into a single whole-stage-codegen stage
and scales linearly with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import (
    DECIMAL_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    json_field,
    json_object,
    parse_price,
    parse_stock,
    parse_timestamp,
)
from basketflow.schemas import CLEAN_COLUMNS, EVENT_TYPES, RAW_COLUMNS

# JSON fields flattened by cleaning: (raw cell, key, clean column).
METADATA_FIELDS = (
    ("user_metadata", "device", "device"),
    ("user_metadata", "tier", "user_tier"),
    ("user_metadata", "loc", "user_location"),
    ("product_metadata", "category", "category"),
    ("product_metadata", "brand", "brand"),
    ("product_metadata", "stock", "stock"),
)


def keep_condition(raw: DataFrame | None = None) -> Column:
    """Rows that cleaning keeps: keys present and an exactly known event type."""
    return (
        F.col("session_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin(*EVENT_TYPES)
    )


def typed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The thirteen clean columns computed from the nine raw ones (plus ``keep`` columns).

    Each JSON cell is parsed once into all its wanted keys in a first
    projection; the typed columns are computed from it in a second one.
    """
    staged = df.select(
        *keep,
        *RAW_COLUMNS,
        json_object("user_metadata").alias("_user_metadata"),
        json_object("product_metadata").alias("_product_metadata"),
    )
    texts = {column: F.col(f"_{cell}").getItem(key) for cell, key, column in METADATA_FIELDS}
    return staged.select(
        *keep,
        parse_timestamp("timestamp").alias("event_timestamp"),
        F.col("session_id"),
        F.col("user_id"),
        F.col("event_type"),
        F.col("product_id").alias("item_id"),
        parse_price("price").alias("price"),
        F.col("referrer"),
        texts["device"].alias("device"),
        texts["user_tier"].alias("user_tier"),
        texts["user_location"].alias("user_location"),
        texts["category"].alias("category"),
        texts["brand"].alias("brand"),
        parse_stock(texts["stock"]).alias("stock"),
    )


def sized(clean: DataFrame) -> DataFrame:
    """Clean events dealt by event type into partitions of the session's advisory size.

    Written by event type, they make few files of a good size instead of three
    small ones per task; the large types are split over many partitions.
    """
    return clean.hint("rebalance", "event_type")


def clean_logs(raw: DataFrame) -> DataFrame:
    """Typed, flattened events; rows without keys or with unknown types dropped.

    Repeats are kept and nothing is trimmed or case-folded. The filter runs on
    raw columns before any parsing, so dropped rows are never parsed.
    """
    return typed(raw.where(keep_condition()))


def reject_reason() -> Column:
    """The first cleaning rule a raw row fails, or NULL when it is kept."""
    return (
        F.when(F.col("session_id").isNull(), F.lit("missing_session"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
        .when(F.col("product_id").isNull(), F.lit("missing_item"))
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the first failed rule."""
    return raw.select(*RAW_COLUMNS, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def inspect_raw_log(raw: DataFrame) -> DataFrame:
    """Event-type and category frequencies of the uncleaned log, plus the total.

    One scan and one aggregation with grouping sets; NULL values form groups.
    The total is the sum of the event-type groups, a global aggregate over the
    small grouped result, so it is present (as 0) even for an empty log.
    """
    df = raw.select("event_type", json_field("product_metadata", "category").alias("category"))
    g = df.groupingSets([["event_type"], ["category"]], "event_type", "category").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")
    )
    # grouping_id bits: event_type is the high bit, category the low bit.
    groups = g.select(
        F.when(F.col("gid") == 1, F.lit("event_type")).otherwise(F.lit("category")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("event_type")).otherwise(F.col("category")).alias("value"),
        F.col("count"),
    )
    total = groups.where(F.col("dimension") == "event_type").agg(
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("value"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
    )
    return groups.unionByName(total)


def metadata_field_audit(raw: DataFrame) -> DataFrame:
    """Per embedded JSON field: how many cells are NULL, not an object, lack the key,
    hold JSON null or hold a value. One scan, one global aggregate; each cell is
    parsed once, and each field is looked up in it once."""
    cells = ("user_metadata", "product_metadata")
    staged = raw.select(*cells, *[json_object(cell).alias(f"_{cell}") for cell in cells])
    states = {}
    for cell, key, _ in METADATA_FIELDS:
        found = F.col(f"_{cell}")
        states[f"{cell}.{key}"] = (
            F.when(F.col(cell).isNull(), F.lit(0))
            .when(found.isNull(), F.lit(1))
            .when(~F.map_contains_key(found, F.lit(key)), F.lit(2))
            .when(found.getItem(key).isNull(), F.lit(3))
            .otherwise(F.lit(4))
        )
    # A step of its own: inside the counts, a field's state would be worked out again for each of them.
    found_states = staged.select(*[state.alias(name) for name, state in states.items()])
    wide = found_states.agg(*[F.count_if(F.col(f"`{name}`") == i).alias(f"{name}|{i}") for name in states for i in range(5)])
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            *[F.col(f"`{name}|{i}`").alias(label) for i, label in enumerate(_AUDIT_STATES)],
        )
        for name in states
    ]
    return wide.select(F.inline(F.array(*rows)))


_AUDIT_STATES = ("null_cell", "not_object", "missing_key", "null_value", "present")


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all nine columns (NULL equals NULL) with two or more copies.

    Nearly all rows differ, so counting them before they are dealt out would
    only hold a whole input split in memory; afterwards each task holds its share.
    """
    return (
        raw.repartition(*RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# --- DuckDB statement of the clean event table, for oracle tests ------------
# Spark and DuckDB share the patterns above; the SQL restates each rule.

def _duck_json(cell: str, key: str) -> str:
    return f"CASE WHEN json_valid({cell}) THEN json_extract_string({cell}, '$.{key}') END"


def _duck_num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '{DECIMAL_PATTERN}') THEN try_cast(trim({expr}) AS DOUBLE) END"


_DUCK_TS = (
    "CASE WHEN regexp_full_match(timestamp, '{p}') THEN try_cast("
    "regexp_extract(timestamp, '{p}', 1) || 'T' || "
    "CASE WHEN regexp_extract(timestamp, '{p}', 2) = '' THEN '00:00:00' ELSE "
    "regexp_extract(timestamp, '{p}', 2) || CASE WHEN regexp_extract(timestamp, '{p}', 3) = '' THEN ':00' "
    "ELSE regexp_extract(timestamp, '{p}', 3) END END || "
    "CASE WHEN regexp_extract(timestamp, '{p}', 4) IN ('', 'Z') THEN '+00:00' ELSE "
    "substr(regexp_extract(timestamp, '{p}', 4), 1, 3) || ':' || "
    "coalesce(nullif(substr(replace(regexp_extract(timestamp, '{p}', 4), ':', ''), 4, 2), ''), '00') END "
    "AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
).format(p=ISO_TIMESTAMP_PATTERN)

CLEAN_EVENTS_SQL = f"""
SELECT
  {_DUCK_TS} AS event_timestamp,
  session_id, user_id, event_type, product_id AS item_id,
  {_duck_num('price')} AS price,
  referrer,
  {_duck_json('user_metadata', 'device')} AS device,
  {_duck_json('user_metadata', 'tier')} AS user_tier,
  {_duck_json('user_metadata', 'loc')} AS user_location,
  {_duck_json('product_metadata', 'category')} AS category,
  {_duck_json('product_metadata', 'brand')} AS brand,
  CASE WHEN s_num > -2147483649 AND s_num < 2147483648 THEN CAST(trunc(s_num) AS INTEGER) END AS stock
FROM (
  SELECT *, {_duck_num(_duck_json('product_metadata', 'stock'))} AS s_num
  FROM raw_events
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_type IN ('view', 'cart', 'purchase')
) r
"""

CLEAN_COLUMNS_SQL = ", ".join(CLEAN_COLUMNS)


def with_clean(sql_body: str) -> str:
    """Prefix a DuckDB statement with the clean event table as CTE ``clean``."""
    return f"WITH clean AS ({CLEAN_EVENTS_SQL})\n{sql_body}"


CLEAN_LOGS_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL} FROM clean")

CLEANING_REJECTS_SQL = """
SELECT * FROM (
  SELECT timestamp, session_id, user_id, event_type, product_id, price, referrer, user_metadata, product_metadata,
    CASE WHEN session_id IS NULL THEN 'missing_session'
         WHEN user_id IS NULL THEN 'missing_user'
         WHEN event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase') THEN 'bad_event_type'
         WHEN product_id IS NULL THEN 'missing_item' END AS reason
  FROM raw_events) WHERE reason IS NOT NULL
"""

INSPECT_RAW_LOG_SQL = f"""
SELECT 'event_type' AS dimension, event_type AS value, count(*) AS count FROM raw_events GROUP BY event_type
UNION ALL
SELECT 'category', {_duck_json('product_metadata', 'category')}, count(*) FROM raw_events GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*) FROM raw_events
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT timestamp, session_id, user_id, event_type, product_id, price, referrer, user_metadata, product_metadata,
       count(*) AS copies
FROM raw_events
GROUP BY ALL HAVING count(*) >= 2
"""


def _duck_audit(cell: str, key: str) -> str:
    state = (
        f"CASE WHEN {cell} IS NULL THEN 0 "
        f"WHEN NOT json_valid({cell}) THEN 1 "
        f"WHEN CASE WHEN json_valid({cell}) THEN json_type({cell}) END <> 'OBJECT' THEN 1 "
        f"WHEN NOT list_contains(CASE WHEN json_valid({cell}) THEN json_keys({cell}) END, '{key}') THEN 2 "
        f"WHEN CASE WHEN json_valid({cell}) THEN json_extract_string({cell}, '$.{key}') END IS NULL THEN 3 ELSE 4 END"
    )
    return (
        f"SELECT '{cell}.{key}' AS field, count(*) FILTER (WHERE s = 0) AS null_cell, "
        "count(*) FILTER (WHERE s = 1) AS not_object, count(*) FILTER (WHERE s = 2) AS missing_key, "
        "count(*) FILTER (WHERE s = 3) AS null_value, count(*) FILTER (WHERE s = 4) AS present "
        f"FROM (SELECT {state} AS s FROM raw_events)"
    )


METADATA_FIELD_AUDIT_SQL = "\nUNION ALL\n".join(_duck_audit(cell, key) for cell, key, _ in METADATA_FIELDS)
