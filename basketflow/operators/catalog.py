"""The product catalog derived from events, and item-level audits.

"Earliest" picks are ``min`` over a struct led by (time IS NULL, time), so
they are deterministic, order-insensitive and partially aggregated before
the shuffle on item_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earliest(value: str, *then: str) -> Column:
    """Struct ordering a row by time (NULL last), then the given columns, then value."""
    ts = F.col("event_timestamp")
    return F.struct(ts.isNull().alias("_late"), ts.alias("_ts"), *[F.col(c) for c in then], F.col(value).alias("v"))


def earliest_labels(clean: DataFrame) -> DataFrame:
    """Per item, its earliest category and, independently, its earliest non-NULL brand, each with its time.

    Only events that carry a category count. That is a condition inside the
    aggregates, as one before them would parse every cell of an unstored log twice.
    """
    known = F.col("category").isNotNull()
    labels = clean.groupBy("item_id").agg(
        F.min(F.when(known, earliest("category"))).alias("first_category"),
        F.min(F.when(known & F.col("brand").isNotNull(), earliest("brand"))).alias("first_brand"),
    )
    return labels.where(F.col("first_category").isNotNull())


def earlier_labels(labels: DataFrame) -> DataFrame:
    """The earliest of the labels that several sets of events gave."""
    return labels.groupBy("item_id").agg(F.min("first_category").alias("first_category"), F.min("first_brand").alias("first_brand"))


def catalog_of_labels(labels: DataFrame) -> DataFrame:
    return labels.select("item_id", F.col("first_category.v").alias("category"), F.col("first_brand.v").alias("brand"))


def product_catalog(clean: DataFrame) -> DataFrame:
    """One (category, brand) per item from events that carry a category."""
    return catalog_of_labels(earliest_labels(clean))


def lookup_products(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Catalog rows of the items named in ``keys`` (exact match, NULL matches nothing)."""
    return catalog.join(keys.select("item_id").where(F.col("item_id").isNotNull()), "item_id", "left_semi")


def catalog_conflicts(clean: DataFrame) -> DataFrame:
    """Items whose categorised events disagree on category or on (non-NULL) brand."""
    cat = clean.where(F.col("category").isNotNull())
    g = cat.groupBy("item_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sort_array(F.collect_set("brand")).alias("brands"),
    )
    return g.where((F.size("categories") > 1) | (F.size("brands") > 1))


def latest_stock(clean: DataFrame) -> DataFrame:
    """Most recent reported stock per item; the smallest value on a tie of times."""
    ts, stock = F.col("event_timestamp"), F.col("stock")
    # A condition inside the aggregate, as one before it would parse every cell of an unstored log twice.
    report = F.when(stock.isNotNull() & ts.isNotNull(), F.struct(ts.alias("at"), (-stock.cast("long")).alias("smaller_first")))
    latest = clean.groupBy("item_id").agg(F.max(report).alias("latest")).where(F.col("latest").isNotNull())
    return latest.select("item_id", F.col("latest.at").alias("stock_at"), (-F.col("latest.smaller_first")).cast("int").alias("stock"))


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` without gathering a key's rows in one task.

    Values are first counted per (key, value) with map-side combining; only
    the distinct values of a key are then ordered, and the median is read off
    their running counts (the mean of the two middle values for an even count).
    """
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(key).orderBy(value)
    whole = Window.partitionBy(key)
    ranked = counts.select(
        key,
        value,
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.col("_c"),
        F.sum("_c").over(whole).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def holds(rank):
        return (F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto"))

    return ranked.groupBy(key).agg(
        ((F.max(F.when(holds(lo), F.col(value))) + F.max(F.when(holds(hi), F.col(value)))) / 2).alias(f"median_{value}")
    )


def item_price_statistics(clean: DataFrame) -> DataFrame:
    """Count, extremes, mean and exact median of observed prices per item.

    All parts are partially aggregated before the shuffle on item_id, so a
    best-selling item does not collect its prices in one task.
    """
    rows = clean.where(F.col("price").isNotNull())
    exact = F.col("price").try_cast("decimal(38,10)")
    stats = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        # A decimal sum is exact, so the mean does not depend on partitioning;
        # values beyond its range fall back to the floating-point mean.
        F.when(
            F.count(exact) == F.count(F.lit(1)), F.try_sum(exact).cast("double") / F.count(F.lit(1))
        ).alias("_exact_mean"),
        F.avg("price").alias("_float_mean"),
    ).withColumn("mean_price", F.coalesce("_exact_mean", "_float_mean"))
    medians = exact_median(rows, "item_id", "price")
    return stats.join(medians, "item_id").select(
        "item_id", "observations", "min_price", "max_price", "mean_price", "median_price"
    )


PRODUCT_CATALOG_CTE = """
, catalog AS (
  SELECT item_id,
    arg_min(category, (event_timestamp IS NULL, event_timestamp, category)) AS category,
    arg_min(brand, (event_timestamp IS NULL, event_timestamp, brand)) FILTER (WHERE brand IS NOT NULL) AS brand
  FROM clean WHERE category IS NOT NULL GROUP BY item_id)
"""

PRODUCT_CATALOG_SQL = PRODUCT_CATALOG_CTE + "SELECT item_id, category, brand FROM catalog"

PRODUCT_LOOKUP_SQL = (
    PRODUCT_CATALOG_CTE
    + "SELECT item_id, category, brand FROM catalog WHERE item_id IN "
    + "(SELECT item_id FROM decision_requests WHERE item_id IS NOT NULL)"
)

CATALOG_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT item_id, list_sort(list(DISTINCT category)) AS categories,
         coalesce(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), []::VARCHAR[]) AS brands
  FROM clean WHERE category IS NOT NULL GROUP BY item_id)
WHERE len(categories) > 1 OR len(brands) > 1
"""

LATEST_STOCK_PER_ITEM_SQL = """
SELECT item_id, max(event_timestamp) AS stock_at, arg_max(stock, (event_timestamp, -stock)) AS stock
FROM clean WHERE stock IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY item_id
"""

ITEM_PRICE_STATISTICS_SQL = """
SELECT item_id, count(*) AS observations, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, median(price) AS median_price
FROM clean WHERE price IS NOT NULL GROUP BY item_id
"""
