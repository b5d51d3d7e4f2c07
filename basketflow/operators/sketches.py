"""Approximate aggregates backed by mergeable sketches.

Each sketch is built per task and merged in the final aggregation, so
memory per group is fixed by the sketch size, not by the data: HLL sketches
for distinct counts (exact in their list and set modes for small counts),
a frequent-items sketch for the most viewed items, and Greenwald-Khanna
summaries for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.reports import utc_date


def _sketch_value(c: str):
    """Text fed to an HLL sketch: prefixed, because the sketch skips empty strings,
    and an empty id is a distinct value of its own here."""
    return F.concat(F.lit("#"), F.col(c))

# log2 of HLL buckets: relative standard error about 1.04 / sqrt(2 ** 14) = 0.8%.
HLL_LG_K = 14
# Items tracked by the frequent-items sketch; counts are exact while the
# number of distinct items stays below this.
TOP_K_TRACKED = 1 << 16
# Accuracy of percentile_approx: rank error about n / 10,000.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_users(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("event_timestamp").isNotNull()).withColumn("event_date", utc_date("event_timestamp"))
    g = rows.groupBy("event_date").agg(F.hll_sketch_agg(_sketch_value("user_id"), HLL_LG_K).alias("sk"))
    return g.select("event_date", F.hll_sketch_estimate("sk").cast("double").alias("users_estimate"))


def approx_distinct_sessions_per_item(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("item_id").agg(F.hll_sketch_agg(_sketch_value("session_id"), HLL_LG_K).alias("sk"))
    return g.select("item_id", F.hll_sketch_estimate("sk").cast("double").alias("sessions_estimate"))


def approx_top_viewed_items(clean: DataFrame, k: int = 100, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The k most viewed items with estimated view counts, from a frequent-items sketch."""
    views = clean.where(F.col("event_type") == "view")
    top = views.agg(F.expr(f"approx_top_k(item_id, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("item_id"), F.col("count").cast("double").alias("views_estimate"))


def approx_price_quantiles(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("price").isNotNull() & F.col("category").isNotNull())
    g = rows.groupBy("category").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q")
    )
    return g.select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
