"""Frequent itemsets of purchase baskets (parallel FP-growth)."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.baskets import purchase_baskets


def min_support_count(baskets: int, fraction: float = 0.001, floor: int = 2) -> int:
    return max(floor, math.ceil(fraction * baskets))


def frequent_itemsets(clean: DataFrame, fraction: float = 0.001, floor: int = 2) -> DataFrame:
    """Every item set contained in at least max(floor, ceil(fraction * B)) baskets.

    FP-growth runs distributed (conditional trees are grown per item group on
    executors). The support threshold is passed so that its ceiling is the
    exact minimum count.
    """
    baskets = purchase_baskets(clean).groupBy("session_id").agg(F.collect_list("item_id").alias("items"))
    total = baskets.count()
    if total == 0:
        return clean.sparkSession.createDataFrame([], "items array<string>, size int, sessions bigint")
    need = min_support_count(total, fraction, floor)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / total, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("long").alias("sessions")
    ).where(F.col("sessions") >= need)
