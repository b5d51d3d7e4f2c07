"""Weights and campaign rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow.schemas import DEFAULT_WEIGHTS, HIGH_DISCOUNT, STANDARD_REMINDER


def event_weight(event_type: Column | str, weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> Column:
    """Interest weight of an event type; unknown types weigh 0."""
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, w in weights.items():
        expr = F.when(et == name, F.lit(w)) if expr is None else expr.when(et == name, F.lit(w))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("long")


def favourite_names(top_categories: Column | str, field: str = "category") -> Column:
    """Names of a ranked profile array in rank order, NULL and empty names dropped.

    A missing profile gives an empty array.
    """
    arr = F.col(top_categories) if isinstance(top_categories, str) else top_categories
    names = F.transform(arr, lambda e: e[field])
    return F.coalesce(
        F.filter(names, lambda n: n.isNotNull() & (n != F.lit(""))),
        F.array().cast("array<string>"),
    )


def is_favourite(names: Column, category: Column) -> Column:
    """True when the category equals one of the names exactly; NULL-safe (NULL -> false)."""
    return F.coalesce(F.array_contains(names, category), F.lit(False))


def campaign_label(flag: Column) -> Column:
    """High_Discount for a favourite category, Standard_Reminder otherwise (NULL included)."""
    return F.when(flag, F.lit(HIGH_DISCOUNT)).otherwise(F.lit(STANDARD_REMINDER))
