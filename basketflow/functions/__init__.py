"""Column expressions shared by the operators (all JVM-side built-ins)."""

from basketflow.functions.parsing import (
    json_field,
    parse_price,
    parse_stock,
    parse_timestamp,
)
from basketflow.functions.scoring import (
    campaign_label,
    event_weight,
    favourite_names,
    is_favourite,
)

__all__ = [
    "campaign_label",
    "event_weight",
    "favourite_names",
    "is_favourite",
    "json_field",
    "parse_price",
    "parse_stock",
    "parse_timestamp",
]
