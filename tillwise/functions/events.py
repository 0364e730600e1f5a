"""Column expressions for shop events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales funnel steps, mapping each count column to its event type.
FUNNEL_STEPS = {"views": "view", "carts": "cart", "purchases": "purchase"}

# Placeholders for a missing brand or category code, and for a missing category level.
UNKNOWN_NAME = "other"
UNKNOWN_LEVEL = "Other"

# Lower bounds of the low, medium and high price ranges.
PRICE_BANDS = (0, 500, 1000)


def is_event_type(event_type: str) -> Column:
    """Return a predicate matching events of exactly this type."""
    return F.col("event_type") == event_type


def funnel_counts() -> list[Column]:
    """Return the ``views``, ``carts`` and ``purchases`` count aggregates, each 0 if no events match."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]


def category_level(category_code: Column, level: int) -> Column:
    """Extract a zero-based level from a dot-separated category code. Empty segments stay empty."""
    return F.coalesce(F.get(F.split(category_code, r"\."), level), F.lit(UNKNOWN_LEVEL))


def price_range(
    price: Column, bands: tuple[float, float, float] = PRICE_BANDS
) -> Column:
    """Bucket a price as ``low`` or ``medium``, or as ``high`` for any other value, including negative prices."""
    low, medium, high = bands
    return (
        F.when((price >= low) & (price < medium), "low")
        .when((price >= medium) & (price < high), "medium")
        .otherwise("high")
    )
