"""Deduplication and null handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import is_event_type
from tillwise.operators.ranking import get_first_per_group

CART_KEY = ["product_id", "user_id", "user_session"]
# Deduplication keeps the first cart event per key, ordered by these columns ascending with nulls last.
CART_SORT_COLUMNS = ["event_time", "price", "category_id", "category_code", "brand"]


def deduplicate_carts(events: DataFrame) -> DataFrame:
    """Keep the earliest cart event per product, user and session. Other events pass through without a shuffle.

    Shoppers often click add-to-cart several times, which would inflate every rate that involves carts.
    Any ``CART_SORT_COLUMNS`` missing from ``events`` are ignored.
    """
    order = [
        F.asc_nulls_last(column)
        for column in CART_SORT_COLUMNS
        if column in events.columns
    ]
    return replace_carts(
        events,
        get_first_per_group(
            events.where(is_event_type("cart")).drop("event_type"), CART_KEY, order
        ),
    )


def deduplicate_carts_with_counts(events: DataFrame) -> DataFrame:
    """Return the cart events kept by ``deduplicate_carts``, with the original count per key in ``logged``.

    Jobs that scan the log more than once can materialize the result and pass it to ``replace_carts``.
    """
    sort_columns = [column for column in CART_SORT_COLUMNS if column in events.columns]
    sort_key = F.struct(
        *[field for column in sort_columns for field in (F.isnull(column), column)]
    )
    first_row = F.min_by(
        F.struct(*events.drop("event_type", *CART_KEY).columns), sort_key
    ).alias("first")
    carts = (
        events.where(is_event_type("cart"))
        .groupBy(*CART_KEY)
        .agg(first_row, F.count("*").alias("logged"))
    )
    return carts.select(*CART_KEY, "first.*", "logged")


def replace_carts(events: DataFrame, carts: DataFrame) -> DataFrame:
    """Replace all cart events in ``events`` with ``carts``."""
    non_cart_events = events.where(~F.col("event_type").eqNullSafe("cart"))
    return non_cart_events.union(
        carts.withColumn("event_type", F.lit("cart")).select(*events.columns)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the occurrence count of each in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def drop_rare_nulls(df: DataFrame, column: str, threshold: float = 0.05) -> DataFrame:
    """Drop rows where ``column`` is null if the null rate is strictly below ``threshold``.

    Higher null rates are treated as systematic rather than noise, so those rows are kept for investigation.
    """
    null_count, row_count = df.agg(F.count_if(F.isnull(column)), F.count("*")).first()
    return (
        df.where(F.isnotnull(column))
        if null_count and null_count / row_count < threshold
        else df
    )
