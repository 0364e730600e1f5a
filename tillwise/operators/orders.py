"""Order aggregations. An order consists of one user's purchases in one session."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.events import is_event_type
from tillwise.functions.numbers import money_sum, sum_or_zero
from tillwise.functions.times import days_between, timestamp_literal
from tillwise.operators.ranking import share_of_total
from tillwise.sources.folders import materialize
from tillwise.sources.schemas import CAMPAIGNS

# Orders with at least this many discounts go in a single bucket.
MAX_DEALS = 5
# Orders with more than this many discounts count as heavy-discount orders.
HEAVY_DISCOUNT_THRESHOLD = 3
# Measures for comparing groups of orders: size, spend, discounts and the response to each campaign.
ORDER_MEASURES = ("quantity", "money_spent", "used_discount", *CAMPAIGNS)


def session_orders(events: DataFrame, study_date: date) -> DataFrame:
    """Aggregate purchases before ``study_date`` into one row per user and session.

    ``date_order`` is the timestamp of the last purchase and ``last_purchase`` is its age in days on the study date.
    """
    return _aggregate_orders(events, study_date, [])


def build_campaign_orders(events: DataFrame, study_date: date) -> DataFrame:
    """Build orders as in ``session_orders``, adding campaign flags, discount count and the buyer's start date."""
    marketing_aggs = [
        *[F.max(campaign).alias(campaign) for campaign in CAMPAIGNS],
        F.min("start_date").alias("dt_customer"),
        sum_or_zero(F.col("used_discount")).alias("used_discount"),
    ]
    return _aggregate_orders(events, study_date, marketing_aggs)


def capped_deal_count() -> Column:
    """Return an order's discount count, capped at ``MAX_DEALS``."""
    return F.least("used_discount", F.lit(MAX_DEALS)).cast("int")


def compute_deal_distribution(orders: DataFrame) -> DataFrame:
    """Compute the count and ``share`` of orders for each number of ``deals``."""
    return _compute_order_shares(orders, capped_deal_count().alias("deals"))


def count_orders_by_deals_and_segment(orders: DataFrame) -> DataFrame:
    """Count orders by ``deals`` and ``segment``, with the percentage of all orders per pair and per deal count."""
    counts = _compute_order_shares(
        orders, capped_deal_count().alias("deals"), "segment"
    )
    deals_share = F.sum("share").over(Window.partitionBy("deals"))
    return counts.withColumns(
        {"percent": 100 * F.col("share"), "deals_percent": 100 * deals_share}
    ).drop("share")


def count_heavy_discount_orders_by_segment(
    orders: DataFrame, threshold: int = HEAVY_DISCOUNT_THRESHOLD
) -> DataFrame:
    """Count orders with more than ``threshold`` discounts by ``segment``, with each segment's share of them."""
    return _compute_order_shares(
        orders.where(F.col("used_discount") > threshold), "segment"
    )


def order_mean_aggs(measures: Sequence[str] = ORDER_MEASURES) -> list[Column]:
    """Return aggregate expressions for the ``orders`` count and the mean of each measure."""
    return [
        F.count("*").alias("orders"),
        *[F.avg(measure).alias(measure) for measure in measures],
    ]


def compute_buyer_group_means(
    orders: DataFrame, group_col: str, measures: Sequence[str] = ORDER_MEASURES
) -> DataFrame:
    """Group by a buyer attribute and compute ``order_mean_aggs``, plus each group's buyer count and share."""
    buyer_count = F.count_distinct("user_id").alias("buyers")
    stats = materialize(
        orders.groupBy(group_col).agg(buyer_count, *order_mean_aggs(measures))
    )
    return stats.select(
        group_col,
        "buyers",
        share_of_total(stats, "buyers").alias("buyer_share"),
        *stats.columns[2:],
    )


def _aggregate_orders(
    events: DataFrame, study_date: date, extra_aggs: list[Column]
) -> DataFrame:
    purchases = events.where(
        is_event_type("purchase")
        & F.isnotnull("user_session")
        & (F.col("event_time") < timestamp_literal(study_date))
    )
    orders = purchases.groupBy("user_id", "user_session").agg(
        F.max("event_time").alias("date_order"),
        F.count("*").alias("quantity"),
        money_sum(F.col("price")).alias("money_spent"),
        *extra_aggs,
    )
    return orders.withColumn(
        "last_purchase",
        days_between(F.col("date_order"), timestamp_literal(study_date)),
    )


def _compute_order_shares(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    counts = orders.groupBy(*group_cols).agg(F.count("*").alias("orders"))
    return counts.withColumn("share", share_of_total(counts, "orders"))
