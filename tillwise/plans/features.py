"""Funnel, price and interaction features from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.events import FUNNEL_STEPS
from tillwise.functions.numbers import rounded_sort_key
from tillwise.operators import funnel, interactions
from tillwise.operators.cleaning import deduplicate_carts
from tillwise.operators.interactions import DEFAULT_WEIGHTING, Weighting
from tillwise.operators.ranking import get_top_rows
from tillwise.sources.folders import materialize
from tillwise.sources.tables import read_table


def global_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global conversion rates used as priors for smoothing."""
    return funnel.compute_global_rates(read_table(spark, data_dir, "shop_events"))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-product features: category, funnel metrics, mean price, and first and last event times."""
    return funnel.build_product_features(_load_listings(spark, data_dir))


def top_purchased_products(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the most purchased products with their funnel counts and mean price."""
    products = product_features(spark, data_dir).select(
        "product_id", *FUNNEL_STEPS, "price"
    )
    return get_top_rows(products, [F.desc("purchases"), "product_id"], count)


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-category features: product count, funnel metrics and average price."""
    return funnel.build_category_features(materialize(_load_listings(spark, data_dir)))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features: funnel metrics, distinct product counts and average prices."""
    catalogue = funnel.Catalogue(read_table(spark, data_dir, "shop_events"))
    return funnel.build_user_features(catalogue.counted, catalogue.prices)


def product_relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price relative to its category, using exact quartiles."""
    return funnel.compute_relative_prices(
        materialize(product_features(spark, data_dir))
    )


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles with a quantile sketch."""
    return funnel.estimate_price_quartiles(product_features(spark, data_dir))


def smoothed_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category conversion rates, smoothed towards the global rates for low-traffic categories."""
    return funnel.Catalogue(read_table(spark, data_dir, "shop_events")).category_rates


def smoothed_product_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product conversion rates, smoothed towards the category rates for low-traffic products."""
    return funnel.Catalogue(read_table(spark, data_dir, "shop_events")).product_rates


def weighted_priced_events(
    spark: SparkSession, data_dir: str, weighting: Weighting = DEFAULT_WEIGHTING
) -> DataFrame:
    """Add the product's relative price and a recency weight to each event after cart deduplication."""
    catalogue = funnel.Catalogue(read_table(spark, data_dir, "shop_events"))
    weighted_events = interactions.with_recency(
        catalogue.counted,
        catalogue.listings.agg(F.max("last_date")).scalar(),
        weighting,
    )
    return funnel.with_relative_price(
        weighted_events, catalogue.prices, keys_like=catalogue.events
    ).select(
        "event_time",
        "event_type",
        "product_id",
        "user_id",
        "user_session",
        "relative_price",
        "recency",
        "recency_coef",
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, weighting: Weighting = DEFAULT_WEIGHTING
) -> DataFrame:
    """Compute a recency-weighted interaction score for each observed user-product pair."""
    return interactions.interaction_matrix(
        read_table(spark, data_dir, "shop_events"), weighting
    )


def strongest_interactions(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Return the highest interaction scores, to check the weights and score cap before training."""
    sort_keys = [rounded_sort_key(F.col("interaction")).desc(), "user_id", "product_id"]
    return get_top_rows(
        interaction_matrix(spark, data_dir, weighting), sort_keys, count
    )


def requested_user_history(
    spark: SparkSession, data_dir: str, weighting: Weighting = DEFAULT_WEIGHTING
) -> DataFrame:
    """Return each requested user's product history, most purchased first, to compare with their recommendations."""
    users = (
        read_table(spark, data_dir, "recommendation_requests")
        .select("user_id")
        .distinct()
    )
    return interactions.user_history(
        read_table(spark, data_dir, "shop_events"), materialize(users), weighting
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.aggregate_listing_activity(
        deduplicate_carts(read_table(spark, data_dir, "shop_events").drop("brand"))
    )
