"""Profile and clean the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import cleaning, profiling
from tillwise.operators.ranking import get_top_rows
from tillwise.sources.tables import read_validated_table, read_table


def event_log_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log's schema and summarise its size, nulls, distinct counts and category consistency in one row."""
    return profiling.summarise_event_log(
        read_validated_table(spark, data_dir, "shop_events")
    )


def event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the event log."""
    return profiling.profile_nulls(read_table(spark, data_dir, "shop_events"))


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for each event type, category code and brand to help detect inconsistent spellings."""
    events = read_table(spark, data_dir, "shop_events")
    return profiling.count_value_occurrences(
        events, ["event_type", "category_code", "brand"]
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, sessions, products, categories, category codes and brands in one pass."""
    columns = [
        "user_id",
        "user_session",
        "product_id",
        "category_id",
        "category_code",
        "brand",
    ]
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, "shop_events"), columns
    )


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event types for each month."""
    return profiling.count_monthly_events_by_type(
        read_table(spark, data_dir, "shop_events")
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per day."""
    return profiling.count_daily_sessions(read_table(spark, data_dir, "shop_events"))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear under more than one category."""
    return profiling.find_category_conflicts(read_table(spark, data_dir, "shop_events"))


def user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw view, cart and purchase events per user and product."""
    return profiling.count_user_product_events(
        read_table(spark, data_dir, "shop_events")
    )


def top_carted_pairs(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the user-product pairs with the most cart events, the outliers that motivate cart deduplication."""
    return get_top_rows(
        user_product_counts(spark, data_dir),
        [F.desc_nulls_last("carts"), "user_id", "product_id"],
        count,
    )


def cart_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with at most one cart event per product, user and session."""
    return cleaning.deduplicate_carts(read_table(spark, data_dir, "shop_events"))


def repeated_event_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log and add each event's occurrence count."""
    return cleaning.deduplicate_with_counts(read_table(spark, data_dir, "shop_events"))
