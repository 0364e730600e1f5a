"""Denormalise the star schema without dropping or duplicating facts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum, sum_or_zero
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import get_first_per_group
from tillwise.sources.folders import materialize
from tillwise.sources.schemas import CAMPAIGNS
from tillwise.sources.warehouse import StarTables


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by ``transaction_id``, leaving the result partitioned on the fact tables' join key."""
    return facts.dropDuplicates(["transaction_id"])


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each customer."""
    return get_first_per_group(customers, ["customer_id"], [F.desc("load_id")]).drop(
        "load_id"
    )


def denormalise_events(star: StarTables) -> DataFrame:
    """Return one campaign event per transaction, with nulls where no campaign, customer or time row matches.

    The time dimension supplies only the date, so ``event_time`` is always midnight.
    """
    customers = get_latest_customers(star.customers).select(
        "customer_id",
        F.col("customer_id").alias("user_id"),
        F.col("start_date").cast("date"),
    )
    date_lookup = star.hours.select(
        "time_id",
        F.col("full_date").cast("date").cast("timestamp_ntz").alias("event_time"),
    )
    facts = deduplicate_facts(star.transactions).join(
        deduplicate_facts(star.campaigns), "transaction_id", "left"
    )
    facts_with_date = join_lookup(
        facts, date_lookup, "time_id", "left", keys_like=star.transactions
    )
    return join_lookup(
        facts_with_date,
        materialize(customers),
        "customer_id",
        "left",
        keys_like=star.transactions,
    ).select(
        "transaction_id",
        "event_time",
        "event_type",
        "user_session",
        F.col("revenue").alias("price"),
        "user_id",
        "start_date",
        *CAMPAIGNS,
        "used_discount",
    )


def audit_joins(star: StarTables) -> DataFrame:
    """Return a one-row summary of unmatched facts and the row count the joins would produce without deduplication.

    Each side is pre-aggregated to a count per key, so the fan-out is measured without running the full join.
    """

    def count_by_key(df: DataFrame, count_col: str, *key_cols: str) -> DataFrame:
        return df.groupBy(*key_cols).agg(F.count("*").alias(count_col))

    def fanout_factor(count_col: str) -> Column:
        return F.coalesce(count_col, F.lit(1))

    fact_counts = star.transactions.groupBy("transaction_id").agg(
        F.count("*").alias("fact"),
        *[F.min(key).alias(key) for key in ("customer_id", "time_id")],
    )
    customer_counts = materialize(
        count_by_key(star.customers, "customer", "customer_id")
    )
    joined_counts = fact_counts.join(
        count_by_key(star.campaigns, "campaign", "transaction_id"),
        "transaction_id",
        "full",
    )
    cardinalities = materialize(
        count_by_key(joined_counts, "ids", "customer_id", "time_id", "fact", "campaign")
    )
    cardinalities = join_lookup(
        cardinalities,
        materialize(count_by_key(star.hours, "time", "time_id")),
        "time_id",
        "left",
    )
    cardinalities = join_lookup(cardinalities, customer_counts, "customer_id", "left")

    def count_ids_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("ids")))

    has_fact = F.isnotnull("fact")
    fact_rows = F.col("ids") * F.col("fact")
    match_count_cols = ("campaign", "customer", "time")
    totals = cardinalities.agg(
        sum_or_zero(fact_rows).alias("fact_rows"),
        count_ids_where(has_fact).alias("transactions"),
        *[
            count_ids_where(has_fact & F.isnull(count_col)).alias(
                f"without_{count_col}"
            )
            for count_col in match_count_cols
        ],
        count_ids_where(~has_fact).alias("orphan_campaigns"),
        sum_or_zero(
            math.prod(map(fanout_factor, match_count_cols), start=fact_rows)
        ).alias("unreduced_rows"),
    )
    duplicate_customer_count = customer_counts.agg(
        F.count_if(F.col("customer") > 1)
    ).scalar()
    return totals.select(
        *totals.columns[:-1],
        duplicate_customer_count.alias("repeated_customers"),
        "unreduced_rows",
    )


def aggregate_hourly_totals(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue, campaign rows and discounts by hour and event type.

    Both fact tables must already be deduplicated.
    """
    discounts = campaigns.select(
        "transaction_id", "used_discount", F.lit(True).alias("has_campaign")
    )
    return (
        transactions.join(discounts, "transaction_id", "left")
        .groupBy("time_id", "event_type")
        .agg(
            F.count("*").alias("transactions"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.count("has_campaign").alias("campaign_rows"),
            sum_or_zero(F.col("used_discount")).alias("discounts"),
        )
    )
