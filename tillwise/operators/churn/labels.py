"""Derive churn labels from the event log, for shops that have no labelled export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import FUNNEL_STEPS, is_event_type
from tillwise.functions.numbers import money_sum
from tillwise.functions.times import days_between, timestamp_literal
from tillwise.operators.churn.features import assign_train_test_split


def label_buyers(events: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Return one labelled row per user with a purchase before ``cutoff``.

    ``churned`` is 1 unless the user purchased again between ``cutoff`` and ``horizon_end``. All other columns use
    only events before the cutoff, to prevent label leakage.
    """
    event_time = F.col("event_time")
    is_purchase = is_event_type("purchase")
    pre_cutoff = event_time < timestamp_literal(cutoff)
    users = (
        events.where(
            pre_cutoff | (is_purchase & (event_time < timestamp_literal(horizon_end)))
        )
        .groupBy("user_id")
        .agg(
            *[
                F.count_if(pre_cutoff & is_event_type(event_type)).alias(name)
                for name, event_type in FUNNEL_STEPS.items()
            ],
            F.count_distinct(F.when(pre_cutoff, F.col("user_session"))).alias(
                "sessions"
            ),
            money_sum(F.when(pre_cutoff & is_purchase, F.col("price"))).alias("spent"),
            days_between(
                F.max(F.when(pre_cutoff & is_purchase, event_time)),
                timestamp_literal(cutoff),
            ).alias("recency"),
            F.bool_and(pre_cutoff).cast("int").alias("churned"),
        )
    )
    return users.where(F.col("purchases") > 0)


def build_buyer_examples(buyers: DataFrame) -> DataFrame:
    """Build train/test examples from ``label_buyers`` output, log-transforming the long-tailed counts and spend."""
    log_features = [
        F.log1p(F.greatest(column, F.lit(0)))
        for column in (*FUNNEL_STEPS, "sessions", "spent")
    ]
    return assign_train_test_split(
        buyers, "user_id", F.array(*log_features, "recency"), "churned"
    )
