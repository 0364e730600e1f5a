"""Segment buyers by recency, frequency and monetary value (RFM).

Scores use exact quantile cut points rather than ``ntile``, so buyers with equal values get equal scores.
The scoring functions scan ``buyers`` several times; pass a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import CENTS_PER_UNIT, money_sum
from tillwise.functions.times import MICROS_PER_DAY
from tillwise.operators.profiling import unpivot_metrics
from tillwise.operators.quantiles import (
    compute_interpolated_quantiles,
    approx_quantiles,
)
from tillwise.operators.ranking import share_of_total

METRICS = ("recency", "frequency", "monetary")
# Resolution of each metric, in steps per unit: microseconds, whole orders and cents.
METRIC_RESOLUTION = {
    "recency": MICROS_PER_DAY,
    "frequency": 1,
    "monetary": CENTS_PER_UNIT,
}

# Maps the sum of the three quartile scores to a label.
QUARTILE_LABELS = {
    3: "Champions",
    4: "Loyal Customers",
    5: "Potential Loyalist",
    6: "Promising",
    7: "About To Sleep",
    8: "Can’t Lose Them",
    9: "Hibernating",
    10: "Lost",
    11: "Lost",
    12: "Lost",
}

# Inclusive r and f score ranges for the ten segments. Names are spelled as the dashboards expect them.
SEGMENTS = {
    "hibernating": ((1, 2), (1, 2)),
    "at risk": ((1, 2), (3, 4)),
    "can't loose": ((1, 2), (5, 5)),
    "about to sleep": ((3, 3), (1, 2)),
    "need attention": ((3, 3), (3, 3)),
    "loyal customers": ((3, 4), (4, 5)),
    "promising": ((4, 4), (1, 1)),
    "new customers": ((5, 5), (1, 1)),
    "potential loyalists": ((4, 5), (2, 3)),
    "champions": ((5, 5), (4, 5)),
}


def compute_buyer_metrics(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute days since the last order, order count, total spend and any ``extra_aggs`` for each buyer."""
    return orders.groupBy("user_id").agg(
        F.min("last_purchase").alias("recency"),
        F.count("*").alias("frequency"),
        money_sum(F.col("money_spent")).alias("monetary"),
        *extra_aggs,
    )


def compute_cut_points(buyers: DataFrame, num_buckets: int) -> dict[str, list[float]]:
    """Return exact, interpolated quantile cut points for each metric. The lists are empty if there are no buyers."""
    quantile_rows = compute_interpolated_quantiles(
        unpivot_metrics(buyers, METRICS), "metric", "value", num_buckets
    ).collect()
    return {metric: [] for metric in METRICS} | {
        row["metric"]: row["cuts"] for row in quantile_rows
    }


def estimate_cut_points(buyers: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Estimate quantile cut points in a single pass, returning one row per ``metric`` and ``percent``."""
    quantiles = buyers.agg(
        F.count("*").alias("buyers"),
        *[approx_quantiles(metric, num_buckets).alias(metric) for metric in METRICS],
    )
    cut_points = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(100 * bucket // num_buckets).alias("percent"),
            "buyers",
            F.col(metric)[bucket - 1].cast("double").alias("cut"),
        )
        for metric in METRICS
        for bucket in range(1, num_buckets)
    ]
    return quantiles.select(F.inline(F.array(*cut_points)))


def assign_quartile_scores(buyers: DataFrame) -> DataFrame:
    """Score each metric from 1 (best) to 4 and label the buyer by the sum of the three scores."""
    cut_points = compute_cut_points(buyers, 4)
    scores = {
        "r_quartile": _bucket("recency", cut_points["recency"]),
        "f_quartile": 5 - _bucket("frequency", cut_points["frequency"]),
        "m_quartile": 5 - _bucket("monetary", cut_points["monetary"]),
    }
    label = F.coalesce(
        *[
            F.when(F.col("rfm_score") == score, name)
            for score, name in QUARTILE_LABELS.items()
        ]
    )
    return (
        buyers.withColumns(scores)
        .withColumns(
            {"rfm_code": F.concat_ws("", *scores), "rfm_score": sum(map(F.col, scores))}
        )
        .withColumn("rfm_label", label)
    )


def label_profile(scored_buyers: DataFrame) -> DataFrame:
    """Return the buyer count and metric means, rounded to one decimal place, for each quartile label."""
    means = [F.bround(F.avg(metric), 1).alias(f"{metric}_mean") for metric in METRICS]
    return scored_buyers.groupBy("rfm_label").agg(F.count("*").alias("buyers"), *means)


def assign_quintile_segments(buyers: DataFrame) -> DataFrame:
    """Score each metric from 1 to 5 (best) and assign the buyer's ``segment`` from ``r`` and ``f``."""
    cut_points = compute_cut_points(buyers, 5)
    scores = {
        "r": 6 - _bucket("recency", cut_points["recency"]),
        "f": _bucket("frequency", cut_points["frequency"]),
        "m": _bucket("monetary", cut_points["monetary"]),
    }
    segment = F.coalesce(
        *[
            F.when(F.col("r").between(*r_range) & F.col("f").between(*f_range), name)
            for name, (r_range, f_range) in SEGMENTS.items()
        ]
    )
    return buyers.withColumns(scores).withColumns(
        {"rfm_score": F.concat_ws("", *scores), "segment": segment}
    )


def compute_segment_shares(segmented_buyers: DataFrame) -> DataFrame:
    """Return the count and ``percent`` of buyers in each segment."""
    segment_counts = segmented_buyers.groupBy("segment").agg(
        F.count("*").alias("buyers")
    )
    return segment_counts.withColumn(
        "percent", 100 * share_of_total(segment_counts, "buyers")
    )


def _bucket(metric: str, cut_points: Sequence[float]) -> Column:
    """Return the bucket index: 1 plus the number of cut points strictly below the value."""
    return sum(
        ((F.col(metric) > cut_point).cast("int") for cut_point in cut_points), F.lit(1)
    )
