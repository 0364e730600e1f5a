"""Rank recommendation candidates by combining model relevance with conversion rate and price signals."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import rounded_sort_key
from tillwise.functions.vectors import dot
from tillwise.operators.funnel import (
    RELATIVE_PRICE_LIMIT,
    Catalogue,
    compute_avg_relative_price_purchased,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import rank_small_groups
from tillwise.operators.recommend.candidates import (
    NUM_NEIGHBOURS,
    NUM_USER_CANDIDATES,
    find_nearest_products,
    recommend_top_products,
)
from tillwise.operators.recommend.factors import FactorModel
from tillwise.session import run_concurrently, choose_task_count
from tillwise.sources.folders import materialize

# The rating and conversion rate (purchases per view) that normalise to a score of 1.
RATING_CAP = 2.0
CONVERSION_RATE_CAP = 0.075
# Maximum Euclidean distance between two non-negative unit vectors.
MAX_DISTANCE = math.sqrt(2)
# A neighbour outside the user's candidate set gets this fraction of the lowest score among the matched neighbours.
UNMATCHED_SHARE = 0.9
# Minimum and approximate maximum number of blended rows to sort per task.
ENTRIES_PER_TASK = (50_000, 500_000)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights for the three score components. ``upsell`` raises the target price level."""

    relevance: float = 0.8
    conversion: float = 0.1
    price_fit: float = 0.1
    upsell: float = 0.05
    # Scale an anchor's price level a second time, which puts every anchor near the middle of the price range.
    centre_anchors: bool = False

    def score(self, relevance: Column, reference_level: Column) -> Column:
        """Score a row with ``purchase_per_view`` and ``relative_price`` against a reference price level in [0, 1]."""
        conversion = F.col("purchase_per_view") / CONVERSION_RATE_CAP
        price_gap = F.abs(
            reference_level + self.upsell - price_level(F.col("relative_price"))
        )
        weighted_sum = (
            self.relevance * relevance
            + self.conversion * conversion
            - self.price_fit * price_gap
        )
        return weighted_sum / (self.relevance + self.conversion + self.price_fit)

    def personal_score(self, rating: Column) -> Column:
        """Score a row against the user's ``avg_relative_price_purchased``, treating null as an average spender."""
        return self.score(
            rating / RATING_CAP,
            (F.coalesce("avg_relative_price_purchased", F.lit(0.0)) + 1) / 2,
        )


DEFAULT_WEIGHTS = ScoreWeights()


def price_level(relative_price: Column) -> Column:
    """Scale a product's relative price to [0, 1]."""
    return (relative_price + RELATIVE_PRICE_LIMIT) / (2 * RELATIVE_PRICE_LIMIT)


def score_for_users(
    candidates: DataFrame, signals: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score candidates using their ``rating`` and ``avg_relative_price_purchased`` columns.

    Users with no purchases are treated as average spenders. Products missing from ``signals`` are dropped.
    """
    score = weights.personal_score(F.col("rating"))
    return join_lookup(candidates, signals, "product_id", costly=True).select(
        "user_id",
        "product_id",
        "rating",
        "purchase_per_view",
        "relative_price",
        score.alias("score"),
    )


def score_neighbours(
    neighbours: DataFrame, signals: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score neighbours against their anchor's price level, keeping only pairs with both products in ``signals``."""
    anchors = signals.select(
        F.col("product_id").alias("anchor_id"),
        F.col("relative_price").alias("anchor_price"),
    )
    anchor_level = price_level(F.col("anchor_price"))
    similarity = 1 - F.col("distance") / MAX_DISTANCE
    score = weights.score(
        similarity,
        price_level(anchor_level) if weights.centre_anchors else anchor_level,
    )
    # Rows per anchor are bounded, but product_id can be skewed: a product may neighbour any number of anchors.
    enriched = join_lookup(neighbours, signals, "product_id", costly=True).join(
        anchors, "anchor_id"
    )
    return enriched.select(
        "anchor_id",
        "product_id",
        "distance",
        "purchase_per_view",
        "relative_price",
        score.alias("score"),
    )


def rank_by_score(scored: DataFrame, *group_cols: str, by: str = "score") -> DataFrame:
    """Rank rows from 1 within each small group by descending score, breaking ties by lower product id."""
    return rank_small_groups(
        scored, group_cols, [rounded_sort_key(F.col(by)).desc(), "product_id"]
    )


def exclude_seen(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Drop recommendations for products that the user has already interacted with."""
    join_keys = ["user_id", "product_id"]
    return recommendations.join(
        events.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def blend_scores(
    requests: DataFrame,
    neighbour_scores: DataFrame,
    user_profiles: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """For each request, rank the viewed product's neighbours by the mean of their item and user scores.

    ``neighbour_scores`` is the output of ``score_neighbours`` with each product's ``features``, and ``user_profiles``
    is the output of ``Ranker.tastes``; both should be stored or materialized. A neighbour is in the user's candidate
    set if it ranks no lower by rating than the last candidate, which avoids joining the candidates. Each distinct
    (user, anchor) pair is ranked once, however often it is requested. ``num_neighbours``, the number of neighbours
    per anchor, is used to choose the partition count.
    """
    visit_cols = ["user_id", "anchor_id"]
    view_requests = requests.withColumnRenamed("product_id", "anchor_id").where(
        F.isnotnull("anchor_id")
    )
    visits = join_lookup(
        view_requests.select(*visit_cols).distinct(),
        user_profiles,
        "user_id",
        "left",
        keys_like=view_requests,
    )
    # Spark would size partitions by the visits alone, ignoring the join's fan-out to one row per neighbour.
    num_partitions = choose_task_count(
        requests.sparkSession, view_requests.count() * num_neighbours, *ENTRIES_PER_TASK
    )
    visits = visits.repartition(num_partitions, *visit_cols)

    rating = F.col("rating")
    cutoff = F.col("last_rating")
    meets_cutoff = (
        cutoff.isNull()
        | (rating > cutoff)
        | (rating == cutoff) & (F.col("product_id") <= F.col("last_product_id"))
    )
    fallback_score = F.coalesce(
        UNMATCHED_SHARE * F.min("score").over(Window.partitionBy(*visit_cols)),
        F.lit(0.0),
    )
    blended = (
        join_lookup(
            visits,
            neighbour_scores.withColumnRenamed("score", "item_score"),
            "anchor_id",
            keys_like=view_requests,
        )
        .withColumn("rating", dot(F.col("taste"), F.col("features")))
        .withColumn("matched", rating.isNotNull() & meets_cutoff)
        .withColumn("score", F.when(F.col("matched"), weights.personal_score(rating)))
        .withColumn(
            "user_score",
            F.when(F.col("matched"), F.col("score")).otherwise(fallback_score),
        )
        .withColumn("paired_score", (F.col("item_score") + F.col("user_score")) / 2)
    )
    output_cols = [
        "product_id",
        "item_score",
        "matched",
        "user_score",
        "paired_score",
        "position",
    ]
    # A struct key makes the join null-safe, so anonymous users (null user_id) also match.
    join_key = F.struct(*visit_cols).alias("visit")
    rankings = materialize(
        rank_by_score(blended, *visit_cols, by="paired_score").select(
            join_key, *output_cols
        )
    )
    return join_lookup(
        view_requests.select("request_id", join_key), rankings, "visit"
    ).select("request_id", "visit.*", *output_cols)


@dataclass(frozen=True)
class Ranker:
    """Ranks products for a batch of requests, each with an optional ``user_id`` and optional viewed ``product_id``."""

    catalogue: Catalogue
    weights: ScoreWeights = DEFAULT_WEIGHTS
    candidates: int = NUM_USER_CANDIDATES
    neighbours: int = NUM_NEIGHBOURS
    approximate_neighbours: bool = False

    def for_users(self, model: FactorModel, requests: DataFrame) -> DataFrame:
        """Return ranked candidates for each requested user."""
        return rank_by_score(self._user_scores(model, requests), "user_id")

    def unseen_for_users(self, model: FactorModel, requests: DataFrame) -> DataFrame:
        """Rank candidates as in ``for_users``, excluding products that the user has already interacted with."""
        users = materialize(requests.select("user_id").distinct())
        user_events = join_lookup(self.catalogue.events, users, "user_id", "left_semi")
        scores = self._user_scores(model, users).select(
            "user_id", "product_id", "score"
        )
        return rank_by_score(exclude_seen(scores, user_events), "user_id")

    def similar(self, product_factors: DataFrame, requests: DataFrame) -> DataFrame:
        """Return ranked neighbours for each viewed product."""
        return rank_by_score(
            self._neighbour_scores(product_factors, requests), "anchor_id"
        )

    def hybrid(self, model: FactorModel, requests: DataFrame) -> DataFrame:
        """Combine item and user scores with ``blend_scores`` for each request that has a viewed product."""
        view_requests = requests.where(F.isnotnull("product_id"))
        scores = self._neighbour_scores(model.products, view_requests)
        input_jobs = [
            lambda: materialize(
                join_lookup(scores, model.products, "product_id", costly=True)
            ),
            lambda: materialize(self.tastes(model, view_requests)),
        ]
        return blend_scores(
            view_requests,
            *run_concurrently(requests.sparkSession, input_jobs),
            self.weights,
            self.neighbours,
        )

    def tastes(self, model: FactorModel, requests: DataFrame) -> DataFrame:
        """Return one profile row for each requested user in the model.

        A profile holds the user's factor vector (``taste``), average relative purchase price and last-ranked candidate.
        ``last_rating`` and ``last_product_id`` are null if the model has too few products to fill the candidate list.
        """
        users = requests.select("user_id").distinct()
        cutoffs = recommend_top_products(
            model, self.candidates, users, only_last=True
        ).drop("position")
        cutoffs = cutoffs.withColumnsRenamed(
            {"rating": "last_rating", "product_id": "last_product_id"}
        )
        return (
            model.users.withColumnRenamed("features", "taste")
            .join(users, "user_id")
            .join(cutoffs, "user_id", "left")
            .join(
                compute_avg_relative_price_purchased(
                    self.catalogue.events, self.catalogue.signals
                ),
                "user_id",
                "left",
            )
        )

    def _user_scores(self, model: FactorModel, requests: DataFrame) -> DataFrame:
        signals = self.catalogue.signals
        avg_relative_prices = compute_avg_relative_price_purchased(
            self.catalogue.events, signals
        )
        users = (
            requests.select("user_id")
            .distinct()
            .join(avg_relative_prices, "user_id", "left")
        )
        return score_for_users(
            recommend_top_products(model, self.candidates, users), signals, self.weights
        )

    def _neighbour_scores(
        self, product_factors: DataFrame, requests: DataFrame
    ) -> DataFrame:
        input_jobs = [
            lambda: find_nearest_products(
                product_factors, requests, self.neighbours, self.approximate_neighbours
            ),
            lambda: self.catalogue.signals,
        ]
        return score_neighbours(
            *run_concurrently(requests.sparkSession, input_jobs), self.weights
        )
