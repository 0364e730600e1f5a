"""Evaluate how well a recommender predicts interactions with unseen products, against a popularity baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import FUNNEL_STEPS
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import rank_large_groups, get_top_per_group
from tillwise.operators.recommend.candidates import (
    collect_ordered_list,
    recommend_top_products,
)
from tillwise.operators.recommend.factors import FactorModel
from tillwise.sources.folders import materialize
from tillwise.sources.tables import union_all

PAIR_KEY = ["user_id", "product_id"]
# Users are bucketed for the search by candidate list length, which grows by this factor per bucket.
LIST_LENGTH_GROWTH_FACTOR = 4


def backtest_rankings(
    model: FactorModel, seen_pairs: DataFrame, holdout_events: DataFrame, k: int
) -> DataFrame:
    """Return one row of metrics per user in ``seen_pairs`` who interacts with an unseen product in ``holdout_events``.

    ``targets`` counts those products. ``recommended`` holds the model's top ``k`` unseen products, scored by
    ``hits`` and ``recall``. ``popular_hits`` scores the baseline: the unseen products with the most users.
    Candidates are over-fetched to allow for filtering out seen products, so user histories are never collected.
    ``seen_pairs`` must be deduplicated and materialized.
    """
    seen_pairs = seen_pairs.select(*PAIR_KEY)
    holdout_pairs = (
        holdout_events.where(F.col("event_type").isin(*FUNNEL_STEPS.values()))
        .select(*PAIR_KEY)
        .distinct()
    )
    targets = materialize(
        holdout_pairs.join(seen_pairs, PAIR_KEY, "left_anti").withColumn(
            "is_target", F.lit(True)
        )
    )
    list_lengths = seen_pairs.groupBy("user_id").agg((F.count("*") + k).alias("length"))
    users = materialize(
        targets.groupBy("user_id")
        .agg(F.count("*").alias("targets"))
        .join(list_lengths, "user_id")
    )

    def evaluate_top_k(candidates: DataFrame) -> DataFrame:
        top_unseen = get_top_per_group(
            candidates.join(seen_pairs, PAIR_KEY, "left_anti"),
            ["user_id"],
            ["position"],
            k,
        )
        by_user = top_unseen.join(targets, PAIR_KEY, "left").groupBy("user_id")
        return by_user.agg(
            collect_ordered_list("product_id")["product_id"].alias("recommended"),
            F.count("is_target").alias("hits"),
        )

    baseline = evaluate_top_k(_recommend_by_popularity(seen_pairs, users)).select(
        "user_id", F.col("hits").alias("popular_hits")
    )
    joined = users.join(
        evaluate_top_k(_recommend_from_model(model, users)), "user_id", "left"
    ).join(baseline, "user_id", "left")
    return joined.fillna(0, subset=["hits", "popular_hits"]).select(
        "user_id",
        "targets",
        F.coalesce("recommended", F.array()).alias("recommended"),
        "hits",
        (F.col("hits") / F.col("targets")).alias("recall"),
        "popular_hits",
    )


def _recommend_from_model(model: FactorModel, users: DataFrame) -> DataFrame:
    length_bucket = F.floor(F.log(float(LIST_LENGTH_GROWTH_FACTOR), "length")) + 1
    buckets = sorted(
        row[0] for row in users.select(length_bucket).distinct().collect()
    ) or [0]
    return union_all(
        *[
            recommend_top_products(
                model,
                LIST_LENGTH_GROWTH_FACTOR**bucket,
                users.where(length_bucket == bucket).select("user_id"),
            )
            for bucket in buckets
        ]
    )


def _recommend_by_popularity(seen_pairs: DataFrame, users: DataFrame) -> DataFrame:
    popularity_ranking = rank_large_groups(
        seen_pairs.groupBy("product_id").count(), [], [F.desc("count"), "product_id"]
    )
    user_positions = users.select(
        "user_id", F.explode(F.sequence(F.lit(1), "length")).alias("position")
    )
    return join_lookup(
        user_positions, materialize(popularity_ranking.drop("count")), "position"
    )
