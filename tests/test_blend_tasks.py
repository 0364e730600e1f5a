"""Tests that score blending is partitioned across tasks by candidate list size. All rows are synthetic."""

from pyspark.sql import functions as F

from tests.support import stages_run
from tillwise.operators.recommend import scoring
from tillwise.operators.recommend.candidates import NUM_NEIGHBOURS


def test_ranking_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ENTRIES_PER_TASK", (20_000, 20_000), raising=False)
    num_requests = 2000
    requests_df = spark.range(num_requests).selectExpr(
        "id AS request_id", "id AS user_id", "id % 2 AS product_id"
    )
    candidates_df = spark.range(2 * NUM_NEIGHBOURS).selectExpr(
        "id % 2 AS anchor_id", "id div 2 + 1 AS product_id", "array(1D) AS features"
    )
    candidates_df = candidates_df.withColumns(
        dict.fromkeys(["score", "purchase_per_view", "relative_price"], F.lit(0.5))
    )
    profiles_df = requests_df.selectExpr(
        "user_id", "array(1D) AS taste", "0D AS last_rating", "0L AS last_product_id"
    )
    with stages_run(spark) as stages:
        blended_df = scoring.blend_scores(
            requests_df,
            candidates_df,
            profiles_df.withColumn("avg_relative_price_purchased", F.lit(0.0)),
        )

    (ranking_stage,) = (
        stage
        for stage in stages
        if stage.outputRecords() == num_requests * NUM_NEIGHBOURS
    )
    assert ranking_stage.outputRecords() / ranking_stage.numTasks() <= 20_000
    assert (
        blended_df.where("position = product_id").count()
        == num_requests * NUM_NEIGHBOURS
    )
