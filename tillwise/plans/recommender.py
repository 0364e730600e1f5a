"""Recommender training and serving."""

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import held_out
from tillwise.functions.times import timestamp_literal
from tillwise.operators.funnel import Catalogue, build_user_features
from tillwise.operators.interactions import (
    DEFAULT_WEIGHTING,
    Weighting,
    interaction_matrix,
    observed_pairs,
)
from tillwise.operators.recommend import candidates, tuning
from tillwise.operators.recommend.backtest import backtest_rankings
from tillwise.operators.recommend.factors import (
    DEFAULT_SETTINGS,
    TUNED_PARAM_TYPES,
    FactorModel,
    FactorSettings,
    load_factors,
    compute_prediction_errors,
)
from tillwise.operators.recommend.scoring import DEFAULT_WEIGHTS, Ranker, ScoreWeights
from tillwise.operators.recommend.serving import ServingTable, numbered_entries
from tillwise.operators.recommend.training import train_factors
from tillwise.operators.recommend.tuning import DEFAULT_GRID, Grid
from tillwise.plans.settings import BACKTEST_SPLIT_DATE
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder, resolve_job_folder, materialize
from tillwise.sources.tables import read_validated_table, read_table, create_dataframe

TEST_FRACTION = 0.2


def recommender_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULT_SETTINGS,
    search_dir: str | None = None,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Build the feature tables, fit and save a model on the training split, and report its test errors.

    Returns all user-product pairs with predictions from the reloaded model.
    """
    folder, settings = resolve_job_folder(spark, output_dir), settings.tuned_by(
        spark, search_dir
    )
    events = read_validated_table(spark, data_dir, "shop_events")

    def train_and_evaluate() -> DataFrame:
        pairs = _build_interactions(events, weighting).withColumn(
            "is_test", held_out(TEST_FRACTION, 0, "user_id", "product_id")
        )
        predictions = (
            train_factors(pairs.where(~F.col("is_test")), settings)
            .save(folder / "models")
            .predict(pairs)
        )
        folder.report(
            "test_errors",
            compute_prediction_errors(predictions.where("is_test")).first().asDict(),
        )
        return predictions

    def publish_features() -> None:
        (folder / "features").next("version").publish(
            partial(_write_features, Catalogue(events))
        )

    return run_concurrently(spark, [train_and_evaluate, publish_features])[0]


def recommender_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save latent factors for every user and product in the event log."""
    return _train_on_event_log(spark, data_dir, output_dir, settings).stacked()


def recommender_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
    settings: FactorSettings = DEFAULT_SETTINGS,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Cross-validate the hyperparameter grid, then refit the best model on all pairs, save it and report its errors.

    Pass this job's output folder as ``search_dir`` to reuse the best hyperparameters in other jobs.
    """
    folder = resolve_job_folder(spark, output_dir)
    pairs = _build_interactions(read_table(spark, data_dir, "shop_events"), weighting)
    cv_errors = tuning.cross_validate(pairs, grid.around(settings))
    best_settings = tuning.best_settings(cv_errors)
    rows = [
        (
            *[getattr(trial, name) for name in TUNED_PARAM_TYPES],
            rmse,
            trial == best_settings,
        )
        for trial, rmse in cv_errors.items()
    ]
    cv_results = create_dataframe(
        spark, rows, {**TUNED_PARAM_TYPES, "cv_rmse": "double", "is_best": "boolean"}
    )
    folder.report_table("cross_validation", cv_results)
    best_settings.store(folder)

    saved_settings = settings.tuned_by(spark, folder.path)
    model = train_factors(pairs, saved_settings).save(folder / "models")
    folder.report(
        "best_model",
        asdict(saved_settings)
        | compute_prediction_errors(model.predict(pairs)).first().asDict(),
    )
    return cv_results


def tuned_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
    settings: FactorSettings = DEFAULT_SETTINGS,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Run a grid search, train and save the best model, and publish each user's top three products.

    Returns each user and product with the best hyperparameters, its saved factors and, for users, the published list.
    """
    folder = resolve_job_folder(spark, output_dir)
    best_result = recommender_grid_search(
        spark, data_dir, folder.path, grid, settings, weighting
    ).where("is_best")
    model = FactorModel.load(spark, (folder / "models").latest("version").path)
    serving = ServingTable(folder / "serving")
    serving.publish(model)

    recommendations = serving.read().select(
        F.lit("user").alias("kind"),
        F.col("user_id").alias("entity_id"),
        "recommendations",
    )
    entities = model.stacked().withColumn(
        "winner", best_result.select(F.struct(*TUNED_PARAM_TYPES, "cv_rmse")).scalar()
    )
    return entities.join(recommendations, ["kind", "entity_id"], "left").select(
        "kind",
        "entity_id",
        "winner.*",
        "features",
        F.coalesce("recommendations", F.array()).alias("recommendations"),
    )


def recommender_ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULT_SETTINGS,
    search_dir: str | None = None,
    split_date: date = BACKTEST_SPLIT_DATE,
    count: int = 20,
) -> DataFrame:
    """Train on events before ``split_date`` and count each user's holdout hits on previously unseen products.

    Reports mean recall for both the model and a popularity baseline.
    """
    folder = resolve_job_folder(spark, output_dir)
    settings = settings.tuned_by(spark, search_dir)
    events = read_table(spark, data_dir, "shop_events")
    is_train = F.col("event_time") < timestamp_literal(split_date)
    train_pairs = _build_training_pairs(events.where(is_train), settings)
    model = train_factors(train_pairs, settings).save(folder / "models")
    user_metrics = materialize(
        backtest_rankings(model, train_pairs, events.where(~is_train), count)
    )
    recall_aggs = F.avg("recall").alias("model"), F.avg(
        F.col("popular_hits") / F.col("targets")
    ).alias("most_popular")
    folder.report(
        "mean_recall",
        user_metrics.agg(F.count("*").alias("users"), *recall_aggs).first().asDict(),
    )
    return user_metrics


def learned_similar_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the event log and return the nearest neighbours of every product in it, including new products."""
    return candidates.build_neighbour_lists(
        _train_on_event_log(spark, data_dir, output_dir, settings).products
    )


def hybrid_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULT_SETTINGS,
    search_dir: str | None = None,
    weighting: Weighting = DEFAULT_WEIGHTING,
    score_weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Train and save a model on the event log, then generate recommendations for each request with a viewed product.

    Uses approximate nearest neighbour search at any input size, so a product's neighbours do not depend on other requests.
    """
    events, settings = read_validated_table(
        spark, data_dir, "shop_events"
    ), settings.tuned_by(spark, search_dir)
    catalogue = Catalogue(events)
    models_folder = resolve_job_folder(spark, output_dir) / "models"
    tasks = [
        lambda: train_factors(_build_interactions(events, weighting), settings).save(
            models_folder
        ),
        lambda: catalogue.signals,
    ]
    model, _ = run_concurrently(spark, tasks)
    ranker = Ranker(catalogue, score_weights, approximate_neighbours=True)
    return ranker.hybrid(model, _read_requests(spark, data_dir)).drop("matched")


def saved_model_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's prediction errors against the current interaction scores."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return compute_prediction_errors(
        model.predict(_build_interactions(read_table(spark, data_dir, "shop_events")))
    )


def serving_table_top3(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish each user's top three products as a new version of the serving table."""
    serving = ServingTable(resolve_job_folder(spark, output_dir) / "serving")
    serving.publish(FactorModel.load(spark, model_dir or data_dir))
    return numbered_entries(serving.read().drop("version"), "position")


def user_top_candidates(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved model's top candidate products for each requested user."""
    users = _read_requests(spark, data_dir).select("user_id").distinct()
    return candidates.recommend_top_products(
        FactorModel.load(spark, model_dir or data_dir),
        candidates.NUM_USER_CANDIDATES,
        users,
    )


def ranked_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank each requested user's candidates by rating, conversion rate and price affinity."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return _build_ranker(spark, data_dir, score_weights).for_users(
        model, _read_requests(spark, data_dir)
    )


def unseen_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank each requested user's candidates, excluding products they have already interacted with."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return _build_ranker(spark, data_dir, score_weights).unseen_for_users(
        model, _read_requests(spark, data_dir)
    )


def product_unit_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Normalise the saved product vectors to unit length so distance reflects preference rather than popularity."""
    return candidates.normalise_factors(
        load_factors(spark, model_dir or data_dir, "product")
    )


def similar_products_exact(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each viewed product followed by its exact nearest neighbours."""
    products = load_factors(spark, model_dir or data_dir, "product")
    requests = _read_requests(spark, data_dir)
    viewed_products = products.join(
        requests.select("product_id").distinct(), "product_id"
    )
    return candidates.prepend_anchors(
        candidates.find_nearest_products(products, requests), viewed_products
    )


def similar_products_approx(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each product in the saved model followed by its approximate nearest neighbours."""
    products = load_factors(spark, model_dir or data_dir, "product")
    neighbours = candidates.prepend_anchors(
        candidates.find_approx_nearest_products(products), products
    )
    return neighbours.select("anchor_id", "product_id", "distance", "position")


def ranked_similar_products(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank each viewed product's neighbours by vector distance, conversion rate and relative price similarity."""
    products = load_factors(spark, model_dir or data_dir, "product")
    return _build_ranker(spark, data_dir, score_weights).similar(
        products, _read_requests(spark, data_dir)
    )


def hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank each viewed product's neighbours by both item similarity and user preference."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return _build_ranker(spark, data_dir, score_weights).hybrid(
        model, _read_requests(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_requests")


def _build_interactions(
    events: DataFrame, weighting: Weighting = DEFAULT_WEIGHTING
) -> DataFrame:
    return materialize(
        interaction_matrix(events, weighting).select(
            "user_id", "product_id", "interaction"
        )
    )


def _build_training_pairs(events: DataFrame, settings: FactorSettings) -> DataFrame:
    """Build user-product training pairs, skipping time-decayed scores when alpha is 0 as the model ignores them."""
    return (
        _build_interactions(events)
        if settings.alpha
        else materialize(observed_pairs(events))
    )


def _train_on_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: FactorSettings
) -> FactorModel:
    pairs = _build_training_pairs(read_table(spark, data_dir, "shop_events"), settings)
    return train_factors(pairs, settings).save(
        resolve_job_folder(spark, output_dir) / "models"
    )


def _build_ranker(spark: SparkSession, data_dir: str, weights: ScoreWeights) -> Ranker:
    return Ranker(Catalogue(read_table(spark, data_dir, "shop_events")), weights)


def _write_features(catalogue: Catalogue, folder: Folder) -> None:
    tables = {
        "products": catalogue.smoothed_products(),
        "categories": catalogue.smoothed_categories(),
        "users": build_user_features(catalogue.counted, catalogue.prices),
    }
    run_concurrently(
        folder.spark,
        [
            partial(df.write.parquet, (folder / name).path)
            for name, df in tables.items()
        ],
    )
