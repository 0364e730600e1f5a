"""Prepare churn training data, and train and compare classifiers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.churn import classifiers, features, forest_search, labels
from tillwise.operators.churn.classifiers import (
    BOOTSTRAP_BUCKETS,
    MAX_LEAVES,
    build_trainers,
)
from tillwise.operators.profiling import profile_nulls
from tillwise.plans.settings import CHURN_CUTOFF, LOG_STUDY_DATE
from tillwise.sources.folders import Folder, resolve_job_folder, materialize
from tillwise.sources.tables import read_validated_table, read_table, create_dataframe


def churn_rows_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Save a cleaned snapshot of the labelled events and report null counts before and after cleaning."""
    folder = resolve_job_folder(spark, output_dir)
    raw_events = read_validated_table(spark, data_dir, "churn_rows", csv_files).select(
        *features.MODEL_COLUMNS
    )
    cleaned_events = (
        (folder / "cleaned")
        .next("version")
        .snapshot(lambda: features.clean_rows(raw_events))
    )
    folder.report_table("nulls_before", profile_nulls(raw_events))
    folder.report_table("nulls_after", profile_nulls(cleaned_events))
    return cleaned_events


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale the labelled events into a numeric feature matrix."""
    return features.build_feature_matrix(
        features.filter_complete_rows(read_table(spark, data_dir, "churn_rows"))
    )


def churn_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
    max_leaves: int = MAX_LEAVES,
    bootstrap_lots: int = BOOTSTRAP_BUCKETS,
) -> DataFrame:
    """Clean and encode the labelled events, then compare the test accuracy of six classifiers on the same split."""
    folder = resolve_job_folder(spark, output_dir)
    cleaned_events = churn_rows_cleaning(spark, data_dir, folder.path, csv_files)
    comparison = classifiers.compare_classifiers(
        features.build_event_examples(cleaned_events),
        build_trainers(max_leaves, bootstrap_lots),
    )
    folder.report_table("accuracy", comparison)
    return comparison


def churn_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the labelled events with L2-regularised logistic regression."""
    return _score_events(spark, data_dir, output_dir, classifiers.train_logistic)


def churn_adaboost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the labelled events with AdaBoost over decision stumps."""
    return _score_events(spark, data_dir, output_dir, classifiers.train_adaboost)


def churn_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the labelled events with gradient-boosted trees."""
    return _score_events(spark, data_dir, output_dir, classifiers.train_boosted_trees)


def churn_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Score the labelled events with a single deep decision tree."""
    return _score_events(
        spark,
        data_dir,
        output_dir,
        partial(classifiers.train_decision_tree, max_leaves=max_leaves),
    )


def churn_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bootstrap_lots: int = BOOTSTRAP_BUCKETS,
) -> DataFrame:
    """Score the labelled events with a random forest."""
    return _score_events(
        spark,
        data_dir,
        output_dir,
        partial(classifiers.train_forest, bootstrap_lots=bootstrap_lots),
    )


def churn_forest_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate ten randomly sampled sets of forest hyperparameters, then refit and test the best model."""
    examples = features.build_event_examples(read_table(spark, data_dir, "churn_rows"))
    search = forest_search.search_forests(
        classifiers.filter_training_rows(examples), forest_search.sample_settings()
    )
    test_metrics = classifiers.evaluate_accuracy(
        classifiers.predict(search.classifier, examples)
    ).first()
    resolve_job_folder(spark, output_dir).report(
        "accuracy", search.best._asdict() | test_metrics.asDict()
    )
    rows = [
        (
            *params,
            accuracy,
            params == search.best,
            test_metrics["accuracy"] if params == search.best else None,
        )
        for params, accuracy in search.accuracies.items()
    ]
    param_schema = {
        "trees": "int",
        "max_features": "string",
        "max_depth": "int",
        "max_leaves": "int",
    }
    metric_schema = {
        "cv_accuracy": "double",
        "is_best": "boolean",
        "test_accuracy": "double",
    }
    return create_dataframe(spark, rows, param_schema | metric_schema)


def churn_self_labels(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHURN_CUTOFF,
    study_date: date = LOG_STUDY_DATE,
) -> DataFrame:
    """Label pre-cutoff buyers by whether they purchased again, and compute features from their pre-cutoff activity."""
    return labels.label_buyers(
        read_table(spark, data_dir, "shop_events"), cutoff, study_date
    )


def user_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CHURN_CUTOFF,
    study_date: date = LOG_STUDY_DATE,
) -> DataFrame:
    """Predict each buyer's churn probability with a model trained on labels derived from the event log."""
    examples = labels.build_buyer_examples(
        churn_self_labels(spark, data_dir, cutoff, study_date)
    )
    predictions = _train_and_report(
        classifiers.train_logistic, examples, resolve_job_folder(spark, output_dir)
    )
    return predictions.select("key", "label", "is_test", "score").toDF(
        "user_id", "churned", "is_test", "score"
    )


def _score_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    train: classifiers.Trainer,
) -> DataFrame:
    examples = features.build_event_examples(read_table(spark, data_dir, "churn_rows"))
    return _train_and_report(
        train, examples, resolve_job_folder(spark, output_dir)
    ).withColumnRenamed("key", "row_index")


def _train_and_report(
    train: classifiers.Trainer, examples: DataFrame, folder: Folder
) -> DataFrame:
    predictions = materialize(classifiers.train_and_predict(train, examples))
    folder.report(
        "accuracy", classifiers.evaluate_accuracy(predictions).first().asDict()
    )
    return predictions
