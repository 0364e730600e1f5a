"""Convert labelled events into numeric examples for the classifiers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import UNKNOWN_NAME
from tillwise.functions.numbers import held_out
from tillwise.operators.cleaning import drop_rare_nulls
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import sorted_codes
from tillwise.session import run_concurrently
from tillwise.sources.folders import materialize

LABELS = ("churn_1", "churn_2")
MODEL_COLUMNS = ("row_index", "event_type", "category_id", "brand", "price", *LABELS)

TEST_FRACTION = 0.3
SPLIT_SEED = 101

_INDEX_COLUMNS = {
    "category_id": "category_index",
    "brand": "brand_index",
    "event_type": "type_index",
}


def select_model_columns(df: DataFrame) -> DataFrame:
    """Select the columns used by the models and fill null brands with a placeholder."""
    return df.select(*MODEL_COLUMNS).fillna(UNKNOWN_NAME, subset=["brand"])


def clean_rows(df: DataFrame) -> DataFrame:
    """Select the model columns and, for each label in turn, drop rows where it is null if such rows are rare."""
    cleaned = select_model_columns(df)
    for label in LABELS:
        cleaned = drop_rare_nulls(cleaned, label)
    return cleaned


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Select the model columns and drop rows with remaining nulls, such as a missing label, category or price."""
    return select_model_columns(df).dropna()


def build_feature_matrix(df: DataFrame) -> DataFrame:
    """Encode the materialized output of ``filter_complete_rows`` as numeric features.

    Category and brand are ordinal-encoded in sort order, then min-max scaled along with the price. Event type is
    one-hot encoded, dropping the first type. The ``label`` is ``churn_1``; ``churn_2`` is not used as a feature.
    """
    tasks = [
        partial(sorted_codes, df, column, index_column)
        for column, index_column in _INDEX_COLUMNS.items()
    ]
    lookups = dict(
        zip(_INDEX_COLUMNS, run_concurrently(df.sparkSession, tasks), strict=True)
    )
    encoded = df
    for column, lookup in lookups.items():
        encoded = join_lookup(encoded, lookup, column, keys_like=df)

    one_hot = [
        (F.col("type_index") == index).cast("int")
        for index in range(1, lookups["event_type"].count())
    ]
    return encoded.select(
        "row_index",
        "category_index",
        "brand_index",
        min_max_scale("category_index", over=lookups["category_id"]).alias(
            "category_scaled"
        ),
        min_max_scale("brand_index", over=lookups["brand"]).alias("brand_scaled"),
        min_max_scale("price", over=df).alias("price_scaled"),
        F.array(*one_hot).cast("array<int>").alias("event_type_flags"),
        F.col("churn_1").alias("label"),
    )


def min_max_scale(column: str, over: DataFrame) -> Column:
    """Scale a column to [0, 1] using its minimum and maximum in ``over``. A constant column scales to 0."""
    bounds = over.agg(
        F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    low, high = bounds["low"], bounds["high"]
    return (F.col(column) - low) / F.when(high > low, high - low).otherwise(1)


def assign_train_test_split(
    df: DataFrame, key: str, features: Column, label: str
) -> DataFrame:
    """Materialize ``key``, ``features``, ``label`` and ``is_test``, which flags a deterministic ~30% test split."""
    return materialize(
        df.select(
            F.col(key).alias("key"),
            held_out(TEST_FRACTION, SPLIT_SEED, key).alias("is_test"),
            F.col(label).alias("label"),
            features.cast("array<double>").alias("features"),
        )
    )


def build_event_examples(df: DataFrame) -> DataFrame:
    """Build examples from labelled events and assign the train/test split."""
    scaled = F.array("category_scaled", "brand_scaled", "price_scaled")
    features = F.concat(scaled, F.col("event_type_flags").cast("array<double>"))
    return assign_train_test_split(
        build_feature_matrix(filter_complete_rows(df)), "row_index", features, "label"
    )
