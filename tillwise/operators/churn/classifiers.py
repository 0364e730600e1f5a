"""Churn classifiers with a common training and scoring interface.

A trainer takes the training rows from ``features.assign_train_test_split`` and returns a ``Classifier``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import hash_bucket
from tillwise.operators.churn.adaboost import fit_adaboost
from tillwise.operators.churn.binning import Bins
from tillwise.session import run_concurrently, choose_task_count
from tillwise.sources.folders import materialize
from tillwise.sources.tables import union_all

SEED = 0
EXAMPLES_PER_TASK = (20_000, 2_000_000)
# Number of bins per feature for tree ensembles.
ENSEMBLE_BINS = 32
BOOTSTRAP_BUCKETS = 8
MAX_LEAVES = 50_000


class Classifier(Protocol):
    """A fitted binary classifier."""

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the confidence in label 1, between 0 and 1."""


Trainer = Callable[[DataFrame], Classifier]


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback ``Classifier`` for training data that does not contain both labels."""

    support: float

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the same ``score`` to every example."""
        return examples.withColumn("score", F.lit(self.support))


@dataclass(frozen=True)
class MllibClassifier:
    """A ``Classifier`` that wraps an MLlib model."""

    model: Model

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the model's probability of label 1 as ``score``."""
        scored = self.model.transform(
            examples.withColumn("vector", array_to_vector("features"))
        )
        return scored.select(
            *examples.columns, vector_to_array("probability")[1].alias("score")
        )


@dataclass(frozen=True)
class BinnedClassifier:
    """A ``Classifier`` that wraps a classifier trained on bin indices."""

    bins: Bins
    inner: Classifier

    def score(self, examples: DataFrame) -> DataFrame:
        """Bin the features and add the inner classifier's ``score``."""
        return self.inner.score(self.bins.apply(examples))


def train_logistic(training: DataFrame, inverse_strength: float = 1.0) -> Classifier:
    """Train logistic regression, minimizing ``inverse_strength`` * total log loss + 0.5 * sum of squared weights."""
    reg_param = 1 / (inverse_strength * max(training.count(), 1))
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-8, maxIter=200
    )
    return _fit(estimator, training)


def train_adaboost(
    training: DataFrame, stumps: int = 50, learning_rate: float = 1.0, bins: int = 256
) -> Classifier:
    """Train AdaBoost with decision stumps, upweighting misclassified examples in each round."""
    binning = Bins.of(training, bins)
    shape = len(binning.edges), bins
    return BinnedClassifier(
        binning, fit_adaboost(binning.apply(training), shape, stumps, learning_rate)
    )


def train_decision_tree(
    training: DataFrame, depth: int = 30, bins: int = 1024, max_leaves: int = MAX_LEAVES
) -> Classifier:
    """Train a Gini decision tree, by default at MLlib's maximum depth with enough bins to isolate a category or brand.

    The whole tree must fit on one machine, so each leaf must hold a minimum fraction of the training rows. This
    caps the number of leaves at ``max_leaves``, which must be at least 3.
    """
    estimator = DecisionTreeClassifier(
        maxDepth=depth, maxBins=bins, minWeightFractionPerNode=1 / max_leaves, seed=SEED
    )
    return _fit_trees(estimator, training)


def train_boosted_trees(
    training: DataFrame, trees: int = 20, depth: int = 5, learning_rate: float = 0.3
) -> Classifier:
    """Train gradient-boosted trees with logistic loss."""
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=ENSEMBLE_BINS,
        seed=SEED,
    )
    return _fit_trees(estimator, training)


def train_forest(
    training: DataFrame,
    trees: int = 100,
    depth: int = 6,
    features_per_split: str = "sqrt",
    bootstrap_lots: int = BOOTSTRAP_BUCKETS,
) -> Classifier:
    """Train a random forest using Gini impurity.

    Identical examples are aggregated into at most ``bootstrap_lots`` weighted buckets to bound the training set size.
    Each tree samples whole buckets, so the weight it gives those examples varies by about 1 / sqrt(``bootstrap_lots``)
    regardless of their count. Pass 0 to disable aggregation and sample each example individually.
    """
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=features_per_split,
        maxBins=ENSEMBLE_BINS,
        seed=SEED,
    )
    return _fit_trees(estimator, training, bootstrap_lots)


def build_trainers(
    max_leaves: int = MAX_LEAVES, bootstrap_lots: int = BOOTSTRAP_BUCKETS
) -> dict[str, Trainer]:
    """Return trainers keyed by model name, applying the given settings to the decision tree and both forests."""
    forest_trainer = partial(train_forest, bootstrap_lots=bootstrap_lots)
    return {
        "adaboost": train_adaboost,
        "boosted_trees": train_boosted_trees,
        "logistic": train_logistic,
        "decision_tree": partial(train_decision_tree, max_leaves=max_leaves),
        "random_forest": forest_trainer,
        "tuned_forest": partial(
            forest_trainer, trees=25, depth=3, features_per_split="all"
        ),
    }


TRAINERS = build_trainers()


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Return the examples in the training split."""
    return examples.where(~F.col("is_test"))


def predict(classifier: Classifier, examples: DataFrame) -> DataFrame:
    """Replace the features of each example with its ``score`` and ``prediction``."""
    return (
        classifier.score(examples)
        .withColumn("prediction", (F.col("score") > 0.5).cast("int"))
        .drop("features")
    )


def train_and_predict(trainer: Trainer, examples: DataFrame) -> DataFrame:
    """Train on the training rows and ``predict`` all rows."""
    return predict(trainer(filter_training_rows(examples)), examples)


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test ``accuracy`` and the ``baseline`` from predicting the majority training class."""
    is_test, label = F.col("is_test"), F.col("label")

    def holdout_rate(condition: Column) -> Column:
        return F.try_divide(F.count_if(is_test & condition), F.count_if(is_test))

    is_correct = label == F.col("prediction")
    majority_churned = F.count_if(~is_test & (label == 1)) > F.count_if(
        ~is_test & (label == 0)
    )
    return predictions.agg(
        F.count("*").alias("used_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & is_correct).alias("correct"),
        holdout_rate(is_correct).alias("accuracy"),
        F.when(majority_churned, holdout_rate(label == 1))
        .otherwise(holdout_rate(label == 0))
        .alias("baseline"),
    )


def compare_classifiers(
    examples: DataFrame, trainers: Mapping[str, Trainer] = TRAINERS
) -> DataFrame:
    """Train all models concurrently on the same split and return the ``evaluate_accuracy`` metrics for each."""

    def evaluate_model(name: str) -> DataFrame:
        metrics = evaluate_accuracy(train_and_predict(trainers[name], examples))
        return materialize(metrics.select(F.lit(name).alias("model"), "*"))

    return union_all(
        *run_concurrently(
            examples.sparkSession, [partial(evaluate_model, name) for name in trainers]
        )
    )


def _fit_trees(
    estimator: Estimator, training: DataFrame, buckets: int = 1
) -> Classifier:
    bins = Bins.of(training, estimator.getMaxBins())
    return BinnedClassifier(bins, _fit(estimator, bins.apply(training), buckets))


def _fit(estimator: Estimator, training: DataFrame, buckets: int = 1) -> Classifier:
    """Aggregate identical examples into at most ``buckets`` weighted rows, then fit. Pass 0 to disable aggregation."""
    grouped = training.groupBy(
        "features",
        "label",
        (hash_bucket(buckets, SEED, "key") if buckets else F.col("key")).alias("lot"),
    )
    grouped = materialize(grouped.agg(F.count("*").cast("double").alias("copies")))
    num_rows, min_label, max_label = grouped.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return ConstantClassifier(float(min_label) if num_rows else 0.5)
    num_partitions = choose_task_count(
        training.sparkSession, num_rows, *EXAMPLES_PER_TASK
    )
    # MLlib's sampling depends on row order, so sort to keep reruns and task retries deterministic.
    ordered = grouped.repartition(num_partitions, "features").sortWithinPartitions(
        "features", "label", "lot"
    )
    # Declare two classes in the metadata so MLlib skips the pass that counts them.
    labelled = ordered.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    vectors = labelled.withColumn("vector", array_to_vector("features"))
    return MllibClassifier(
        estimator.setFeaturesCol("vector").setWeightCol("copies").fit(vectors)
    )
