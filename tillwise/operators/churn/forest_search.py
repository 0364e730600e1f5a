"""Randomized hyperparameter search with cross-validation for the churn random forest."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from tillwise.functions.numbers import hash_bucket
from tillwise.operators.churn.binning import Bins
from tillwise.operators.churn.classifiers import (
    ENSEMBLE_BINS,
    SEED,
    BinnedClassifier,
    Classifier,
)
from tillwise.operators.churn.small_forests import (
    ForestSettings,
    ForestTrainer,
    SmallForest,
)

# Hyperparameter search space.
TREE_COUNTS = (25, 50, 100, 150)
MAX_FEATURES = ("sqrt", "log2", "all")
MAX_DEPTHS = (3, 6, 9)
MAX_LEAVES = (3, 6, 9)

NUM_CANDIDATES = 10
NUM_FOLDS = 5


@dataclass(frozen=True)
class SearchResult:
    """Mean validation accuracy per candidate (None if no rows), and the best candidate refit on all training rows."""

    accuracies: dict[ForestSettings, float | None]
    best: ForestSettings
    classifier: Classifier


def sample_settings(
    num_candidates: int = NUM_CANDIDATES, seed: int = SEED
) -> list[ForestSettings]:
    """Sample settings from the hyperparameter grid, reproducibly and without replacement."""
    grid = [
        ForestSettings(*values)
        for values in product(TREE_COUNTS, MAX_FEATURES, MAX_DEPTHS, MAX_LEAVES)
    ]
    return sorted(random.Random(seed).sample(grid, num_candidates))


def search_forests(
    training: DataFrame, candidates: Sequence[ForestSettings], folds: int = NUM_FOLDS
) -> SearchResult:
    """Cross-validate all candidates on the same folds, then refit the best on all training rows."""
    bins = Bins.of(training, ENSEMBLE_BINS)
    trainer = ForestTrainer(
        bins.apply(training).withColumn("fold", hash_bucket(folds, SEED, "key")),
        ENSEMBLE_BINS,
    )
    forests = trainer.grow(
        [
            SmallForest(settings, fold, SEED)
            for settings, fold in product(candidates, range(folds))
        ]
    )

    fold_accuracies = {settings: [] for settings in candidates}
    for forest, accuracy in zip(
        forests, trainer.held_out_accuracies(forests), strict=True
    ):
        if accuracy is not None:
            fold_accuracies[forest.settings].append(accuracy)
    mean_accuracies = {
        settings: fmean(values) if values else None
        for settings, values in fold_accuracies.items()
    }

    best_settings = max(
        candidates, key=lambda settings: mean_accuracies[settings] or 0.0
    )
    (best_forest,) = trainer.grow([SmallForest(best_settings, seed=SEED)])
    return SearchResult(
        mean_accuracies, best_settings, BinnedClassifier(bins, best_forest)
    )
