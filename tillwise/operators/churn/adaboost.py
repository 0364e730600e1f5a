"""AdaBoost with decision stumps, which MLlib does not provide.

Sample weights are derived from the stumps fitted so far, so no data is rewritten between boosting rounds. Each
round is a single aggregation of the binned examples into a histogram of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import array_literal
from tillwise.operators.churn.binning import gini_impurity, compute_split_weights
from tillwise.session import cached, choose_task_count
from tillwise.sources.folders import materialize

CELLS_PER_TASK = (50_000, 5_000_000)

# Maps per-bin margins for label 1 to normalized sample weights by feature, bin and label, in one pass over the data.
WeightHistogramFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Stump:
    """Decision stump that predicts ``above`` if the feature's bin is at least ``first_above``, otherwise ``below``."""

    feature: int
    first_above: int
    below: int
    above: int
    say: float

    def votes(self, shape: tuple[int, int]) -> np.ndarray:
        """Return the votes for label 1 by feature and bin, scaled by the stump's weight (``say``)."""
        table = np.zeros(shape)
        table[self.feature] = self.say * np.where(
            np.arange(shape[1]) < self.first_above, self.below, self.above
        )
        return table


@dataclass(frozen=True)
class BoostedStumps:
    """A fitted AdaBoost model. ``shape`` is (number of features, number of bins)."""

    shape: tuple[int, int]
    stumps: list[Stump]

    def score(self, binned: DataFrame) -> DataFrame:
        """Add ``score``, the weighted fraction of stumps that vote for label 1."""
        if not self.stumps:
            return binned.withColumn("score", F.lit(0.5))
        bin_scores = sum(stump.votes(self.shape) for stump in self.stumps) / sum(
            stump.say for stump in self.stumps
        )
        terms = [
            array_literal(table)[F.col("features")[index].cast("int")]
            for index, table in enumerate(bin_scores)
        ]
        return binned.withColumn("score", F.least(sum(terms), F.lit(1.0)))


def fit_adaboost(
    binned: DataFrame, shape: tuple[int, int], max_stumps: int, learning_rate: float
) -> BoostedStumps:
    """Fit up to ``max_stumps`` stumps with SAMME (Zhu, Zou, Rosset and Hastie, 2009), splitting on Gini impurity.

    Boosting stops early when a stump has zero training error or none performs better than chance.
    """
    cell_counts = materialize(
        binned.groupBy(
            F.col("features").cast("array<int>").alias("bins"), "label"
        ).count()
    )
    num_cells = cell_counts.count()
    if not num_cells:
        return BoostedStumps(shape, [])
    with cached(
        cell_counts.coalesce(
            choose_task_count(cell_counts.sparkSession, num_cells, *CELLS_PER_TASK)
        )
    ) as df:
        return BoostedStumps(
            shape,
            list(
                islice(
                    _generate_stumps(
                        _make_weight_histogram_fn(df, shape), shape, learning_rate
                    ),
                    max_stumps,
                )
            ),
        )


def _generate_stumps(
    histogram_fn: WeightHistogramFn, shape: tuple[int, int], learning_rate: float
) -> Iterator[Stump]:
    margins, error = np.zeros(shape), 0.5
    while error:
        below, above = compute_split_weights(histogram_fn(margins))
        impurity = gini_impurity(below) + gini_impurity(above)
        split = np.unravel_index(impurity.round(12).argmin(), shape)
        error = below[split].min() + above[split].min()
        if error > 0.5 - 1e-12:
            return
        stump_weight = learning_rate * math.log((1 - error) / error) if error else 1.0
        stump = Stump(
            *map(int, (*split, below[split].argmax(), above[split].argmax())),
            stump_weight,
        )
        margins += stump.votes(shape)
        margins[stump.feature] -= stump_weight / 2
        yield stump


def _make_weight_histogram_fn(
    cell_counts: DataFrame, shape: tuple[int, int]
) -> WeightHistogramFn:
    num_features, num_bins = shape
    flat_indices = [
        F.col("bins")[feature] + feature * num_bins for feature in range(num_features)
    ]
    margin = sum(F.col("margins")[index] for index in flat_indices)
    weight = (F.col("count") * F.exp(margin * (1 - 2 * F.col("label")))).alias("weight")
    exploded_index = F.explode(F.array(*flat_indices)).alias("slot")
    weight_sum = F.sum("weight")

    def compute_histogram(margins: np.ndarray) -> np.ndarray:
        weighted = cell_counts.withColumn(
            "margins", array_literal(margins.ravel())
        ).select("bins", "label", weight)
        totals = (
            weighted.select(exploded_index, "label", "weight")
            .groupBy("slot", "label")
            .agg(weight_sum)
            .toArrow()
        )
        indices, labels, weights = (column.to_numpy() for column in totals.columns)
        histogram = np.zeros((num_features * num_bins, 2))
        histogram[indices, labels] = weights * num_features / weights.sum()
        return histogram.reshape(num_features, num_bins, 2)

    return compute_histogram
