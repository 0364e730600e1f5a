"""Quantile binning for the tree models.

Trees only compare features with thresholds, so training on bin indices loses little information. Examples with
identical bins can then be aggregated. That leaves at most one row per bin combination, and the many training
passes scan this smaller table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.folders import materialize


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges for each feature. Each edge is the inclusive lower bound of a bin."""

    edges: list[list[float]]

    @classmethod
    def of(cls, examples: DataFrame, max_bins: int) -> Bins:
        """Fit up to ``max_bins`` quantile bins per feature. The maximum value gets its own bin to preserve rare flags.

        Edges are computed from exact value counts, so they do not depend on row order. The values are
        range-partitioned, and ranking within a partition needs only the total count of the preceding partitions.
        """
        counts = (
            examples.select(F.posexplode("features").alias("feature", "value"))
            .groupBy("feature", "value")
            .count()
        )
        counts = materialize(
            counts.orderBy("feature", "value").withColumn(
                "slice", F.spark_partition_id()
            )
        )
        by_feature = Window.partitionBy("feature")
        by_partition = Window.partitionBy("feature", "slice")
        partition_counts = counts.groupBy("feature", "slice").agg(
            F.sum("count").alias("rows")
        )
        rank_offset = F.sum("rows").over(by_feature.orderBy("slice")) - F.col("rows")
        partition_counts = partition_counts.withColumns(
            {"earlier": rank_offset, "size": F.sum("rows").over(by_feature)}
        )

        rank = F.col("earlier") + F.sum("count").over(by_partition.orderBy("value"))
        is_bin_edge = F.expr(
            f"rank * {max_bins - 1} div size > (rank - count) * {max_bins - 1} div size"
        )
        edges = (
            counts.join(partition_counts, ["feature", "slice"])
            .withColumn("rank", rank)
            .where(is_bin_edge)
        )
        edge_rows = sorted(edges.select("feature", "value").collect())
        return cls(
            [
                [value for _, value in feature_rows]
                for _, feature_rows in groupby(edge_rows, itemgetter(0))
            ]
        )

    def apply(self, examples: DataFrame) -> DataFrame:
        """Replace each value in ``features`` with its zero-based bin index."""
        if not self.edges:
            return examples
        value_columns = {
            f"_value_{index}": F.col("features")[index]
            for index in range(len(self.edges))
        }
        bin_columns = [f"_bin_{index}" for index in range(len(self.edges))]
        splits = [[-math.inf, *edges, math.inf] for edges in self.edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(value_columns), outputCols=bin_columns
        )
        binned = bucketizer.transform(examples.withColumns(value_columns))
        return binned.withColumn("features", F.array(*bin_columns)).select(
            *examples.columns
        )


def compute_split_weights(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-label weights below each bin and at or above it, given a (..., bin, label) histogram."""
    above = np.flip(np.flip(histogram, -2).cumsum(-2), -2)
    below = np.zeros_like(above)
    below[..., 1:, :] = histogram.cumsum(-2)[..., :-1, :]
    return below, above


def gini_impurity(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the total weight, given weights of shape (..., label)."""
    retained = weights[..., 0]
    churned = weights[..., 1]
    return 2 * retained * churned / np.maximum(retained + churned, np.finfo(float).tiny)
