"""Random forests with a maximum number of leaves per tree, which MLlib does not support.

Trees grow best-first: each step applies the split with the largest impurity decrease. All trees in all forests
advance one step per pass. Tasks compute partial histograms per leaf, the shuffle aggregates them per tree, and
only the selected splits are collected. Nine leaves therefore take eight passes, regardless of the number of forests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import hash_bucket
from tillwise.operators.churn.binning import gini_impurity, compute_split_weights
from tillwise.sources.folders import materialize

CELLS_PER_TILE = 20_000
NO_FOLD = NO_LEAF = -1

TreeSelection = list[int] | slice
ALL_TREES = slice(None)


class ForestSettings(NamedTuple):
    """Forest hyperparameters: number of trees, feature subset strategy and tree size limits."""

    trees: int
    max_features: str
    max_depth: int
    max_leaves: int

    def features_per_split(self, num_features: int) -> int:
        """Return the number of candidate features per split under the ``max_features`` strategy."""
        strategy = {"sqrt": math.sqrt, "log2": math.log2, "all": int}[self.max_features]
        return max(1, int(strategy(num_features)))


class Tile(NamedTuple):
    """The aggregated examples processed by one task. ``bins`` has shape (features, examples)."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    counts: np.ndarray

    def where(self, indexer: np.ndarray) -> Tile:
        """Select examples by boolean mask or index array."""
        return Tile(
            self.number,
            *(np.ascontiguousarray(values[..., indexer]) for values in self[1:]),
        )


@dataclass(frozen=True)
class SmallForest:
    """A forest trained on all folds except ``held_out``.

    Each array in ``steps`` has one row per tree: the split leaf (or ``NO_LEAF``), the feature, the first bin
    assigned to the new leaf, and the probability of label 1 in the old and new leaves. Step n creates leaf n.
    """

    settings: ForestSettings
    held_out: int = NO_FOLD
    seed: int = 0
    steps: tuple[np.ndarray, ...] = ()

    def support(self, bins: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each column of ``bins``, averaged over all trees."""
        leaf_probs = np.full((self.settings.trees, len(self.steps) + 1), 0.5)
        for new_leaf, step in enumerate(self.steps, 1):
            tree_ids = np.flatnonzero(step[:, 0] != NO_LEAF)
            (
                leaf_probs[tree_ids, step[tree_ids, 0].astype(int)],
                leaf_probs[tree_ids, new_leaf],
            ) = step[tree_ids, 3:].T
        return np.take_along_axis(leaf_probs, self.leaves(bins), axis=1).mean(axis=0)

    def score(self, binned_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1."""

        @F.pandas_udf("double")
        def predict_proba(features: pd.Series) -> pd.Series:
            return pd.Series(self.support(np.stack(features, axis=1)))

        return binned_df.withColumn("score", predict_proba("features"))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example in each tree."""
        leaf_ids = np.zeros((self.settings.trees, bins.shape[1]), np.int16)
        for new_leaf, step in enumerate(self.steps, 1):
            leaf, feature, split_bin = step[:, :3].T.astype(np.int16)
            np.putmask(
                leaf_ids,
                (leaf_ids == leaf[:, None]) & (bins[feature] >= split_bin[:, None]),
                new_leaf,
            )
        return leaf_ids

    def depths(self) -> np.ndarray:
        """Return the depth of each leaf in each tree."""
        leaf_depths = np.zeros((self.settings.trees, len(self.steps) + 1), int)
        for new_leaf, step in enumerate(self.steps, 1):
            tree_ids = np.flatnonzero(step[:, 0] != NO_LEAF)
            parents = tree_ids, step[tree_ids, 0].astype(int)
            leaf_depths[parents] = leaf_depths[tree_ids, new_leaf] = (
                leaf_depths[parents] + 1
            )
        return leaf_depths

    def histograms(self, tile: Tile, bin_count: int) -> np.ndarray:
        """Count the tile's bootstrap samples by tree, feature, leaf, bin and label."""
        tile = tile.where(tile.folds != self.held_out)
        rng = np.random.default_rng([self.seed, tile.number])
        indices = 2 * tile.bins.astype(int) + tile.labels
        size = (len(self.steps) + 1) * bin_count * 2
        histograms = []
        for leaf_ids in self.leaves(tile.bins):
            weights, offsets = (
                rng.poisson(tile.counts).astype(float),
                leaf_ids.astype(int) * bin_count * 2,
            )
            histograms.append(
                [
                    np.bincount(offsets + bin_indices, weights, size)
                    for bin_indices in indices
                ]
            )
        return np.array(histograms)

    def next_step(
        self,
        histograms: np.ndarray,
        bin_count: int,
        tree_ids: TreeSelection = ALL_TREES,
    ) -> np.ndarray:
        """Find the best split for each tree in ``tree_ids``, given ``histograms`` summed over all tiles."""
        depths = self.depths()[tree_ids]
        trees = np.arange(len(depths))
        left, right = compute_split_weights(
            histograms.reshape(len(trees), -1, depths.shape[1], bin_count, 2)
        )
        gains = gini_impurity(left + right) - gini_impurity(left) - gini_impurity(right)
        feature_mask = self._drawn_features(gains.max(axis=-1) > 1e-9, depths, tree_ids)
        can_split = feature_mask & (depths < self.settings.max_depth)[:, None]
        gains = np.where(can_split[..., None], gains, 0).reshape(len(trees), -1)

        feature, leaf, split_bin = best_split = np.unravel_index(
            gains.argmax(axis=1), left.shape[1:4]
        )
        child_weights = left[(trees, *best_split)], right[(trees, *best_split)]
        child_probs = [
            weights[:, 1] / np.maximum(weights.sum(axis=1), 1)
            for weights in child_weights
        ]
        # If no split improves the root, all its examples move to leaf 1 so that its probability is still recorded.
        done = (gains.max(axis=1) == 0) & bool(self.steps)
        return np.column_stack(
            [np.where(done, NO_LEAF, leaf), feature, split_bin, *child_probs]
        )

    def _drawn_features(
        self, has_gain: np.ndarray, depths: np.ndarray, tree_ids: TreeSelection
    ) -> np.ndarray:
        """Sample features from ``has_gain`` as a (tree, feature, leaf) mask. Leaves are resampled only when split."""
        (_, num_features, num_leaves), max_leaves = (
            has_gain.shape,
            self.settings.max_leaves,
        )
        sort_keys = np.random.default_rng(self.seed).random(
            (self.settings.trees, num_features, max_leaves, max_leaves)
        )[tree_ids, :, :num_leaves]
        sort_keys = np.take_along_axis(sort_keys, depths[:, None, :, None], axis=3)[
            ..., 0
        ]
        ranks = np.where(has_gain, sort_keys, np.inf).argsort(axis=1).argsort(axis=1)
        return has_gain & (ranks < self.settings.features_per_split(num_features))


class ForestTrainer:
    """Trains and evaluates forests on binned examples with a ``fold`` column and bin indices below ``bin_count``."""

    def __init__(self, binned_df: DataFrame, bin_count: int) -> None:
        cells = materialize(
            binned_df.groupBy(
                F.col("features").cast("array<short>"), "label", "fold"
            ).count()
        )
        self._tiles = max(1, math.ceil(cells.count() / CELLS_PER_TILE))
        self._cells = cells.withColumn("tile", hash_bucket(self._tiles, 0, "features"))
        self._bin_count = bin_count

    def grow(self, untrained_forests: Sequence[SmallForest]) -> list[SmallForest]:
        """Train forests that have no steps yet, up to their size limits."""
        forests = list(untrained_forests)
        bin_count = self._bin_count
        for num_leaves in range(
            1, max(forest.settings.max_leaves for forest in forests)
        ):
            steps = self._add_up(
                {
                    index: forest
                    for index, forest in enumerate(forests)
                    if num_leaves < forest.settings.max_leaves
                },
                lambda forest, tile: forest.histograms(tile, bin_count),
                lambda forest, trees, histograms: forest.next_step(
                    histograms, bin_count, trees
                ),
            )
            for index, step in steps.items():
                forests[index] = replace(
                    forests[index], steps=(*forests[index].steps, step)
                )
        return forests

    def held_out_accuracies(self, forests: Sequence[SmallForest]) -> list[float | None]:
        """Return each forest's accuracy on its held-out fold, or None if that fold is empty."""

        def count_correct_and_total(forest: SmallForest, tile: Tile) -> np.ndarray:
            tile = tile.where(tile.folds == forest.held_out)
            return np.array(
                [
                    [
                        tile.counts[
                            (forest.support(tile.bins) > 0.5) == tile.labels
                        ].sum(),
                        tile.counts.sum(),
                    ]
                ]
            )

        totals = self._add_up(
            dict(enumerate(forests)),
            count_correct_and_total,
            lambda forest, trees, counts: counts,
        )
        accuracies = {
            index: float(correct / total)
            for index, [(correct, total)] in totals.items()
            if total
        }
        return [accuracies.get(index) for index in range(len(forests))]

    def _add_up(
        self,
        forests: dict[int, SmallForest],
        map_fn: Callable[[SmallForest, Tile], np.ndarray],
        finalize_fn: Callable[[SmallForest, TreeSelection, np.ndarray], np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Apply ``map_fn`` to every forest and tile, sum per tree, then apply ``finalize_fn``, all in one pass.

        Both functions return one row per tree. Each task holds one running sum per tree, for one forest at a time.
        """
        # With fewer tiles than cores, replicate each tile across tasks that each handle a subset of the forests.
        replicas = max(
            1,
            min(
                len(forests),
                self._cells.sparkSession.sparkContext.defaultParallelism // self._tiles,
            ),
        )

        def map_tile(key: tuple[pa.Scalar], cells: pa.Table) -> pa.Table:
            tile_id, replica_id = divmod(key[0].as_py(), replicas)
            tile = _build_tile(tile_id, cells)
            partials = (
                (index, map_fn(forests[index], tile))
                for index in list(forests)[replica_id::replicas]
            )
            return pa.Table.from_batches(
                _to_record_batch(index, range(len(stats)), stats)
                for index, stats in partials
            )

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, rows in groupby(_iter_rows(batches), itemgetter(0)):
                sums = defaultdict(float)
                for _, tree, stats in rows:
                    sums[tree] += stats
                finalized = finalize_fn(
                    forests[index], list(sums), np.stack(list(sums.values()))
                )
                yield _to_record_batch(index, list(sums), finalized)

        task_id = F.explode(
            F.sequence(
                F.col("tile") * replicas, F.col("tile") * replicas + replicas - 1
            )
        )
        by_task = (
            self._cells.withColumn("task", task_id)
            .repartitionById(self._tiles * replicas, "task")
            .groupBy("task")
        )
        schema = "forest long, tree long, numbers array<double>"
        by_tree = (
            by_task.applyInArrow(map_tile, schema)
            .repartition("forest", "tree")
            .sortWithinPartitions("forest")
        )
        results = sorted(by_tree.mapInArrow(reduce_partition, schema).collect())
        return {
            index: np.array([row["numbers"] for row in rows])
            for index, rows in groupby(results, itemgetter(0))
        }


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _to_record_batch(
    forest_id: int, trees: Sequence[int], values: np.ndarray
) -> pa.RecordBatch:
    list_array = pa.FixedSizeListArray.from_arrays(
        values.ravel().astype(float), values[0].size
    )
    columns = [
        [forest_id] * len(trees),
        list(trees),
        list_array.cast(pa.list_(pa.float64())),
    ]
    return pa.record_batch(columns, ["forest", "tree", "numbers"])


def _iter_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
            strict=True,
        )


def _build_tile(tile_id: int, cells: pa.Table) -> Tile:
    """Build a tile in deterministic order, so that every pass and retry draws the same bootstrap samples."""
    columns = [cells[name].to_numpy() for name in ("label", "fold", "count")]
    tile = Tile(tile_id, _to_matrix(cells["features"]).T, *columns)
    return tile.where(np.lexsort([*tile.bins, tile.labels, tile.folds]))
