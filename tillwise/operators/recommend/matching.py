"""Per-task vector search: score a batch of queries against an item matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of scores to compute per chunk; small enough to fit in the CPU cache.
SCORES_PER_STEP = 1 << 17
# Number of candidate pairs to buffer before ranking and emitting them.
PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class HighestRatings:
    """Search objective for the ``count`` items with the highest dot product."""

    count: int
    sign = -1
    skips_own_id = False

    def measure(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Compute row-wise dot products, summing in a fixed order so that identical vectors tie exactly."""
        return sum((queries * items).T)

    def tolerance(self, scores: np.ndarray) -> np.ndarray:
        """Return how far a dot product of non-negative vectors can fall below each score and still tie with it."""
        return np.abs(scores) * 1e-12


@dataclass(frozen=True)
class ShortestDistances:
    """Search objective for the ``count`` nearest unit vectors, with distances rounded to ``decimals`` places."""

    count: int
    decimals: int = 6
    skips_own_id: bool = True
    sign = 1

    def measure(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Compute row-wise Euclidean distances, summing in a fixed order so that identical vectors tie exactly."""
        return np.sqrt(sum(np.square(queries - items).T)).round(self.decimals)

    def tolerance(self, scores: np.ndarray) -> np.ndarray:
        """Return how far a dot product can fall below each score and still give the same rounded distance."""
        return np.full_like(scores, 3 * 10.0**-self.decimals)


SearchObjective = HighestRatings | ShortestDistances


def build_item_arrays(
    items: pa.Table, objective: SearchObjective
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item ids in ascending order and a matrix with their vectors as columns.

    Ties are broken by lowest id, so duplicate vectors beyond the first ``count + 1`` can never rank and are dropped.
    """
    sorted_items = items.sort_by("item_id")
    ids = sorted_items["item_id"].to_numpy()
    vectors = _to_matrix(sorted_items["vector"].combine_chunks())
    if len(ids) > objective.count + 1:
        vector_order = np.argsort(
            vectors.view(f"V{vectors.strides[0]}").ravel(), kind="stable"
        )
        current_idx = vector_order[objective.count + 1 :]
        lagged_idx = vector_order[: -objective.count - 1]
        duplicate_idx = current_idx[
            (vectors[current_idx] == vectors[lagged_idx]).all(axis=1)
        ]
        ids = np.delete(ids, duplicate_idx)
        vectors = np.delete(vectors, duplicate_idx, axis=0)
    return ids, np.ascontiguousarray(vectors.T)


def match_batch(
    batch: pa.RecordBatch,
    item_ids: np.ndarray,
    items: np.ndarray,
    objective: SearchObjective,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Rank each query's candidates by exact score and yield the top ``objective.count`` matches."""
    query_ids = batch["query_id"].to_numpy()
    queries = _to_matrix(batch["vector"])
    passthrough = batch.select(schema.names[:-3])
    for query_idx, item_idx in _iter_candidate_pairs(queries, items, objective):
        if objective.skips_own_id:
            non_self_mask = query_ids[query_idx] != item_ids[item_idx]
            query_idx = query_idx[non_self_mask]
            item_idx = item_idx[non_self_mask]
        scores = objective.measure(queries[query_idx], items.T[item_idx])
        positions = np.arange(1, len(query_idx) + 1) - np.searchsorted(
            query_idx, query_idx
        )
        top_k_mask = positions <= objective.count
        top_k_idx = np.lexsort((objective.sign * scores, query_idx))[top_k_mask]
        match_arrays = [
            positions[top_k_mask].astype(np.int32),
            item_ids[item_idx[top_k_idx]],
            scores[top_k_idx],
        ]
        yield pa.RecordBatch.from_arrays(
            [
                *passthrough.take(query_idx[top_k_idx]).columns,
                *map(pa.array, match_arrays),
            ],
            schema=schema,
        )


def _iter_candidate_pairs(
    queries: np.ndarray, items: np.ndarray, objective: SearchObjective
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Prune pairs using a matrix product and yield the remaining query and item indexes in ascending order."""
    num_items = items.shape[1]
    k = min(objective.count + objective.skips_own_id, num_items)
    if not k:
        return
    chunk_size = max(16, SCORES_PER_STEP // num_items)
    num_groups = min(num_items, max(256, 4 * k))
    pair_buffer = []
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        scores = chunk @ items
        # The k-th largest group maximum is a lower bound on the k-th largest score, and is cheaper to compute.
        group_max = (
            scores[:, : num_items - num_items % num_groups]
            .reshape(len(chunk), -1, num_groups)
            .max(axis=1)
        )
        lower_bound = np.partition(group_max, -k, axis=1)[:, -k]
        candidate_mask = (
            scores >= (lower_bound - objective.tolerance(lower_bound))[:, None]
        )
        # All items tie for a zero query vector, so keep only the k lowest ids.
        candidate_mask[~chunk.any(axis=1), k:] = False
        pair_buffer.append(np.flatnonzero(candidate_mask) + start * num_items)
        if sum(map(len, pair_buffer)) >= PAIRS_PER_BATCH or start + chunk_size >= len(
            queries
        ):
            yield np.divmod(np.concatenate(pair_buffer), num_items)
            pair_buffer = []


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat_values.reshape(len(vectors), len(flat_values) // max(len(vectors), 1))
