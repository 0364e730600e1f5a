"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to a bit string, one bit per random hyperplane, and is stored as a sorted array of
those hashes. A search starts at the query's longest prefix match in any tree. It then shortens the prefix in all
trees at once, one bit at a time, and scores the new candidates. It stops once any vector better than the current
k-th neighbour would have been found with high probability (Aumüller et al., 2019), so the recall target holds for
any data size or distribution: easy queries terminate early, and hard ones continue up to the roots if necessary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tillwise.llm.frames import iter_sorted_groups
from tillwise.operators.ranking import get_top_per_group
from tillwise.session import choose_task_count
from tillwise.sources.folders import materialize

HASH_BITS = 32
# Hash and score vectors in chunks of this size so that they stay in the CPU cache.
ROWS_PER_STEP = 512
# (min, max) queries per task: replicating a shard to another task requires the minimum and is forced at the maximum.
QUERIES_PER_TASK = (1000, 100_000)

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings for the LSH forest.

    ``recall`` is the minimum probability of finding each true neighbour. With more ``trees``, fewer candidates are
    needed to reach it. ``shard_bytes`` is the approximate task memory used by one shard's vectors and trees.
    """

    trees: int = 128
    recall: float = 0.95
    shard_bytes: int = 128 << 20
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all of them if there are fewer.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties are
    broken by the smaller id, and a query's own id is excluded. Rows with a null id are dropped, as are vectors that
    are null, empty, zero or have a null or non-finite component. Duplicate ids keep the vector that sorts first.
    Vectors of different dimensions are never neighbours. Other columns are ignored.

    Every vector is indexed, and shards are hash-partitioned by id so that duplicate vectors do not cause skew.
    Queries are streamed through each shard's forest, and only the per-shard top results are merged.
    """
    spark = vectors.sparkSession
    index_df, query_df = (
        materialize(_select_valid_vectors(df, key, vector)) for df in (vectors, queries)
    )
    index_bytes = (
        index_df.agg(F.sum(8 * F.size("vector") + 12 * settings.trees)).first()[0] or 1
    )
    num_shards = math.ceil(index_bytes / settings.shard_bytes)
    num_replicas = math.ceil(
        choose_task_count(spark, num_shards * query_df.count(), *QUERIES_PER_TASK)
        / num_shards
    )

    def distribute(
        df: DataFrame, hash_by: tuple[str, int], replicate_by: tuple[str, int]
    ) -> DataFrame:
        df = df.withColumn(hash_by[0], F.pmod(F.xxhash64("id"), F.lit(hash_by[1])))
        return df.withColumn(
            replicate_by[0],
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(replicate_by[1] - 1))),
        )

    combined = distribute(
        index_df, ("shard", num_shards), ("lane", num_replicas)
    ).withColumn("asks", F.lit(False))
    combined = combined.unionByName(
        distribute(query_df, ("lane", num_replicas), ("shard", num_shards)).withColumn(
            "asks", F.lit(True)
        )
    )
    partition_id = F.col("shard") * num_replicas + F.col("lane")
    partitioned = (
        combined.repartitionById(num_shards * num_replicas, partition_id.cast("int"))
        .select(
            (F.shiftleft(partition_id, 32) + F.size("vector")).alias("forest"),
            "asks",
            "id",
            "vector",
        )
        .sortWithinPartitions("forest", "asks", "id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in iter_sorted_groups(batches, "forest"):
            yield from _search_shard(shard_batches, k, settings)

    candidates = partitioned.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score double"
    )
    top_k = get_top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class PrefixForest:
    """LSH forest index for one shard. ``keys`` concatenates the trees, with each hash prefixed by its tree index.

    Identical vectors share one leaf, which is hashed and scored once. ``starts`` holds each leaf's offset into
    ``ids``, which are in ascending order within a leaf.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        leaves = _dictionary_encode_rows(vectors)
        order = np.lexsort((ids, leaves))
        self.ids = ids[order]
        self.starts = lengths_to_offsets(np.bincount(leaves))
        vectors = vectors[order[self.starts[:-1]]]
        self.vectors, self.settings = vectors, settings
        shape = (vectors.shape[1] + 1, settings.trees * HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )

        # Add a component that gives all vectors the same norm, so a larger inner product means a smaller angle.
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        extra_component = np.sqrt(1 - (norms / self.radius) ** 2)
        keys = np.empty((settings.trees, len(vectors)), np.int64)
        for start in range(0, len(vectors), ROWS_PER_STEP):
            chunk = slice(start, start + ROWS_PER_STEP)
            keys[:, chunk] = self._hash(
                np.column_stack([vectors[chunk] / self.radius, extra_component[chunk]])
            ).T
        self.members = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in keys]
        )
        keys.sort()
        self.keys = keys.ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` vectors found, and the number of leaves scored."""
        norm = np.linalg.norm(query)
        hashes = self._hash(np.append(query / norm, 0)[None])[0]
        low = high = np.searchsorted(self.keys, hashes)
        adjacent_keys = self.keys[np.clip([low - 1, low], 0, len(self.keys) - 1)]
        longest_match = HASH_BITS - int((adjacent_keys ^ hashes).min()).bit_length()

        unvisited = np.ones(len(self.vectors), bool)
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        num_scored = 0
        for depth in range(longest_match, -1, -1):
            shift = HASH_BITS - depth
            start, end = np.searchsorted(
                self.keys, [hashes >> shift << shift, (hashes >> shift) + 1 << shift]
            )
            candidates = self.members[
                concat_ranges(
                    np.concatenate([start, high]),
                    np.concatenate([low - start, end - high]),
                )
            ]
            low, high = start, end
            if len(
                new_leaves := _deduplicate_sorted(candidates[unvisited[candidates]])
            ):
                unvisited[new_leaves], num_scored = False, num_scored + len(new_leaves)
                # Fetch one extra candidate in case the query's own id is among them.
                ids, scores = self._contenders(
                    new_leaves, self._scores(new_leaves, query), k + 1
                )
                top_ids = np.append(top_ids, ids[ids != query_id])
                top_scores = np.append(top_scores, scores[ids != query_id])
                order = np.lexsort((top_ids, -top_scores))[:k]
                top_ids = top_ids[order]
                top_scores = top_scores[order]
            if (
                len(top_ids) == k
                and self._chance(top_scores[-1] / norm / self.radius, depth)
                >= self.settings.recall
            ):
                break
        return top_ids, top_scores, num_scored

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        hashes = np.packbits(
            unit_vectors.astype(np.float32) @ self.planes > 0, axis=1
        ).view(">u4")
        return np.arange(self.settings.trees) << HASH_BITS | hashes

    def _scores(self, leaves: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products. Unlike matmul, this sums each row in the same order, so equal vectors tie exactly."""
        chunks = (
            leaves[start : start + ROWS_PER_STEP]
            for start in range(0, len(leaves), ROWS_PER_STEP)
        )
        return np.concatenate(
            [
                np.einsum("ij,j->i", self.vectors.take(chunk, axis=0), query)
                for chunk in chunks
            ]
        )

    def _chance(self, cosine: float, depth: int) -> float:
        """Return the probability of a ``depth``-bit prefix collision in at least one tree at this cosine similarity."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self.settings.trees

    def _contenders(
        self, leaves: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the candidates that could rank in the top ``k`` of these leaves."""
        if len(leaves) > k:
            in_top_k = scores >= np.partition(scores, -k)[-k]
            leaves = leaves[in_top_k]
            scores = scores[in_top_k]
        ids_per_leaf = np.minimum(self.starts[leaves + 1] - self.starts[leaves], k)
        return self.ids[concat_ranges(self.starts[leaves], ids_per_leaf)], np.repeat(
            scores, ids_per_leaf
        )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid = projected.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    """Buffer and index a shard's vectors, which must precede its queries, then search each query batch."""
    buffered, forest = [], None
    for batch in batches:
        query_offset = batch["asks"].false_count
        if query_offset:
            buffered.append(batch[:query_offset])
        if query_offset < len(batch) and buffered:
            forest, buffered = (
                PrefixForest(
                    *_to_numpy_arrays(pa.Table.from_batches(buffered)), settings
                ),
                [],
            )
        if forest is not None:
            query_ids, queries = _to_numpy_arrays(batch[query_offset:])
            ids, scores, _ = zip(
                *(forest.search(*query, k) for query in zip(query_ids, queries)),
                strict=True,
            )
            repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
            yield pa.record_batch(
                [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_RESULT_SCHEMA,
            )


def _to_numpy_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
    return rows["id"].to_numpy(), components.reshape(len(rows), -1)


def _dictionary_encode_rows(vectors: np.ndarray) -> np.ndarray:
    row_bytes = to_binary_array(
        np.ascontiguousarray(vectors), np.full(len(vectors), vectors[0].nbytes)
    )
    return row_bytes.dictionary_encode().indices.to_numpy()


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]
