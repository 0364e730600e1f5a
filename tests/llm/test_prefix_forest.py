"""Tests comparing the hash-prefix forest with brute-force nearest neighbour search."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import stored, table
from tests.support import to_pandas, collect_sorted_tuples
from tillwise.llm import queries
from tillwise.llm.prefix_forest import (
    PrefixForest,
    ForestSettings,
    find_nearest_neighbours,
)


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id="bigint", embedding="array<float>")


def recall(neighbours_df, ids: np.ndarray, vectors: np.ndarray, k: int = 20) -> float:
    """Validate the result's ranks and scores, and return its mean recall@k."""
    recalls = []
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    for query_id, neighbours in (
        to_pandas(neighbours_df).sort_values("rank").groupby("query_id")
    ):
        scores = np.where(
            ids == query_id,
            -np.inf,
            vectors.astype(float) @ vectors[index_by_id[query_id]].astype(float),
        )
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours["score"].is_monotonic_decreasing
        np.testing.assert_allclose(
            neighbours["score"],
            scores[neighbours["vec_id"].map(index_by_id)],
            rtol=1e-12,
        )
        recalls.append(
            len(set(neighbours["vec_id"]) & set(ids[np.lexsort((ids, -scores))[:k]]))
            / k
        )
    assert len(recalls) == (ids % 20 == 0).sum()
    return np.mean(recalls)


def test_job_meets_recall_target(spark, large_data):
    rows = stored(large_data, "embeddings")
    ids, vectors = (
        np.array([row[column] for row in rows]) for column in ("vec_id", "embedding")
    )
    assert recall(queries.embedding_neighbours(spark, large_data), ids, vectors) >= 0.95


def test_recall_with_varying_norms_many_shards_and_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.7, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    df = make_embeddings_df(spark, list(enumerate(vectors))).withColumns(
        {"id": F.lit(1), "score": F.lit("other")}
    )
    neighbours_df = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, settings=ForestSettings(shard_bytes=500_000)
    )
    assert recall(neighbours_df, np.arange(3000), vectors) >= 0.95


def test_search_scores_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(200, 32)), 50, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(np.arange(10_000), vectors, ForestSettings())
    for query_id in range(0, 10_000, 500):
        ids, _, num_scored = forest.search(query_id, vectors[query_id], 10)
        assert set(ids // 50) == {query_id // 50}
        assert num_scored < 200


def test_duplicate_vectors_are_scored_once_and_return_smallest_ids():
    vectors = np.random.default_rng(7).normal(size=(9000, 32))
    vectors[::3] = 3 * vectors[0]
    forest = PrefixForest(np.arange(9000)[::-1], vectors[::-1], ForestSettings())
    for query_id, expected in ((3, [0, 6, 9, 12]), (6000, [0, 3, 6, 9])):
        ids, _, num_scored = forest.search(query_id, vectors[query_id], 4)
        assert ids.tolist() == expected
        assert num_scored < 10


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [9, 9]),
        (1, [-1, 0]),
        (4, [1, 1, 1]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [5, 5]), *valid_rows]
    )
    neighbours_df = find_nearest_neighbours(df.where("vec_id NOT IN (1, 2, 3)"), df)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
