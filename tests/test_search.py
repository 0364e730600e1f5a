"""Test vector search against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    to_pandas,
    compute_neighbour_recall,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillwise.operators.recommend.candidates import find_nearest_products
from tillwise.operators.recommend.matching import HighestRatings, ShortestDistances
from tillwise.operators.recommend.search import (
    TilingSettings,
    approximate_neighbours,
    find_exact_matches,
    find_top_rated_items,
)

SMALL_TILES = TilingSettings(queries=15, items=120)


def make_vector_df(spark, id_column, ids, vectors):
    return spark.createDataFrame(
        pa.table({id_column: ids, "vector": list(vectors)})
    ).repartition(3)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_highest_ratings(result, queries, item_ids, items, count):
    assert collect_sorted_tuples(
        result, "query_id", "position", "item_id", "value"
    ) == [
        (query_id, position, item_id, -negated_rating)
        for query_id, query in enumerate(queries)
        for position, (negated_rating, item_id) in enumerate(
            sorted(zip(-(items @ query), item_ids, strict=True))[:count], 1
        )
    ]


@pytest.fixture(params=["broadcast", "sharded"])
def either_path(request):
    if request.param == "sharded":
        request.getfixturevalue("nothing_broadcast")


@pytest.mark.parametrize("count", [1, 3, 100, 900])
def test_highest_ratings_with_many_ties(spark, either_path, count):
    rng = np.random.default_rng(count)
    items = rng.integers(0, 3, (700, 4)).astype(float)
    queries = rng.integers(0, 3, (40, 4)).astype(float)
    queries[0] = 0
    item_ids = rng.permutation(700) * 2**40 - 5

    result = find_exact_matches(
        make_vector_df(spark, "query_id", np.arange(40), queries),
        make_vector_df(spark, "item_id", item_ids, items),
        HighestRatings(count),
        SMALL_TILES,
    )
    assert_highest_ratings(result, queries, item_ids, items, count)


@pytest.mark.parametrize("count", [3, 60, 5000])
def test_pruning_low_norm_items_preserves_top_k(spark, count):
    rng = np.random.default_rng(count)
    items = rng.integers(0, 4, (3000, 4)) * np.floor(rng.pareto(1, (3000, 1)) + 1)
    items[:, 3], items[:5, 3] = 0, 0.5
    queries = np.vstack(
        [np.zeros(4), np.eye(4), -np.ones(4), rng.integers(0, 4, (30, 4))]
    )
    item_ids = rng.permutation(3000)

    queries_df = make_vector_df(spark, "query_id", np.arange(len(queries)), queries)
    result = find_top_rated_items(
        queries_df,
        make_vector_df(spark, "item_id", item_ids, items),
        count,
        first_tier=40,
    )
    assert_highest_ratings(result, queries, item_ids, items, count)
    assert "MapInArrow" in get_physical_plan(result)


def test_search_stops_early_when_low_norm_items_cannot_change_top_k(spark):
    items = np.vstack(
        [
            np.ones((3, 2)) * [[100], [200], [300]],
            np.random.default_rng(0).random((400, 2)),
        ]
    )
    queries = np.array([[1.0, 0.0], [2.0, 3.0]])
    input_dfs = make_vector_df(spark, "query_id", [0, 1], queries), make_vector_df(
        spark, "item_id", np.arange(403), items
    )
    result = find_top_rated_items(*input_dfs, 3, first_tier=20)
    assert_highest_ratings(result, queries, np.arange(403), items, 3)
    assert "MapInArrow" not in get_physical_plan(result)
    assert collect_sorted_tuples(
        find_top_rated_items(*input_dfs, 3, first_tier=20, only_last=True)
    ) == collect_sorted_tuples(result.where("position = 3"))


def test_shortest_distances_tie_after_rounding(spark, either_path):
    rng = np.random.default_rng(0)
    vectors = rng.random((600, 10))
    vectors[:200] = vectors[0] + rng.normal(0, 1e-6, (200, 10))
    vectors = l2_normalise(vectors)
    ids = rng.permutation(600)

    queries_df = make_vector_df(spark, "query_id", ids[180:220], vectors[180:220])
    result = find_exact_matches(
        queries_df,
        make_vector_df(spark, "item_id", ids, vectors),
        ShortestDistances(49),
        SMALL_TILES,
    )
    expected = []
    for query_id, vector in zip(ids[180:220], vectors[180:220], strict=True):
        distances = np.linalg.norm(vectors - vector, axis=1).round(6)
        neighbours = sorted(
            pair for pair in zip(distances, ids, strict=True) if pair[1] != query_id
        )[:49]
        expected += [
            (query_id, position, *pair) for position, pair in enumerate(neighbours, 1)
        ]
    assert collect_sorted_tuples(
        result, "query_id", "position", "value", "item_id"
    ) == sorted(expected)


def test_empty_input_returns_no_matches(spark, either_path):
    items_df = make_vector_df(spark, "item_id", [1], np.ones((1, 2)))
    assert find_exact_matches(
        items_df.toDF("query_id", "vector"), items_df.limit(0), HighestRatings(3)
    ).isEmpty()
    assert find_exact_matches(
        items_df.limit(0).toDF("query_id", "vector"), items_df, HighestRatings(3)
    ).isEmpty()
    assert approximate_neighbours(items_df.limit(0), ShortestDistances(3)).isEmpty()


@pytest.mark.parametrize("shard_items", [7000, 12_000])
def test_sharded_search_does_not_collect_items_to_driver(
    spark, nothing_broadcast, monkeypatch, shard_items
):
    rng = np.random.default_rng(5)
    items = rng.integers(0, 99, (24_000, 4)).astype(float)
    queries = rng.integers(0, 99, (300, 4)).astype(float)
    queries_df = make_vector_df(spark, "query_id", np.arange(300), queries).selectExpr(
        "*", "-query_id AS task"
    )
    items_df = make_vector_df(spark, "item_id", np.arange(24_000), items)
    with monkeypatch.context() as patch:
        for method_name in ("toArrow", "toPandas", "collect", "toLocalIterator"):
            patch.setattr(
                type(items_df),
                method_name,
                lambda _: pytest.fail("the items were collected"),
            )
        result = find_exact_matches(
            queries_df, items_df, HighestRatings(3), TilingSettings(items=shard_items)
        )
    assert collect_sorted_tuples(
        result, "query_id", "task", "position", "item_id", "value"
    ) == [
        (query_id, -query_id, position, item_id, ratings[item_id])
        for query_id, ratings in enumerate(queries @ items.T)
        for position, item_id in enumerate(np.argsort(-ratings, kind="stable")[:3], 1)
    ]


@pytest.mark.parametrize(
    "shape", ["uniform", "a third equal", "a third nearly equal", "few"]
)
def test_approximate_neighbours_have_high_recall(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.random((20 if shape == "few" else 9000, 10))
    if shape.startswith("a third"):
        vectors[::3] = vectors[0] + (
            rng.normal(0, 1e-8, (3000, 10)) if "nearly" in shape else 0
        )
    vectors, ids = l2_normalise(vectors), np.arange(len(vectors))

    tiling = TilingSettings(queries=500, items=1500)
    result = to_pandas(
        approximate_neighbours(
            make_vector_df(spark, "item_id", ids, vectors),
            ShortestDistances(49),
            tiling,
        )
    )
    result = result.rename(
        columns={"query_id": "anchor_id", "item_id": "product_id", "value": "distance"}
    )
    assert compute_neighbour_recall(result, ids, vectors) > 0.9


def test_approximate_neighbours_are_independent_of_other_viewed_products(spark):
    factors = make_vector_df(
        spark,
        "product_id",
        np.arange(5000),
        np.random.default_rng(4).random((5000, 10)),
    )

    def find_neighbours(first_viewed_id: int, approximate: bool) -> set:
        viewed = spark.range(first_viewed_id, 5100).toDF("product_id")
        result = find_nearest_products(
            factors.toDF("product_id", "features"), viewed, approximate=approximate
        )
        return set(
            collect_sorted_tuples(
                result.where("anchor_id >= 4900"), "anchor_id", "product_id", "distance"
            )
        )

    exact = find_neighbours(4900, False)
    approx_subset = find_neighbours(4900, True)
    approx_all = find_neighbours(0, True)
    assert approx_subset == approx_all
    assert len(exact) == len(approx_subset) == 100 * 49
    assert len(exact & approx_subset) / len(exact) > 0.9
