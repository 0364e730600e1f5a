"""Test cleaning, profiling, funnel features and RFM against hand-computed examples, and check sketch error bounds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_event,
    to_pandas,
    parametrize_shops,
    query_pandas,
    collect_sorted_tuples,
)
from tillwise.operators import cleaning, funnel, orders, profiling, rfm
from tillwise.plans import exploration, features, features_sql, segments, segments_sql
from tillwise.sources.tables import read_table


@pytest.fixture
def log(spark):
    return lambda *rows: spark.createDataFrame(make_arrow_table("shop_events", rows))


def test_deduplicate_carts_keeps_earliest_cart_and_all_other_events(log):
    events = log(
        make_event("cart", 2, price=1.0),
        make_event("cart", 1, price=None),
        make_event("cart", 1, price=8.0),
        *[make_event("cart", 3, user_session=None)] * 2,
        *[make_event("view")] * 2,
    )
    assert collect_sorted_tuples(
        cleaning.deduplicate_carts(events), "event_type", "user_session", "price"
    ) == [
        ("cart", "s", 8.0),
        ("cart", None, 10.0),
        *[("view", "s", 10.0)] * 2,
    ]


def test_replace_carts_matches_deduplicate_carts(spark, awkward_data):
    events = read_table(spark, awkward_data, "shop_events")
    carts = cleaning.deduplicate_carts_with_counts(events)
    assert_same_rows(
        cleaning.replace_carts(events, carts), cleaning.deduplicate_carts(events)
    )
    assert (
        to_pandas(carts)["logged"].sum()
        == events.where("event_type = 'cart'").count()
        > carts.count()
    )


def test_deduplicate_carts_is_idempotent(spark, awkward_data):
    deduplicated = cleaning.deduplicate_carts(
        read_table(spark, awkward_data, "shop_events")
    )
    assert_same_rows(cleaning.deduplicate_carts(deduplicated), deduplicated)


@pytest.mark.parametrize(("nulls", "kept"), [(0, 100), (4, 96), (5, 100), (100, 100)])
def test_nulls_are_dropped_only_below_the_threshold(spark, nulls, kept):
    df = spark.range(100).select(F.when(F.col("id") >= nulls, 1).alias("label"))
    assert cleaning.drop_rare_nulls(df, "label").count() == kept


def test_relative_prices(log):
    regular_events = [
        make_event(product_id=i, price=price)
        for i, price in enumerate([1.0, 2.0, 3.0, 10.0])
    ]
    singleton_event = make_event(product_id=4, category_id=8)
    outlier_events = [
        make_event(product_id=10 + i, category_id=9, price=1e6 if i == 4 else 1.0)
        for i in range(5)
    ]
    prices = dict(
        collect_sorted_tuples(
            funnel.Catalogue(
                log(*regular_events, singleton_event, *outlier_events)
            ).prices,
            "product_id",
            "relative_price",
        )
    )
    assert [prices[product_id] for product_id in (0, 1, 2, 3, 4, 14)] == [
        -0.5,
        0,
        0.5,
        4,
        0,
        5,
    ]


def test_smoothing_prior_weight_decreases_with_sample_size(spark):
    products = spark.createDataFrame(
        [(1, 7, 0, 0, 3), (2, 7, 2, 0, 1), (3, 7, 1000, 0, 500)],
        "product_id long, category_id long, views long, carts long, purchases long",
    )
    priors = spark.createDataFrame(
        [(7, 0.02, 0.1, 0.3)], ["category_id", *funnel.RATES]
    )
    rates = collect_sorted_tuples(
        funnel.smooth_product_rates(products, priors), "product_id", "purchase_per_view"
    )
    assert [rate for _, rate in rates] == pytest.approx([0.02, 0.02096, 0.5])


def test_shared_session_produces_one_order_per_buyer(log):
    events = log(
        make_event("purchase", 29),
        make_event("purchase", 29.5, price=None),
        make_event("purchase", 29, user_id=2),
        make_event("purchase", 31),
        make_event("purchase", 5, user_session=None),
    )
    result = orders.session_orders(events, date(2019, 11, 1))
    assert collect_sorted_tuples(
        result, "user_id", "quantity", "money_spent", "last_purchase"
    ) == [(1, 2, 10, 1.5), (2, 1, 10, 2)]


def test_tied_metrics_get_equal_rfm_scores(spark):
    buyers = spark.createDataFrame(
        [(user_id, float(user_id), 1, 5.0) for user_id in range(6)],
        ["user_id", *rfm.METRICS],
    )
    assert collect_sorted_tuples(
        rfm.assign_quintile_segments(buyers), "user_id", "rfm_score", "segment"
    ) == [
        (0, "511", "new customers"),
        (1, "511", "new customers"),
        (2, "411", "promising"),
        (3, "311", "about to sleep"),
        (4, "211", "hibernating"),
        (5, "111", "hibernating"),
    ]


def test_every_pair_of_scores_has_exactly_one_segment():
    score_pairs = [
        (r, f)
        for (min_r, max_r), (min_f, max_f) in rfm.SEGMENTS.values()
        for r in range(min_r, max_r + 1)
        for f in range(min_f, max_f + 1)
    ]
    assert sorted(score_pairs) == [(r, f) for r in range(1, 6) for f in range(1, 6)]


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = spark.createDataFrame(
        [(step * 7 / 100, 3) for step in range(51)], "money double, constant long"
    )
    bins = collect_sorted_tuples(
        profiling.histograms(df, {"money": 100, "constant": 1}, 50),
        "metric",
        "bin",
        "count",
    )
    assert bins == [
        ("constant", 0, 51),
        *[("money", bin_index, 1) for bin_index in range(49)],
        ("money", 49, 2),
    ]


@parametrize_shops("large", "awkward", "no")
def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    estimates = dict(exploration.approx_cardinalities(spark, data_dir).collect())
    assert len(estimates) == 6
    for column, estimate in estimates.items():
        exact = query_pandas(
            data_dir, f"SELECT count(DISTINCT {column}) FROM shop_events"
        ).iat[0, 0]
        assert estimate == pytest.approx(exact, rel=0.03)


@parametrize_shops("large", "awkward")
def test_approx_price_quartiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices = query_pandas(data_dir, features_sql.PRODUCT_RELATIVE_PRICE).groupby(
        "category_id"
    )["price"]
    result = features.approx_category_price_quartiles(spark, data_dir).collect()
    assert {
        row["category_id"]: row["products"] for row in result
    } == prices.size().to_dict()
    for category, size, *quartiles in result:
        sorted_prices = sorted(prices.get_group(category))
        for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = [
                rank
                for rank, price in enumerate(sorted_prices, 1)
                if abs(price - value) < 1e-9
            ]
            assert (
                min(abs(rank - probability * size) for rank in ranks) <= 1 + size / 1000
            )


@parametrize_shops("large", "awkward")
def test_approx_rfm_cut_points_are_within_rank_error(spark, data_dir):
    buyers = query_pandas(data_dir, segments_sql.RFM_QUINTILE_SEGMENTS)
    cut_points = segments.approx_rfm_cut_points(spark, data_dir).collect()
    assert len(cut_points) == 12
    for metric, percentile, size, cut_point in cut_points:
        assert size == len(buyers)
        assert (buyers[metric] < cut_point - 1e-9).sum() <= (
            percentile / 100 + 0.001
        ) * size + 1
        assert (buyers[metric] <= cut_point + 1e-9).sum() >= (
            percentile / 100 - 0.001
        ) * size - 1


def test_approx_rfm_cut_points_are_null_without_buyers(spark, no_data):
    cut_points = to_pandas(segments.approx_rfm_cut_points(spark, no_data))
    assert len(cut_points) == 12
    assert cut_points["cut"].isna().all()
    assert not cut_points["buyers"].any()
