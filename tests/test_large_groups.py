"""Test that joins, row numbers and quantiles remain exact and distributed across tasks under key skew."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tillwise.operators import quantiles, ranking
from tillwise.operators.joins import join_lookup


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles keep many partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(0, 30_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("doubled")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, lookup, nothing_broadcast, how):
    assert_same_rows(
        join_lookup(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(
    skewed, lookup, nothing_broadcast, uncoalesced
):
    def get_max_partition_fraction(joined):
        by_partition = joined.select(
            F.spark_partition_id().alias("task"), "doubled"
        ).groupBy("task")
        return (
            max(
                row[1]
                for row in by_partition.agg(F.count("*"), F.max("doubled")).collect()
            )
            / 30_000
        )

    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(join_lookup(skewed, lookup, "key", "left")) < 1 / 5
    )


def test_only_a_small_lookup_is_broadcast(skewed, lookup, request):
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(skewed, lookup, "key"))
    request.getfixturevalue("nothing_broadcast")
    assert "Broadcast" not in get_physical_plan(join_lookup(skewed, lookup, "key"))


def test_rank_large_groups_matches_row_number_across_partitions(spark, uncoalesced):
    df = spark.range(5000).select(
        "id", F.greatest(F.col("id") % 40, F.lit(25)).alias("owner")
    )
    order_by = [(F.col("id") % 7).desc(), "id"]
    expected = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("owner").orderBy(*order_by))
    )
    assert_same_rows(ranking.rank_large_groups(df, ["owner"], order_by), expected)


@pytest.mark.parametrize("more", [0, 2000])
def test_codes_follow_code_point_order_across_partitions(spark, uncoalesced, more):
    names = ["b", "B", "", "b ", "\U0001f600", "～", "é", "b", *map(str, range(more))]
    codes = ranking.sorted_codes(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "name",
        "code",
    )
    assert collect_sorted_tuples(codes) == [
        (name, code) for code, name in enumerate(sorted(set(names)))
    ]


def test_first_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "1, Partial" in get_physical_plan(
        ranking.get_first_per_group(skewed, ["key"], [F.rand(0)])
    )


@pytest.fixture(scope="module")
def samples():
    """Return sample groups above and below the size threshold for quantile bracketing."""
    rng = np.random.default_rng(3)
    threshold = quantiles.FULL_SORT_THRESHOLD
    return {
        "smooth": rng.lognormal(3, 2, 4 * threshold + 1),
        "mostly tied": rng.geometric(0.55, 2 * threshold).astype(float),
        "two halves": np.repeat([-1.0, 1e12], threshold),
        "constant": np.full(threshold + 1, 7.0),
        "few": np.array([10.0, 2.0, 3.0, 1.0]),
        "single": np.array([5.0]),
    }


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    pdf = pd.concat(
        pd.DataFrame({"name": name, "x": values}) for name, values in samples.items()
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(9)


@pytest.mark.parametrize("parts", [4, 5])
def test_interpolated_quantiles_match_numpy(samples, sample_rows, parts):
    result = quantiles.compute_interpolated_quantiles(
        sample_rows, "name", "x", parts
    ).collect()
    assert {row["name"]: row["size"] for row in result} == {
        name: len(values) for name, values in samples.items()
    }
    for name, _, cut_points in result:
        assert cut_points == pytest.approx(
            np.quantile(samples[name], np.arange(1, parts) / parts), rel=1e-12
        )


def test_discrete_quantiles_match_nearest_rank_values(samples, sample_rows):
    for name, size, cut_points in quantiles.compute_discrete_quantiles(
        sample_rows, "name", "x", 4
    ).collect():
        sorted_values = np.sort(samples[name])
        assert cut_points == [
            sorted_values[math.ceil(size * quartile / 4) - 1] for quartile in (1, 2, 3)
        ]


def test_quantiles_are_exact_when_brackets_span_partitions(
    samples, sample_rows, uncoalesced, monkeypatch
):
    monkeypatch.setattr(quantiles, "SORTED_BY_ONE_TASK", 100)
    result = quantiles.compute_interpolated_quantiles(sample_rows, "name", "x", 4)
    assert "_slice" in get_physical_plan(result)
    assert {
        name: (size, cut_points) for name, size, cut_points in result.collect()
    } == {
        name: (
            len(values),
            pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12),
        )
        for name, values in samples.items()
    }


def test_raises_when_quantile_is_outside_bracket(sample_rows, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 10)
    with pytest.raises(SparkRuntimeException, match="outside the bracket"):
        quantiles.compute_discrete_quantiles(sample_rows, "name", "x", 4).collect()
