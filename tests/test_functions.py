"""Test column expressions against Python's arithmetic and datetime results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tillwise.functions import events, numbers, times


def values(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_weeks_start_on_sunday(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(16 * 366)]
    assert values(spark, "date", days, times.sunday_week) == [
        f"{day:%U}" for day in days
    ]


def test_timestamp_formatting_matches_python_including_dst_gap(spark):
    micros = [0, -1, 1552185000000000, 1552185000500000, 1572744600000010]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=value) for value in micros
    ]
    iso_strings = values(
        spark, "long", micros, lambda x: times.to_iso_string(times.from_epoch_micros(x))
    )
    hour_ids = values(
        spark, "long", micros, lambda x: times.hour_id(times.from_epoch_micros(x))
    )
    assert iso_strings == [timestamp.isoformat() for timestamp in timestamps]
    assert hour_ids == [int(f"{timestamp:%Y%m%d%H}") for timestamp in timestamps]


def test_days_between_returns_fractional_24_hour_days(spark):
    starts = [datetime(2019, 11, 29, 12), datetime(2019, 11, 1), datetime(2019, 12, 2)]
    end = times.timestamp_literal(date(2019, 12, 1))
    assert values(
        spark, "timestamp_ntz", starts, lambda x: times.days_between(x, end)
    ) == [1.5, 30.0, -1.0]


def test_money_sum_is_exact(spark):
    amounts = spark.createDataFrame(
        [(1, 0.1), (1, 0.2), (2, 0.3), (2, None), (3, None)], "buyer int, amount double"
    )
    assert collect_sorted_tuples(
        amounts.groupBy("buyer").agg(numbers.money_sum(F.col("amount")))
    ) == [(1, 0.3), (2, 0.3), (3, 0.0)]


def test_clamp_preserves_null(spark):
    assert values(
        spark, "double", [-9.0, 1.0, 9.0, None], lambda x: numbers.clamp(x, -5, 5)
    ) == [-5, 1, 5, None]


def test_holdout_matches_fraction_and_is_independent_of_partitioning(spark):
    is_holdout = numbers.held_out(0.2, 0, "id")
    holdout_rows = collect_sorted_tuples(spark.range(20_000).where(is_holdout))
    assert len(holdout_rows) == pytest.approx(4000, rel=0.05)
    assert holdout_rows == collect_sorted_tuples(
        spark.range(20_000).repartition(5).where(is_holdout)
    )


def test_folds_are_independent_of_the_holdout(spark):
    folds = (
        spark.range(50_000)
        .where(numbers.held_out(0.2, 0, "id"))
        .groupBy(numbers.hash_bucket(5, 0, "id"))
        .count()
    )
    assert [size for _, size in folds.collect()] == pytest.approx([2000] * 5, rel=0.1)


def test_price_ranges(spark):
    ranges = values(
        spark, "double", [-1.0, 0.0, 499.99, 500.0, 1000.0], events.price_range
    )
    assert ranges == ["high", "low", "low", "medium", "high"]


def test_category_levels(spark):
    def extract_levels(code):
        return F.array(*[events.category_level(code, level) for level in range(3)])

    assert values(spark, "string", ["a.b", "", "a..c.d"], extract_levels) == [
        ["a", "b", "Other"],
        ["", "Other", "Other"],
        ["a", "", "c"],
    ]
