"""Monetary sums, ratios and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100


def money_sum(amount: Column) -> Column:
    """Sum amounts exactly to the cent, regardless of row order. Nulls count as 0.

    Whole cents are summed as doubles, which is exact up to 2^53 cents and cheaper than decimals.
    """
    return (
        F.coalesce(F.sum(F.rint(amount * CENTS_PER_UNIT)), F.lit(0.0)) / CENTS_PER_UNIT
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, treating a denominator of 0 as 1."""
    return numerator / F.greatest(denominator, F.lit(1))


def rounded_sort_key(score: Column) -> Column:
    """Return a sort key that compares scores to nine decimals, so floating-point noise cannot reorder ties."""
    return F.rint(score * 1e9)


def hash_bucket(num_buckets: int, seed: int, *keys: str) -> Column:
    """Hash the seed and keys uniformly into ``range(num_buckets)``, independent of row order and task retries."""
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(num_buckets), *keys), F.lit(num_buckets)
    ).cast("int")


def held_out(fraction: float, seed: int, *keys: str) -> Column:
    """Return a predicate that selects a deterministic, pseudo-random ``fraction`` of keys as the holdout set."""
    num_buckets = 1_000_000
    return hash_bucket(num_buckets, seed, *keys) < round(fraction * num_buckets)
