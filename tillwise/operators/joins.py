"""Lookup joins for DataFrames with heavily skewed join keys."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.evaluation import unique_column_name
from tillwise.functions.vectors import array_literal
from tillwise.sources.folders import materialize

BROADCAST_ROWS_SETTING = "spark.tillwise.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Number of most frequent keys considered for salting. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Salt buckets hash to arbitrary partitions. About this many buckets per partition keeps the load balanced.
SALT_BUCKETS_PER_PARTITION = 32


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    at_most: float = math.inf,
    costly: bool = False,
) -> DataFrame:
    """Perform a skew-resistant inner, left or left-semi join against a lookup table.

    ``lookup_df`` should be narrow, with few rows per key. It is counted first, so it should also be stored or
    materialized. A small lookup is broadcast. Otherwise, a bounded sketch finds the hot keys in ``df``. Each is
    salted across tasks in proportion to its frequency, and its lookup rows are replicated for each salt value.

    Three optional hints avoid extra passes:

    - ``keys_like``: a DataFrame that is cheaper to scan and has the same hot keys as ``df``
    - ``at_most``: a known upper bound on the row count of ``lookup_df``
    - ``costly``: materialize ``df`` to avoid recomputing it after the sketch
    """
    broadcast_limit = get_broadcast_row_limit(df.sparkSession)
    if at_most <= broadcast_limit or lookup_df.count() <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return join_salted(
        materialize(df) if costly else df, lookup_df, join_key, how, keys_like=keys_like
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted join against a lookup table known to be too large to broadcast. See ``join_lookup``."""
    salt_column = unique_column_name(df, "salt")
    num_salts = _salts_per_key(df if keys_like is None else keys_like, join_key)
    # Salting by input partition ID also spreads out exact duplicate rows.
    salted_df = df.withColumn(salt_column, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, salt_column], how).drop(salt_column)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast, to avoid shuffling all of it in a later join."""
    broadcast_limit = get_broadcast_row_limit(df.sparkSession)
    if (
        keys_df.count() > broadcast_limit
        and (keys_df := keys_df.distinct()).count() > broadcast_limit
    ):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def _salts_per_key(df: DataFrame, join_key: str) -> Column:
    """Return the salt bucket count per key, sized so each bucket is a small fraction of a shuffle partition."""
    key_hash = F.xxhash64(join_key)
    total, top_keys = df.agg(
        F.count("*"), F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS))
    ).first()
    num_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_salts = {
        key: math.ceil(num_buckets * freq / total)
        for key, freq in top_keys
        if num_buckets * freq > total
    }
    if not hot_key_salts:
        return F.lit(1)
    salt_count_map = F.map_from_arrays(
        *map(array_literal, np.array(list(hot_key_salts.items())).T)
    )
    return F.when(
        key_hash.isin(list(hot_key_salts)), salt_count_map[key_hash]
    ).otherwise(1)
