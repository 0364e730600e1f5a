"""Top-N selection, row numbering, running totals and shares of a total."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.vectors import array_literal
from tillwise.sources.folders import materialize

SortOrder = Sequence[Column | str]


def get_top_rows(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked in ``position``. Each task emits only its local top ``n``."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def rank_small_groups(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` within groups of bounded size, such as a user's candidates."""
    return rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def get_top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``position``.

    Groups can be any size: for ``n`` under 1,000, Spark applies the per-group limit before the shuffle.
    """
    return rank_small_groups(rows, group_cols, order).where(F.col("position") <= n)


def get_first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return get_top_per_group(rows, group_cols, order, 1).drop("position")


def rank_large_groups(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based, 64-bit ``position`` within non-null groups of any size. ``order`` must break all ties.

    Range partitioning splits large groups across partitions. A row's position is its rank within its partition
    plus its group's row count in earlier partitions, so no task has to hold an entire group.
    """
    sorted_df, partition_stats = _range_partition_and_sort(rows, group_cols, order)
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (cumulative_rows - F.col("last_place")).alias("_shift")
    )
    position = F.col("_place") + F.col("_shift")
    return sorted_df.join(offsets, [*group_cols, "_slice"]).select(
        *rows.columns, position.alias("position")
    )


def with_running_total(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Add the per-group running sum (``so_far``) and ``total`` of ``column``, partitioned as in ``rank_large_groups``."""
    sorted_df, _ = _range_partition_and_sort(rows, group_cols, order)
    partition_sum = F.sum(column)
    group_window = Window.partitionBy(*group_cols)
    offsets = sorted_df.groupBy(*group_cols, "_slice").agg(
        (
            F.sum(partition_sum).over(group_window.orderBy("_slice")) - partition_sum
        ).alias("_shift"),
        F.sum(partition_sum).over(group_window).alias("total"),
    )
    running_total = F.col("_shift") + partition_sum.over(
        Window.partitionBy(*group_cols, "_slice").orderBy("_place")
    )
    return sorted_df.join(offsets, [*group_cols, "_slice"]).select(
        *rows.columns, running_total.alias("so_far"), "total"
    )


def sorted_codes(rows: DataFrame, column: str, code: str) -> DataFrame:
    """Build a materialized lookup table mapping distinct ``column`` values to 0-based codes in ascending order."""
    sorted_df, partition_stats = _range_partition_and_sort(
        rows.select(column).distinct(), [], [column]
    )
    # With no grouping columns there is only one offset per partition, so the offsets fit in an array literal.
    partition_ids, row_counts, last_row_ids = (
        np.array(sorted(partition_stats.collect()), dtype=np.int64).reshape(-1, 3).T
    )
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = row_counts.cumsum() - 1 - last_row_ids
    return sorted_df.select(
        column,
        (F.col("_place") + array_literal(offsets)[F.col("_slice")])
        .cast("int")
        .alias(code),
    )


def share_of_total(counts: DataFrame, column: str) -> Column:
    """Return ``column`` as a fraction of its sum over ``counts``."""
    return F.col(column) / counts.agg(F.sum(column)).scalar()


def _range_partition_and_sort(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted rows, and the row count and last row id per group and partition.

    The rows gain a partition id (``_slice``) and a row id (``_place``) that is consecutive within each partition.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*group_cols, *order).withColumns(id_columns))
    partition_aggs = F.count("*").alias("rows"), F.max("_place").alias("last_place")
    return sorted_df, sorted_df.groupBy(*group_cols, "_slice").agg(*partition_aggs)
