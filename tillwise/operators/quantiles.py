"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` buffers an entire group in memory. This module first brackets each quantile with a sketch,
then reduces values outside the brackets to counts before the shuffle. Only a few thousandths of the group need
sorting, and their ranks remain exact. If that subset is still large, the sort is distributed across tasks.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.vectors import array_literal
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import with_running_total
from tillwise.sources.folders import materialize

SKETCH_ACCURACY = 10_000
# Bracket half-width as a fraction of the group size: three times the sketch's rank error.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
# Maximum number of values to sort in full, without bracketing.
FULL_SORT_THRESHOLD = 20_000
# Approximate maximum number of bracketed values per group to sort in a single task.
SORTED_BY_ONE_TASK = 1_000_000


def compute_discrete_quantiles(
    rows: DataFrame, group_col: str, value: str, parts: int
) -> DataFrame:
    """Return each group's ``size`` n and ``cuts``, the values at ranks ceil(n/parts), ceil(2n/parts) and so on.

    ``rows`` is scanned up to three times, so it should be a stored or materialized table.
    """
    quantiles = [
        _value_at_rank(F.expr(f"({part} * size + {parts - 1}) div {parts}"))
        for part in range(1, parts)
    ]
    return _compute_group_quantiles(rows, group_col, value, quantiles)


def compute_interpolated_quantiles(
    rows: DataFrame, group_col: str, value: str, parts: int
) -> DataFrame:
    """Like ``compute_discrete_quantiles``, but interpolate linearly at 0-based positions (n - 1)/parts and so on."""
    quantiles = []
    for part in range(1, parts):
        lower_index = F.expr(f"({part} * (size - 1)) div {parts}")
        fraction = (part * (F.col("size") - 1)) % parts / parts
        lower = _value_at_rank(lower_index + 1)
        upper = _value_at_rank(lower_index + 1 + F.ceil(fraction))
        quantiles.append(lower + fraction * (upper - lower))
    return _compute_group_quantiles(rows, group_col, value, quantiles)


def approx_quantiles(value: str, parts: int) -> Column:
    """Aggregate to an array of approximate quantiles: input values with rank error at most n/``SKETCH_ACCURACY``."""
    return F.percentile_approx(
        value, array_literal(np.arange(1, parts) / parts), SKETCH_ACCURACY
    )


def _compute_group_quantiles(
    rows: DataFrame, group_col: str, value: str, quantiles: list[Column]
) -> DataFrame:
    values = rows.select(group_col, F.col(value).cast("double").alias("value")).dropna()
    if (row_count := values.count()) <= FULL_SORT_THRESHOLD:
        bucketed = values.withColumn("zone", F.lit(0))
    else:
        bucketed = _nullify_outside_brackets(values, group_col, len(quantiles) + 1)
    value_counts = bucketed.groupBy(group_col, "zone", "value").agg(
        F.count("*").alias("copies")
    )
    if 2 * BRACKET_MARGIN * len(quantiles) * row_count > SORTED_BY_ONE_TASK:
        value_counts = with_running_total(
            value_counts, [group_col], ["zone", "value"], "copies"
        )
    else:
        group_window = Window.partitionBy(group_col)
        count_sum = F.sum("copies")
        ordered_window = group_window.orderBy("zone", "value")
        value_counts = value_counts.withColumns(
            {
                "so_far": count_sum.over(ordered_window),
                "total": count_sum.over(group_window),
            }
        )
    ranked = value_counts.withColumnsRenamed({"so_far": "last_rank", "total": "size"})
    return ranked.groupBy(group_col, "size").agg(F.array(*quantiles).alias("cuts"))


def _nullify_outside_brackets(
    values: DataFrame, group_col: str, parts: int
) -> DataFrame:
    """Add ``zone``, the index of the interval between bracket edges, and set values outside all brackets to null."""
    fractions = [
        part / parts + sign * BRACKET_MARGIN
        for part in range(1, parts)
        for sign in (-1, 1)
    ]
    sketch = F.when(
        F.count("*") > FULL_SORT_THRESHOLD,
        F.percentile_approx("value", fractions, SKETCH_ACCURACY),
    )
    brackets = materialize(values.groupBy(group_col).agg(sketch.alias("edges")))

    value, edges = F.col("value"), F.col("edges")
    lower_crossings = sum(
        (value >= edges[index]).cast("int") for index in range(0, len(fractions), 2)
    )
    upper_crossings = sum(
        (value > edges[index]).cast("int") for index in range(1, len(fractions), 2)
    )
    return join_lookup(values, brackets, group_col).select(
        group_col,
        (lower_crossings + upper_crossings).alias("zone"),
        F.when(edges.isNull() | (lower_crossings > upper_crossings), value).alias(
            "value"
        ),
    )


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression that selects the value at 1-based ``rank`` from a group's value counts."""
    contains_rank = (rank <= F.col("last_rank")) & (
        rank > F.col("last_rank") - F.col("copies")
    )
    bracket_error = F.raise_error(
        "a quantile lies outside the bracket that the sketch gave for it"
    )
    return F.coalesce(F.max(F.when(contains_rank, F.col("value"))), bracket_error)
