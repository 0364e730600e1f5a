"""Helpers for naming temporary columns and avoiding repeated expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating ``expr`` in downstream filters.

    Predicate pushdown would inline an expensive expression, such as a parse, into every filter condition.
    Exploding a single-element array prevents this, because Spark does not push those filters through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the caller's columns in ``df``."""
    name = f"_{base_name}"
    return (
        unique_column_name(df, name)
        if name.lower() in map(str.lower, df.columns)
        else name
    )
