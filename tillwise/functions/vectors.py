"""Double-precision arithmetic on array columns."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, returning a zero vector if the divisor is 0."""
    return F.transform(
        vector,
        lambda x: F.coalesce(F.try_divide(x.cast("double"), divisor), F.lit(0.0)),
    )


def array_literal(numbers: np.ndarray) -> Column:
    """Convert a vector or matrix to a single array literal.

    The values are passed to the generated code as data, so a loop that changes only the values compiles its query once.
    """
    sql_type = "bigint" if np.issubdtype(numbers.dtype, np.integer) else "double"
    return F.from_json(
        F.lit(json.dumps(numbers.tolist())),
        "array<" * numbers.ndim + sql_type + ">" * numbers.ndim,
    )
