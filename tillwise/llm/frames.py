"""Helpers that connect DataFrames to the vectorised array code running inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwise.functions.evaluation import unique_column_name
from tillwise.llm.arrays import SLICE_BYTES, iter_runs, iter_slices
from tillwise.operators.joins import get_broadcast_row_limit, join_salted
from tillwise.sources.schemas import to_ddl

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
NARROW_ROW_BYTES = 64

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, which takes hundreds of megabytes for full texts at
    Spark's default batch size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    output_schema: Mapping[str, str],
    compute_fn: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``compute_fn`` to bounded slices of ``input_col``.

    Existing columns with the same names are replaced. Only ``input_col`` is sent to Python, and only once,
    regardless of how the new columns are used downstream.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(to_ddl(output_schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch_slice), list(output_schema)
                )
        # Release unused Arrow memory, since the worker is reused and its next task may not need it.
        pa.default_memory_pool().release_unused()

    return df.select(
        *columns_except(df, output_schema), F.inline(F.array(compute_udf(input_col)))
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the materialized ``lookup_df`` where its first column equals ``join_key``, adding its other columns.

    Existing columns with the same names are replaced. The lookup table's row count and byte size are measured first:
    a small table is broadcast, and a large one is joined with salting on hot keys.
    """
    key_col = unique_column_name(df, f"{lookup_df.columns[0]}_key")
    keyed_df = df.select(
        *columns_except(df, lookup_df.columns[1:]), join_key.alias(key_col)
    )
    lookup_df = lookup_df.withColumnRenamed(lookup_df.columns[0], key_col)
    if _count_equivalent_narrow_rows(lookup_df) <= get_broadcast_row_limit(
        df.sparkSession
    ):
        return keyed_df.join(F.broadcast(lookup_df), key_col, how).drop(key_col)
    return join_salted(keyed_df, lookup_df, key_col, how).drop(key_col)


def filter_by_computed(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    condition: Column,
    input_cols: list[str],
) -> DataFrame:
    """Apply ``transform``, filter on ``condition`` and return only the original columns.

    Columns other than ``input_cols`` are temporarily renamed so that ``transform`` cannot overwrite them.
    """
    input_names = {name.lower() for name in input_cols}
    aliases = [
        (
            name
            if name.lower() in input_names
            else unique_column_name(df, f"carried_{index}")
        )
        for index, name in enumerate(df.columns)
    ]
    return (
        transform(df.toDF(*aliases)).where(condition).select(*aliases).toDF(*df.columns)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast the plain-data ``args`` and return a getter that lazily calls ``factory`` with them inside tasks.

    Each Python worker builds the value once and caches it for as long as it receives tasks that use it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a stream of batches sorted by the integer column ``key_col``, holding at most one batch in memory."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, end in iter_runs(keys):
                yield keys[start], batch[start:end]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def _count_equivalent_narrow_rows(df: DataFrame) -> float:
    """Estimate table size as the row count plus one row per ``NARROW_ROW_BYTES`` of non-numeric data."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    byte_sizes = [
        F.sum(F.octet_length(F.col(name).cast("string"))) for name in non_numeric_cols
    ]
    row_count, *byte_sizes = df.agg(F.count("*"), *byte_sizes).first()
    return row_count + sum(filter(None, byte_sizes)) / NARROW_ROW_BYTES
