"""Read source tables with their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import CAMPAIGN_RENAMES, TABLE_SCHEMAS, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing a declared column or stores it with a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS`` from Parquet."""
    df = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
    return df.withColumnsRenamed(CAMPAIGN_RENAMES)


def read_csv_export(
    spark: SparkSession, paths: str | list[str], name: str
) -> DataFrame:
    """Read a table in ``schemas.TABLE_SCHEMAS`` from clean CSV files with one header, such as the marketing export.

    Columns are matched by name, regardless of case and order; an unnamed first column becomes ``row_index``.
    A value of the wrong type fails the job. For raw event logs, see ``event_csv``.
    """
    raw_df = spark.read.csv(
        paths, header=True, escape='"', mode="FAILFAST"
    ).withColumnRenamed("_c0", "row_index")
    # Integer columns that contain nulls are exported as floats (1.0), so they must be cast via decimal.
    intermediate_types = {"int": "decimal(38,0)", "bigint": "decimal(38,0)"}
    typed_columns = [
        raw_df[column]
        .cast(intermediate_types.get(data_type, data_type))
        .cast(data_type)
        .alias(column)
        for column, data_type in TABLE_SCHEMAS[name].items()
    ]
    return raw_df.select(*typed_columns).withColumnsRenamed(CAMPAIGN_RENAMES)


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, csv_files: str | None = None
) -> DataFrame:
    """Read a job's main input from ``data_dir`` or ``csv_files`` and validate it against its declared schema.

    ``read_table`` alone would read a missing column as all null.
    """
    if csv_files is not None:
        return read_csv_export(spark, csv_files, name)
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in TABLE_SCHEMAS[name].items()
        if actual_types.get(column)
        not in (expected_type, expected_type.removesuffix("_ntz"))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, name)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames, such as several months of logs, by column name. Duplicates are preserved."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a typed DataFrame from a few Python rows, such as search results or a list of user ids."""
    arrow_table = pa.table(
        list(zip(*rows, strict=True)) or [[]] * len(schema), names=list(schema)
    )
    return spark.createDataFrame(arrow_table, to_ddl(schema))
