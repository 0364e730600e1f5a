"""Warehouse backends: Parquet folders, the output of the star schema stream, or a SQL database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple, Protocol
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import days_between, timestamp_literal
from tillwise.operators.ranking import get_first_per_group
from tillwise.sources.folders import Folder, materialize
from tillwise.sources.schemas import CAMPAIGN_RENAMES, TABLE_SCHEMAS
from tillwise.sources.tables import SchemaMismatchError, read_table

SEGMENTATION_TABLE = "segmentation"
WAREHOUSE_COLUMN_RENAMES = {
    output_name: source_name for source_name, output_name in CAMPAIGN_RENAMES.items()
}

# Maps each warehouse table to its folder in the stream's output.
_STREAM_TABLE_NAMES = {
    "transaction_fact": "transaction",
    "campaign_fact": "campaign",
    "customer_dimension": "customer",
    "time_dimension": "time",
}


class Warehouse(Protocol):
    """The source and sink interface required by the segmentation job."""

    def read(self, table: str, condition: Column | str = "true") -> DataFrame:
        """Read the declared columns of a star schema table, filtered by ``condition``."""

    def segmentation_columns(self) -> list[str]:
        """Return the segmentation table's column names, or an empty list if it does not exist yet."""

    def append_segmentation(self, df: DataFrame, study_date: date) -> bool:
        """Append rows atomically. If the study date is already loaded, write nothing and return False."""

    def segmentation(self, study_date: date) -> DataFrame:
        """Read the segmentation rows for a study date."""


class StarTables(NamedTuple):
    """The four star schema tables needed to reconstruct events, including any duplicates they were loaded with."""

    transactions: DataFrame
    campaigns: DataFrame
    customers: DataFrame
    hours: DataFrame

    @classmethod
    def read(
        cls, warehouse: Warehouse, transaction_filter: Column | str = "true"
    ) -> StarTables:
        """Read all four tables from a warehouse, applying ``transaction_filter`` to the transactions."""
        other_tables = map(
            warehouse.read, ("campaign_fact", "customer_dimension", "time_dimension")
        )
        return cls(
            warehouse.read("transaction_fact", transaction_filter), *other_tables
        )


def open_warehouse(
    spark: SparkSession,
    location: str,
    properties: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Open the warehouse at a folder path or ``jdbc:`` URL. See ``SqlWarehouse`` for the other arguments."""
    if str(location).startswith("jdbc:"):
        return SqlWarehouse(spark, location, dict(properties or {}), table_names or {})
    folder = Folder(spark, str(location))
    return (
        StreamedWarehouse(folder)
        if (folder / _STREAM_TABLE_NAMES["transaction_fact"]).exists()
        else FolderWarehouse(folder)
    )


def spellings(
    columns: Sequence[str], target_columns: Sequence[str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Map each of ``columns`` to its name in the target table. ``target_columns`` is empty for a new table.

    Tries the name in ``overrides``, then the column's own name, then the warehouse's spelling, ignoring case and
    underscores. Raises ``SchemaMismatchError`` if a column has no match in the target table.
    """
    if not target_columns:
        return {column: overrides.get(column, column) for column in columns}
    target_lookup = {_normalize_name(name): name for name in target_columns}
    mapping = {}
    for column in columns:
        candidates = map(
            _normalize_name,
            filter(
                None,
                [overrides.get(column), column, WAREHOUSE_COLUMN_RENAMES.get(column)],
            ),
        )
        mapping[column] = next(
            (target_lookup[key] for key in candidates if key in target_lookup), None
        )
    if missing := [column for column, name in mapping.items() if name is None]:
        raise SchemaMismatchError(
            f"the target has no column for {', '.join(missing)}; name it in column_names"
        )
    return mapping


@dataclass(frozen=True)
class FolderWarehouse:
    """A ``Warehouse`` of Parquet tables in one folder. The segmentation table is partitioned by study date."""

    folder: Folder

    def read(self, table: str, condition: Column | str = "true") -> DataFrame:
        """Read the table with its declared schema."""
        return read_table(self.folder.spark, self.folder.path, table).where(condition)

    def segmentation_columns(self) -> list[str]:
        """Return the stored column names. The table must be partitioned by study date to allow atomic appends."""
        table = self.folder / SEGMENTATION_TABLE
        if (
            not table.exists()
            or not self.folder.spark.read.schema("any int")
            .parquet(table.path)
            .inputFiles()
        ):
            return []
        existing_df = self.folder.spark.read.parquet(table.path)
        if not all("/study_date=" in file for file in existing_df.inputFiles()):
            raise SchemaMismatchError(f"{table.path} must be partitioned by study_date")
        return existing_df.columns

    def append_segmentation(self, df: DataFrame, study_date: date) -> bool:
        """Atomically write the rows as the partition for a study date."""
        return self._partition(study_date).publish(
            lambda staging: df.write.parquet(staging.path)
        )

    def segmentation(self, study_date: date) -> DataFrame:
        """Read the partition for a study date."""
        return self.folder.spark.read.parquet(self._partition(study_date).path)

    def _partition(self, study_date: date) -> Folder:
        return self.folder / SEGMENTATION_TABLE / f"study_date={study_date}"


class StreamedWarehouse(FolderWarehouse):
    """A ``Warehouse`` backed by the output of the star schema stream, whose tables have one row per message."""

    def read(self, table: str, condition: Column | str = "true") -> DataFrame:
        """Read a table, deriving customer load order from event order and keeping the first row per dimension hour."""
        df = self.folder.spark.read.parquet(
            (self.folder / _STREAM_TABLE_NAMES[table]).path
        )
        if table == "customer_dimension":
            df = df.withColumn("load_id", F.struct("event_time", "msg_offset"))
        if table == "time_dimension":
            df = materialize(get_first_per_group(df, ["time_id"], ["msg_offset"]))
        return df.select(
            *[CAMPAIGN_RENAMES.get(column, column) for column in TABLE_SCHEMAS[table]]
        ).where(condition)


@dataclass(frozen=True)
class SqlWarehouse:
    """A JDBC-backed ``Warehouse`` that reads and writes over at most ``connections`` concurrent connections.

    ``table_names`` maps logical table names to their database names where the two differ.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, table: str, condition: Column | str = "true") -> DataFrame:
        """Read the table range-partitioned on its first column, and materialize it to scan the database only once."""
        name = self._name(table)
        schema = TABLE_SCHEMAS[table]
        partition_column = next(iter(schema))
        bounds = (
            self._hex_edges()
            if schema[partition_column] == "string"
            else self._numeric_edges(name, partition_column)
        )
        df = self._read_ranges(name, partition_column, bounds)
        typed_df = df.select(
            *[
                F.col(column).cast(data_type).alias(column)
                for column, data_type in schema.items()
            ]
        )
        return materialize(
            typed_df.withColumnsRenamed(CAMPAIGN_RENAMES).where(condition)
        )

    def segmentation_columns(self) -> list[str]:
        """Fetch the column names from the database. Like Spark, treat a table that cannot be queried as missing."""
        with self._connection() as connection:
            statement = f"SELECT * FROM {self._name(SEGMENTATION_TABLE)} WHERE 1 = 0"
            try:
                metadata = (
                    connection.createStatement().executeQuery(statement).getMetaData()
                )
            except Py4JJavaError:
                return []
            return [
                metadata.getColumnLabel(index + 1)
                for index in range(metadata.getColumnCount())
            ]

    def append_segmentation(self, df: DataFrame, study_date: date) -> bool:
        """Write to a staging table in parallel, then insert into the target in a single statement.

        Spark commits per task, so a direct append could leave a partial write, or duplicates from a retried task.
        The input rows are distinct, so any duplicates in the staging table come from retries and are dropped.
        """
        target_table = self._name(SEGMENTATION_TABLE)
        staging_table = f"{target_table}_{uuid4().hex[:12]}"
        if not self.segmentation_columns():
            empty_df = df.withColumn("study_date", F.lit(study_date)).limit(0)
            empty_df.write.jdbc(self.url, target_table, "error", self.properties)
        output_df = df.withColumns(
            dict.fromkeys(
                _find_matching_columns(self.segmentation_columns(), "study_date"),
                F.lit(study_date),
            )
        )
        if not self.segmentation(study_date).isEmpty():
            return False

        output_df.limit(0).write.jdbc(self.url, staging_table, "error", self.properties)
        try:
            output_df.write.option("numPartitions", self.connections).jdbc(
                self.url, staging_table, "append", self.properties
            )
            staged_count = self._query(
                f"SELECT COUNT(*) AS staged FROM {staging_table}"
            )[0]
            select = "SELECT DISTINCT" if staged_count > df.count() else "SELECT"
            columns = self._quoted(*output_df.columns)
            with self._connection() as connection:
                insert_sql = f"INSERT INTO {target_table} ({columns}) {select} {columns} FROM {staging_table}"
                connection.createStatement().executeUpdate(insert_sql)
        finally:
            with self._connection() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )
        return True

    def segmentation(self, study_date: date) -> DataFrame:
        """Read the rows for a study date, range-partitioned on the customer id or else the first integer column.

        The filter is pushed down to the database. If the table has no study date column, the date is inferred from
        each order's timestamp and recency.
        """
        name = self._name(SEGMENTATION_TABLE)
        int_columns = [
            column
            for column, dtype in self._read_ranges(name, "", []).dtypes
            if dtype in ("int", "bigint")
        ]
        partition_column = self._quoted(
            (_find_matching_columns(int_columns, "customer_id") or int_columns)[0]
        )
        df = self._read_ranges(
            name, partition_column, self._numeric_edges(name, partition_column)
        )
        if date_columns := _find_matching_columns(df.columns, "study_date"):
            return df.where(F.col(date_columns[0]) == study_date).drop(*date_columns)
        order_time_column, recency_column = spellings(
            ["date_order", "last_purchase"], df.columns, {}
        ).values()
        diff_days = days_between(
            F.col(order_time_column).cast("timestamp_ntz"),
            timestamp_literal(study_date),
        ) - F.col(recency_column)
        return df.where(F.abs(diff_days) < 0.5)

    def _read_ranges(
        self, table: str, key: str, bounds: Sequence[int | str]
    ) -> DataFrame:
        lower = ["1 = 1", *[f"{key} >= {bound}" for bound in bounds]]
        upper = [f"{key} < {bound}" for bound in bounds]
        predicates = [
            f"{start} AND {end}"
            for start, end in zip(lower, [*upper, "1 = 1"], strict=True)
        ]
        if bounds:
            predicates[0] += f" OR {key} IS NULL"
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _quoted(self, *columns: str) -> str:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(f"{quote}{column}{quote}" for column in columns)

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def _hex_edges(self) -> list[str]:
        """Return evenly spaced partition bounds for hexadecimal ids."""
        return [
            f"'{index * 0x10000 // self.connections:04x}'"
            for index in range(1, self.connections)
        ]

    def _numeric_edges(self, table: str, key: str) -> list[int]:
        key_range = self._query(
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        min_key, max_key = (bound or 0 for bound in key_range)
        return sorted(
            {
                min_key + index * (max_key - min_key) // self.connections
                for index in range(1, self.connections)
            }
        )

    def _query(self, statement: str) -> Row:
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self.properties
        ).first()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _normalize_name(name: str) -> str:
    return name.lower().replace("_", "")


def _find_matching_columns(columns: Sequence[str], name: str) -> list[str]:
    return [
        column for column in columns if _normalize_name(column) == _normalize_name(name)
    ]
