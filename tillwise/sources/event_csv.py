"""Read monthly CSV event logs line by line, quarantine malformed records and load the valid ones."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.evaluation import with_column_evaluated_once
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import get_first_per_group, rank_large_groups
from tillwise.sources.folders import Folder, materialize
from tillwise.sources.schemas import EVENT_SCHEMA, TABLE_SCHEMAS, to_ddl
from tillwise.sources.tables import read_table

REQUIRED_COLUMNS = ("event_time", "event_type", "product_id", "user_id")

# A field is either quoted, with inner quotes doubled, or contains no commas or quotes.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_CSV_HEADER_PATTERN = (
    r"\A\uFEFF?" + ",".join(f'(?:{name}|"{name}")' for name in EVENT_SCHEMA) + r"\z"
)

# Valid format for each type. Spark's casts alone would also accept whitespace, exponents, NaN and partial dates.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z",
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(?:\d+\.?\d*+|\.\d+)\z",
}

_ACCEPTED_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    **EVENT_SCHEMA,
    "event_date": "date",
}
_REJECTED_SCHEMA = {**TABLE_SCHEMAS["event_file_lines"], "reason": "string"}
_FINGERPRINT_COLUMNS = ["file_name", "lines", "checksum"]
_LINE_ORDER_COLUMNS = ["block", "line_id"]
# Location of each load's source file manifest. Table readers skip paths that start with an underscore.
_SOURCE_FILES_PATH = "_sources/files"


class SourceFileChangedError(ValueError):
    """Raised when previously loaded lines of a source file have changed."""


@dataclass
class LogLines:
    """The raw ``lines`` of a set of log files. ``block``, then ``line_id``, defines the order within a file."""

    lines: DataFrame

    @cached_property
    def files(self) -> DataFrame:
        """The line count (``lines``), ``checksum`` and ``last_line_id`` of each ``file_name``."""
        return materialize(_summarize_files(self.lines))

    def fingerprint(self) -> str:
        """Return a hash that changes whenever a file is added, removed or modified."""
        (combined_hash,) = self.files.agg(
            F.bit_xor(F.xxhash64(*_FINGERPRINT_COLUMNS))
        ).first()
        return f"{(combined_hash or 0) % 2**64:016x}"


def read_logs(
    spark: SparkSession, data_dir: str, csv_files: str | None = None, first_id: int = 0
) -> LogLines:
    """Read the ``event_file_lines`` table or, if given, ``csv_files`` with line ids starting at ``first_id``."""
    if csv_files:
        return LogLines(read_file_lines(spark, csv_files, first_id))
    return LogLines(
        read_table(spark, data_dir, "event_file_lines").withColumn(
            "block", F.lit(0).cast("long")
        )
    )


def read_file_lines(
    spark: SparkSession, csv_files: str, first_id: int = 0
) -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``line_text`` and ``block``. Ids are unique within one read."""
    return spark.read.text(csv_files).select(
        (first_id + F.monotonically_increasing_id()).alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def read_events(spark: SparkSession, csv_files: str) -> DataFrame:
    """Read valid, typed events from CSV logs for ad hoc analysis, without loading them into an archive."""
    return get_accepted_events(parse_lines(read_file_lines(spark, csv_files))).select(
        *EVENT_SCHEMA
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, parse the rest as CSV records and add the typed columns of the event schema.

    ``reason`` is null for a valid line. For a malformed line it names the first failed check, in this order:
    ``field_count``, ``missing_value``, ``bad_time``, ``bad_number``.
    """
    line = F.col("line_text")
    split_df = with_column_evaluated_once(
        lines.where(~line.rlike(_CSV_HEADER_PATTERN)), "fields", _split_csv_fields(line)
    )
    typed_df = split_df.withColumns(
        {column: _cast_field(column) for column in EVENT_SCHEMA}
    )

    def is_unparseable(column: str) -> Column:
        return _get_field_text(column).isNotNull() & F.isnull(column)

    numeric_columns = [
        column
        for column, data_type in EVENT_SCHEMA.items()
        if data_type in ("bigint", "double")
    ]
    reason = (
        F.when(~F.array_size("fields").eqNullSafe(len(EVENT_SCHEMA)), "field_count")
        .when(
            F.greatest(
                *[_get_field_text(column).isNull() for column in REQUIRED_COLUMNS]
            ),
            "missing_value",
        )
        .when(is_unparseable("event_time"), "bad_time")
        .when(F.greatest(*map(is_unparseable, numeric_columns)), "bad_number")
    )
    return typed_df.withColumn("reason", reason).drop("fields")


def parse_once(lines: DataFrame, keep: Column | None = None) -> DataFrame:
    """Run ``parse_lines`` and materialize the result for reuse.

    Valid lines get a null ``line_text`` and are filtered by ``keep``, if given. Malformed lines are always retained.
    """
    is_malformed = F.isnotnull("reason")
    parsed_df = parse_lines(lines).withColumn(
        "line_text", F.when(is_malformed, F.col("line_text"))
    )
    return materialize(
        parsed_df if keep is None else parsed_df.where(is_malformed | keep)
    )


def get_accepted_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid events with their source file, line id and ``event_date``."""
    events = parsed_df.where(F.isnull("reason")).withColumn(
        "event_date", F.col("event_time").cast("date")
    )
    return events.select(*_ACCEPTED_SCHEMA)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their rejection ``reason``."""
    return parsed_df.where(F.isnotnull("reason")).select(*_REJECTED_SCHEMA)


@dataclass(frozen=True)
class EventArchive:
    """Two tables loaded from CSV logs: ``events``, partitioned by date, and ``quarantine`` for malformed lines.

    Each table skips lines it has already loaded, and atomically adds new files and lines appended to known files.
    Loads are therefore idempotent, even after a failure between the two writes. Raises ``SourceFileChangedError``
    if previously loaded lines have changed. Concurrent loads are not supported.
    """

    folder: Folder

    def open_logs(self, data_dir: str, csv_files: str | None = None) -> LogLines:
        """Call ``read_logs``, assigning line ids that do not collide with those of earlier loads."""
        loaded_files = self._held_files("quarantine") if csv_files else None
        last_id = (
            None
            if loaded_files is None
            else loaded_files.agg(F.max("last_line_id")).first()[0]
        )
        return read_logs(
            self.folder.spark,
            data_dir,
            csv_files,
            0 if last_id is None else last_id + 1,
        )

    def load(self, logs: LogLines) -> None:
        """Parse the new lines once and append them to both tables, starting with the quarantine."""
        parsed_df = parse_once(self._not_yet_in("events", logs, logs.lines))
        self.set_aside(logs, parsed_df)
        # Rebalance to avoid small files while still splitting any date that is too large for one task.
        self._add(
            "events",
            logs,
            get_accepted_events(parsed_df).hint("rebalance", "event_date"),
            "event_date",
        )

    def set_aside(self, logs: LogLines, parsed_df: DataFrame) -> None:
        """Append the new malformed lines in ``parsed_df`` to the quarantine table."""
        self._add(
            "quarantine",
            logs,
            get_rejected_lines(self._not_yet_in("quarantine", logs, parsed_df)),
        )

    def events(self) -> DataFrame:
        """Return all loaded events. Filter on ``event_date`` for partition pruning."""
        return self._read("events", _ACCEPTED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines."""
        return self._read("quarantine", _REJECTED_SCHEMA)

    def _add(
        self, table: str, logs: LogLines, df: DataFrame, *partition_by: str
    ) -> None:
        def write(staging: Folder) -> None:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            logs.files.write.parquet((staging / _SOURCE_FILES_PATH).path)

        (self.folder / table).next("load").publish(write)

    def _held_files(self, table: str) -> DataFrame | None:
        """Return the latest ``LogLines.files`` entry per file loaded into the table, or None before the first load."""
        folder = self.folder / table
        if not (
            manifests := [
                f"{folder.path}/load={number}/{_SOURCE_FILES_PATH}"
                for number in folder.numbers("load")
            ]
        ):
            return None
        latest_first = [F.desc("lines"), F.desc("last_line_id")]
        return get_first_per_group(
            folder.spark.read.parquet(*manifests), ["file_name"], latest_first
        )

    def _not_yet_in(self, table: str, logs: LogLines, df: DataFrame) -> DataFrame:
        """Filter ``df``, which holds lines from ``logs``, to those past their file's high-water mark in the table."""
        if (loaded_files := self._held_files(table)) is None:
            return df
        loaded_files = loaded_files.select(*_FINGERPRINT_COLUMNS).join(
            logs.files.select("file_name"), "file_name"
        )
        unchanged_files = materialize(
            loaded_files.join(logs.files, _FINGERPRINT_COLUMNS, "left_semi")
        )
        df = df.join(unchanged_files, "file_name", "left_anti")
        if (
            modified_files := materialize(
                loaded_files.join(unchanged_files, "file_name", "left_anti")
            )
        ).isEmpty():
            return df

        ranked_df = rank_large_groups(
            join_lookup(logs.lines, modified_files, "file_name"),
            ["file_name"],
            _LINE_ORDER_COLUMNS,
        )
        if mismatch := modified_files.join(
            _summarize_files(ranked_df.where("position <= lines")),
            _FINGERPRINT_COLUMNS,
            "left_anti",
        ).first():
            raise SourceFileChangedError(
                f"{mismatch['file_name']} has changed other than by new lines at its end"
            )
        high_water_marks = materialize(
            ranked_df.where("position = lines").select(
                "file_name", F.struct(*_LINE_ORDER_COLUMNS).alias("end")
            )
        )
        is_new = F.isnull("end") | (F.struct(*_LINE_ORDER_COLUMNS) > F.col("end"))
        return (
            join_lookup(df, high_water_marks, "file_name", "left")
            .where(is_new)
            .drop("end")
        )

    def _read(self, table: str, schema: dict[str, str]) -> DataFrame:
        return (
            self.folder.spark.read.schema(to_ddl(schema))
            .parquet((self.folder / table).create().path)
            .select(*schema)
        )


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, or null if its quoting is malformed.

    ``from_csv`` would silently pad short lines, accept unclosed quotes and drop NUL characters.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})")
    )

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def _get_field_text(column: str) -> Column:
    return F.nullif(F.get("fields", list(EVENT_SCHEMA).index(column)), F.lit(""))


def _cast_field(column: str) -> Column:
    """Cast a field to its declared type, returning null if it is empty or unparseable."""
    text = _get_field_text(column)
    data_type = EVENT_SCHEMA[column]
    if data_type == "string":
        return text
    normalized = (
        F.replace(text, F.lit(" UTC")) if data_type == "timestamp_ntz" else text
    )
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), normalized.try_cast(data_type))


def _summarize_files(lines: DataFrame) -> DataFrame:
    checksum = F.sum(F.hash("line_text").cast("long")).alias("checksum")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), checksum, F.max("line_id").alias("last_line_id")
    )
