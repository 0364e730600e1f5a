"""Streaming sources and message sinks. Every source starts from its earliest data and limits micro-batch size."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import product
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import hash_bucket
from tillwise.functions.times import from_epoch_micros
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillwise.sources.tables import create_dataframe, table_path

# Maximum micro-batch input per cluster core.
BATCH_BYTES_PER_CORE = 32 * 2**20
BATCH_MESSAGES_PER_CORE = 250_000

# A Kafka ``msg_offset`` packs the offset into this many low bits and the partition into the remaining high bits.
OFFSET_BITS = 48

_FILE_SCHEMA = {"path": "string", "length": "bigint"}


def read_folder_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, recursively."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # By default Spark ignores files over a week older than the newest one, which could skip restored files.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table in place as a stream."""
    # A file stream rejects the path of a single file, but accepts a glob pattern that matches it.
    return read_folder_stream(
        spark, table_path(data_dir, f"{{{name}}}"), to_ddl(TABLE_SCHEMAS[name])
    )


@dataclass(frozen=True)
class TableReplay:
    """Replays a Parquet table as a stream in several ``parts``, to simulate restarts and model updates.

    ``rows`` is a projection of the table. Each run ingests only files that no earlier run in ``folder`` has ingested,
    and fails if an ingested file has since been replaced. Rows are range-partitioned by the numeric ``order`` column
    if one is given, and hash-partitioned otherwise.
    """

    rows: DataFrame
    folder: Folder
    parts: int
    order: str | None = None

    def stream(self) -> DataFrame:
        """Return a stream of the rows released so far and those released later."""
        return read_folder_stream(
            self.folder.spark,
            (self.folder / "arrived").create().path,
            self.rows.schema.toDDL(),
        )

    def arrivals(self) -> Iterator[None]:
        """Release one part per iteration: first those pending from an interrupted run, then those from new files."""
        pending = self.folder / "waiting"
        released = (self.folder / "arrived").create()
        self._take_new_files(pending)
        for load, part in product(pending.numbers("load"), range(self.parts)):
            staged = pending / f"load={load}" / "rows"
            # The last iteration also releases any extra parts staged by a run with a higher part count.
            ready_parts = [
                number
                for number in staged.numbers("part")
                if number == part or part == self.parts - 1
            ]
            for number in ready_parts:
                (staged / f"part={number}").rename(
                    released / f"load-{load}-part-{number}"
                )
            if (released / f"load-{load}-part-{part}").publish(
                self._write_empty_part
            ) or ready_parts:
                yield

    def _write_empty_part(self, staging: Folder) -> None:
        self.rows.limit(0).write.parquet(staging.path)

    def _take_new_files(self, pending: Folder) -> None:
        spark = self.folder.spark
        manifests = [
            f"{pending.path}/load={load}/files" for load in pending.numbers("load")
        ]
        ingested_sizes = dict(
            spark.read.schema(to_ddl(_FILE_SCHEMA)).parquet(*manifests).collect()
        )
        source_files = (
            spark.read.load([*map(unquote, self.rows.inputFiles())], "binaryFile")
            .select(*_FILE_SCHEMA)
            .collect()
        )
        if changed_paths := [
            path
            for path, length in source_files
            if ingested_sizes.get(path, length) != length
        ]:
            raise ValueError(
                f"{changed_paths[0]} has changed since it was played back; new rows must come in new files"
            )
        new_files = [
            file for file in source_files if file["path"] not in ingested_sizes
        ]
        if manifests and not new_files:
            return
        new_df = spark.read.schema(self.rows.schema).parquet(
            *[file["path"] for file in new_files]
        )

        def write(staging: Folder) -> None:
            new_df.withColumn("part", self._part(new_df)).write.partitionBy(
                "part"
            ).parquet((staging / "rows").path)
            create_dataframe(spark, new_files, _FILE_SCHEMA).write.parquet(
                (staging / "files").path
            )

        pending.next("load").publish(write)

    def _part(self, df: DataFrame) -> Column:
        if self.order is None:
            return hash_bucket(self.parts, 0, *df.columns)
        bounds = df.approxQuantile(
            self.order, [part / self.parts for part in range(self.parts)], 0.001
        )[1:]
        return sum(
            ((F.col(self.order) > bound).cast("int") for bound in bounds), F.lit(0)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic used as a change message source or as a sink. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset, using the ``change_messages`` schema."""
        reader_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE
            * spark.sparkContext.defaultParallelism,
            **self.options,
        }
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**reader_options).load()
        )

    def send(self, messages: DataFrame) -> None:
        """Write each ``body`` to the topic, keyed by ``msg_offset``, with at-least-once delivery."""
        records = messages.select(
            F.col("msg_offset").cast("string").alias("key"),
            F.col("body").alias("value"),
        )
        writer_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**writer_options).save()


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to change messages, with an offset that is unique across partitions."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
        ).alias("msg_offset"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("sent_at"),
        F.col("value").cast("string").alias("body"),
    )
