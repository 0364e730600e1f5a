"""Streaming services that push rows to dashboards with at-least-once delivery."""

import time
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import star
from tillwise.operators.recommend.serving import numbered_entries
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.messages import decode_recommendations
from tillwise.sources.schemas import PAYLOAD_SCHEMA, to_ddl
from tillwise.streaming.receivers import Delivery, FolderReceiver, Receiver
from tillwise.streaming.service import DeduplicatingService
from tillwise.streaming.tables import AppendTable

_FAILURE_SCHEMA = pa.schema(
    {"offsets": pa.list_(pa.int64()), "body": pa.string(), "error": pa.string()}
)


@dataclass(frozen=True)
class DeliveryPolicy:
    """Maximum rows per delivery, immediate retry settings and the redelivery interval in micro-batches."""

    rows: int = 10_000
    attempts: int = 3
    first_pause_seconds: float = 0.5
    retry_every_batches: int = 10


DEFAULT_POLICY = DeliveryPolicy()


class DashboardFeed(DeduplicatingService):
    """Base class for feeds that send rows from Spark tasks as JSON arrays, by default to the ``inbox`` folder.

    A delivery that exhausts its retries does not block the stream. It is recorded in ``failures`` with its
    payload and retried on every startup and every few batches until it succeeds.
    """

    # Output column types, and aliases for the columns that the dashboard names differently.
    columns: ClassVar[Mapping[str, str]]
    spellings: ClassVar[Mapping[str, str]]

    def __init__(
        self,
        folder: Folder,
        receiver: Receiver | None = None,
        policy: DeliveryPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(folder)
        self.failures = AppendTable(folder / "failures")
        self.inbox = (folder / "inbox").create()
        self._receiver = receiver or FolderReceiver(self.inbox.uri)
        self._policy = policy
        self._retries = folder / "retries"
        self._attempts = max(self._retries.numbers("attempt"), default=0)

    @abstractmethod
    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return the rows to deliver, with ``msg_offset`` and the feed's ``columns``."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Retry failed deliveries from previous runs, then start the streaming query."""
        self.retry_failed()
        return super().start(stream_df, interval)

    def handle(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Deliver the batch's rows and record any failures."""
        receiver, policy = self._receiver, self._policy

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _deliver_with_retries(
                _build_deliveries(batches, policy.rows), receiver, policy
            )

        row_struct = F.struct(
            *[
                F.col(column).alias(self.spellings.get(column, column))
                for column in self.columns
            ]
        )
        json_df = self.rows(decoded_df).select(
            "msg_offset", F.to_json(row_struct, {"ignoreNullFields": "false"})
        )
        self.failures.append(
            json_df.mapInArrow(send_partition, from_arrow_schema(_FAILURE_SCHEMA)),
            batch_id,
        )
        if (batch_id + 1) % policy.retry_every_batches == 0:
            self.retry_failed()

    def outstanding(self) -> DataFrame:
        """Return the failed deliveries that have not yet been retried successfully."""
        folders = [
            self.failures.folder / f"batch={batch_id}"
            for batch_id in self._batches_since_retry()
        ]
        if self._attempts:
            folders.append(self._last_retry.latest("through"))
        return self.folder.spark.read.schema(
            from_arrow_schema(_FAILURE_SCHEMA)
        ).parquet(*[folder.path for folder in folders])

    def retry_failed(self) -> None:
        """Resend the ``outstanding`` deliveries up to the latest batch and persist those that still fail."""
        latest_batch_id = self._batches_since_retry().stop - 1
        if latest_batch_id < 0:
            return
        receiver, policy = self._receiver, self._policy

        def resend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            deliveries = (
                Delivery(row["offsets"], row["body"])
                for batch in batches
                for row in batch.to_pylist()
            )
            return _deliver_with_retries(deliveries, receiver, policy)

        failed_df = self.outstanding().mapInArrow(
            resend_partition, from_arrow_schema(_FAILURE_SCHEMA)
        )
        attempt_dir = self._retries / f"attempt={self._attempts + 1}"
        attempt_dir.publish(
            lambda staging_dir: failed_df.write.parquet(
                (staging_dir / f"through={latest_batch_id}").path
            )
        )
        self._attempts += 1

    def delivered(self) -> DataFrame:
        """Return the deduplicated rows delivered to ``inbox``."""
        field_types = {
            self.spellings.get(column, column): data_type
            for column, data_type in self.columns.items()
        }
        schema = f"offsets array<bigint>, rows array<struct<{to_ddl(field_types)}>>"
        exploded_df = self.folder.spark.read.json(self.inbox.path, schema).select(
            F.inline(F.arrays_zip("offsets", "rows"))
        )
        return (
            exploded_df.select("offsets", "rows.*")
            .toDF("msg_offset", *self.columns)
            .distinct()
        )

    @property
    def _last_retry(self) -> Folder:
        return self._retries / f"attempt={self._attempts}"

    def _batches_since_retry(self) -> range:
        """Return the batch IDs since the last retry. IDs are contiguous, so probing avoids a full directory listing."""
        first_id = self._last_retry.numbers("through")[0] + 1 if self._attempts else 0
        return range(
            first_id,
            next(
                n
                for n in count(first_id)
                if not (self.failures.folder / f"batch={n}").exists()
            ),
        )


class TransactionFeed(DashboardFeed):
    """Feed of all fields of each change message. Messages without parseable timestamps are quarantined."""

    columns: ClassVar = {
        **PAYLOAD_SCHEMA,
        "event_time": "string",
        "start_date": "string",
    }
    spellings: ClassVar = {
        "first_name": "first_Name",
        "last_name": "last_Name",
        "email": "Email",
        "phone_number": "phone_Number",
        "country": "Country",
        "city": "City",
        "gender": "Gender",
        "age": "Age",
    }

    @property
    def unreadable(self) -> AppendTable:
        """The table of quarantined messages."""
        return AppendTable(self.folder / "unreadable")

    def needs_body(self) -> Column:
        """Return a predicate matching messages without parseable timestamps."""
        return star.is_undated()

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return the payloads with timestamps formatted as strings."""
        return star.transaction_feed_rows(decoded_df)

    def handle(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Deliver messages with parseable timestamps and quarantine the rest."""
        deliver = super().handle
        invalid_df = star.undated_messages(decoded_df)
        tasks = [
            lambda: deliver(decoded_df, batch_id),
            lambda: self.unreadable.append(invalid_df, batch_id),
        ]
        run_concurrently(decoded_df.sparkSession, tasks)


class ProductUserFeed(DashboardFeed):
    """Feed of the product ID and user ID of each change message."""

    fields = ("product_id", "user_id")
    columns: ClassVar = {"product_id": "bigint", "user_id": "bigint"}
    spellings: ClassVar = {"product_id": "productID", "user_id": "userID"}

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return one product-user pair for each message that has a payload."""
        return star.product_user_feed_rows(decoded_df)


class RecommendationFeed(DashboardFeed):
    """Feed of recommendation messages, exploded into one numbered row per product."""

    columns: ClassVar = {
        "product_id": "bigint",
        "user_id": "bigint",
        "seq": "int",
        "ratings": "double",
    }
    spellings: ClassVar = {"seq": "Seq"}

    def decode(self, messages_df: DataFrame) -> DataFrame:
        """Parse the bodies as recommendation messages."""
        return decode_recommendations(messages_df)

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Explode each recommendation list into rows with a sequence number."""
        return numbered_entries(decoded_df, "seq").withColumnRenamed(
            "rating", "ratings"
        )


def _build_deliveries(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[Delivery]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            offsets, json_rows = (
                column.to_pylist() for column in batch.slice(start, max_rows).columns
            )
            yield Delivery(offsets, f"[{','.join(json_rows)}]")


def _deliver_with_retries(
    deliveries: Iterable[Delivery], receiver: Receiver, policy: DeliveryPolicy
) -> Iterator[pa.RecordBatch]:
    """Send each delivery to the receiver, retrying with exponential backoff, and yield those that fail every attempt."""
    for delivery in deliveries:
        for attempt in range(1, policy.attempts + 1):
            try:
                receiver(delivery)
                break
            except Exception as error:
                if attempt < policy.attempts:
                    time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
                else:
                    yield pa.RecordBatch.from_pylist(
                        [{**delivery._asdict(), "error": repr(error)}], _FAILURE_SCHEMA
                    )
