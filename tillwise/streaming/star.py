"""Services that load the star schema from the change stream."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import PRICE_BANDS
from tillwise.operators import star
from tillwise.operators.ranking import get_first_per_group
from tillwise.operators.warehouse import get_latest_customers, deduplicate_facts
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.messages import decode_changes
from tillwise.streaming.service import DeduplicatingService, MicroBatchService
from tillwise.streaming.tables import AppendTable, MergedTable

FACTS = ("transaction", "campaign")
DIMENSIONS = ("product", "customer", "time")
REJECTS = "rejects"


class StarSchemaLoader(DeduplicatingService):
    """Appends one row per accepted message to each of its ``outputs`` and quarantines all other messages.

    The warehouse jobs use its folder as their source (see ``sources.warehouse.StreamedWarehouse``).
    """

    def __init__(
        self,
        folder: Folder,
        outputs: Sequence[str] = (*FACTS, *DIMENSIONS),
        price_bands: tuple[float, float, float] = PRICE_BANDS,
    ) -> None:
        super().__init__(folder)
        self.tables = {name: AppendTable(folder / name) for name in (*outputs, REJECTS)}
        builders = {
            "transaction": star.transaction_rows,
            "campaign": star.campaign_rows,
            "product": partial(star.product_rows, bands=price_bands),
            "customer": star.customer_rows,
            "time": star.time_rows,
        }
        self._builders = {name: builders[name] for name in outputs}

    def seed_facts(self, transactions_df: DataFrame, campaigns_df: DataFrame) -> None:
        """Seed both fact tables with warehouse rows, deduplicated by transaction and with a null ``msg_offset``."""
        null_offset = F.lit(None).cast("long").alias("msg_offset")
        seed_tasks = [
            partial(
                self.tables[name].seed, deduplicate_facts(df).select(null_offset, "*")
            )
            for name, df in zip(FACTS, (transactions_df, campaigns_df), strict=True)
        ]
        run_concurrently(self.folder.spark, seed_tasks)

    def seed_dimensions(self, customers_df: DataFrame, hours_df: DataFrame) -> None:
        """Seed the warehouse's latest customers, which any message supersedes, and its time rows, which never change."""
        null_offset = F.lit(None).cast("long")
        null_time = F.lit(None).cast("timestamp_ntz")
        seed_df = get_latest_customers(customers_df).select(
            null_offset.alias("msg_offset"), null_time.alias("event_time"), "*"
        )
        self.tables["customer"].seed(seed_df)
        self.tables["time"].seed(hours_df.select(null_offset.alias("msg_offset"), "*"))

    def needs_body(self) -> Column:
        """Return a predicate matching the messages to quarantine."""
        return star.is_rejected()

    def handle(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write all tables concurrently. A replay writes only to the tables that are missing this batch."""
        events_df = star.accepted_events(decoded_df)

        def append_to_table(name: str) -> None:
            df = (
                star.rejected_messages(decoded_df)
                if name == REJECTS
                else self._builders[name](events_df)
            )
            self.tables[name].append(df, batch_id)

        run_concurrently(
            decoded_df.sparkSession,
            [partial(append_to_table, name) for name in self.tables],
        )


class DimensionUpsert(MicroBatchService):
    """Upserts the latest row per ``key`` by event time, breaking ties by highest offset.

    Duplicate and out-of-order messages do not affect the result, so processed offsets are not tracked.
    """

    def __init__(
        self, folder: Folder, key: str, build_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(folder)
        latest_first = [F.desc_nulls_last("event_time"), F.desc("msg_offset")]
        self._build = build_rows
        self._table = MergedTable(
            folder / "dimension",
            lambda df: get_first_per_group(df, [key], latest_first),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's accepted messages into the dimension."""
        self._table.merge(
            self._build(star.accepted_events(decode_changes(batch_df))), batch_id
        )

    def seed(self, existing_df: DataFrame) -> None:
        """Seed the dimension with one existing row per key. Any message for that key supersedes it."""
        null_cols = {
            "msg_offset": F.lit(None).cast("long"),
            "event_time": F.lit(None).cast("timestamp_ntz"),
        }
        self._table.seed(existing_df.withColumns(null_cols))

    def read(self) -> DataFrame:
        """Return the current dimension rows."""
        return self._table.read().drop("msg_offset", "event_time")


def create_product_upsert(
    folder: Folder, price_bands: tuple[float, float, float] = PRICE_BANDS
) -> DimensionUpsert:
    """Create the upsert service for the product dimension, which starts empty."""
    return DimensionUpsert(
        folder, "product_id", partial(star.product_rows, bands=price_bands)
    )


def create_customer_upsert(folder: Folder, existing_df: DataFrame) -> DimensionUpsert:
    """Create the upsert service for the customer dimension, seeded with each customer's latest warehouse row."""
    service = DimensionUpsert(folder, "customer_id", star.customer_rows)
    service.seed(get_latest_customers(existing_df))
    return service


class TimeDimensionUpsert(MicroBatchService):
    """Inserts new hours from accepted messages into the time dimension. Existing rows are never updated."""

    def __init__(self, folder: Folder, existing_df: DataFrame) -> None:
        super().__init__(folder)
        self._table = MergedTable(
            folder / "dimension",
            lambda df: get_first_per_group(df, ["time_id"], ["streamed"]),
        )
        self._table.seed(existing_df.withColumn("streamed", F.lit(False)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's hours into the dimension."""
        hours_df = star.time_rows(star.accepted_events(decode_changes(batch_df))).drop(
            "msg_offset"
        )
        self._table.merge(hours_df.withColumn("streamed", F.lit(True)), batch_id)

    def read(self) -> DataFrame:
        """Return the current dimension rows."""
        return self._table.read().drop("streamed")
