"""Orchestration of the shop's streaming services."""

import logging
import time
from contextlib import suppress
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.events import PRICE_BANDS
from tillwise.operators.recommend.serving import ServingTable
from tillwise.sources.folders import Folder
from tillwise.sources.streams import KafkaTopic
from tillwise.sources.tables import union_all
from tillwise.streaming.dashboards import (
    ProductUserFeed,
    RecommendationFeed,
    TransactionFeed,
)
from tillwise.streaming.receivers import Receiver
from tillwise.streaming.recommendations import LiveRecommendations, Retraining
from tillwise.streaming.service import MicroBatchService
from tillwise.streaming.star import StarSchemaLoader

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 0.2


class LiveServices:
    """Runs the star schema loader, live recommendations, two dashboard feeds and optional ``retraining``.

    The product-user feed also runs if ``product_user_receiver`` is provided.
    Each service is a streaming query with its own checkpoint, so one that fails or lags does not block the others.
    ``failures`` maps the name of each failed service to its error message.
    """

    def __init__(
        self,
        folder: Folder,
        serving_table: ServingTable,
        *,
        transaction_receiver: Receiver | None = None,
        recommendation_receiver: Receiver | None = None,
        recommendation_topic: KafkaTopic | None = None,
        product_user_receiver: Receiver | None = None,
        retraining: Retraining | None = None,
        price_bands: tuple[float, float, float] = PRICE_BANDS,
    ) -> None:
        self.folder = folder
        self.star = StarSchemaLoader(folder / "star", price_bands=price_bands)
        self.recommendations = LiveRecommendations(
            folder / "recommendations", serving_table, recommendation_topic
        )
        self.transaction_feed = TransactionFeed(
            folder / "transaction_feed", transaction_receiver
        )
        self.recommendation_feed = RecommendationFeed(
            folder / "recommendation_feed", recommendation_receiver
        )
        self.failures: dict[str, str] = {}
        self._on_changes: dict[str, MicroBatchService] = {
            "star": self.star,
            "recommendations": self.recommendations,
            "transaction_feed": self.transaction_feed,
            **({"retraining": retraining} if retraining else {}),
        }
        if product_user_receiver:
            self._on_changes["product_user_feed"] = ProductUserFeed(
                folder / "product_user_feed", product_user_receiver
            )
        self._running: dict[str, StreamingQuery] = {}

    def start(self, changes_df: DataFrame, interval: str) -> None:
        """Start all services from their checkpoints with the given trigger ``interval``."""
        self._start_on_changes(changes_df, interval)
        self._start_recommendation_feed(interval)

    def watch(self, until: Event | None = None) -> None:
        """Poll the queries and report failures until all have terminated or the ``until`` event is set."""
        until = until or Event()
        while self._running and not until.is_set():
            time.sleep(POLL_INTERVAL_SECONDS)
            for name, query in list(self._running.items()):
                if not query.isActive:
                    self._note_end(name)

    def wait_until_idle(self) -> None:
        """Block until every running service has processed all available input."""
        for query in list(self._running.values()):
            with suppress(StreamingQueryException):
                query.processAllAvailable()

    def stop(self) -> None:
        """Stop all services immediately. In-flight batches are replayed on restart."""
        for name, query in list(self._running.items()):
            if query.isActive:
                self._running.pop(name, None)
                query.stop()
            else:
                self._note_end(name)

    def catch_up(self, changes_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self._start_on_changes(changes_df, interval=None)
        self.watch()
        self._start_recommendation_feed(interval=None)
        self.watch()

    def output_counts(self) -> DataFrame:
        """Return the record count, distinct source message count and highest offset for each output."""
        outputs = {
            **{name: table.read() for name, table in self.star.tables.items()},
            "recommendations": self.recommendations.messages.read(),
            "recommendation_feed": self.recommendation_feed.delivered(),
            "transaction_feed": self.transaction_feed.delivered(),
        }
        count_dfs = [
            df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("records"),
                F.count_distinct("msg_offset").alias("messages"),
                F.max("msg_offset").alias("last_offset"),
            )
            for name, df in outputs.items()
        ]
        return union_all(*count_dfs)

    def _start_on_changes(self, changes_df: DataFrame, interval: str | None) -> None:
        for name, service in self._on_changes.items():
            self._start(name, service, changes_df, interval)

    def _start_recommendation_feed(self, interval: str | None) -> None:
        self._start(
            "recommendation_feed",
            self.recommendation_feed,
            self.recommendations.output_stream(),
            interval,
        )

    def _start(
        self,
        name: str,
        service: MicroBatchService,
        stream_df: DataFrame,
        interval: str | None,
    ) -> None:
        try:
            self._running[name] = service.start(stream_df, interval)
        except Exception as error:
            self._report(name, error)

    def _note_end(self, name: str) -> None:
        query = self._running.pop(name, None)
        if query and query.exception():
            self._report(name, query.exception())

    def _report(self, name: str, error: Exception) -> None:
        log.error("service %s has failed; the others go on", name)
        self.failures[name] = str(error)
        self.folder.report(f"failure_of_{name}", {"service": name, "error": str(error)})
