"""Base classes for streaming services, providing checkpointing and message deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import cached, run_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.messages import decode_changes
from tillwise.sources.schemas import PAYLOAD_SCHEMA
from tillwise.sources.streams import OFFSET_BITS
from tillwise.streaming.tables import MergedTable


class MicroBatchService(ABC):
    """Processes a stream in micro-batches. On restart, an unfinished batch is replayed with the same batch ID."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval``, or if omitted, process available input and stop."""
        writer = stream_df.writeStream.foreachBatch(self.process)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._position().path).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available input, blocking until done."""
        self.start(stream_df).awaitTermination()

    def _position(self) -> Folder:
        """Return the checkpoint directory.

        Stopping while Spark writes its first offset log entry leaves a temporary file that makes Spark reject the
        directory on every restart. No batch has started at that point, so a new subdirectory is used instead.
        """
        checkpoint_dir = self.folder / "position"
        while (files := checkpoint_dir.names("{offsets,commits,state}/*")) and all(
            ".tmp" in name for name in files
        ):
            checkpoint_dir /= "anew"
        return checkpoint_dir


class DeduplicatingService(MicroBatchService):
    """Deduplicates messages by ``msg_offset``, regardless of how often or how late they are redelivered.

    No watermark can bound these duplicates, and ``dropDuplicates`` without one would keep a state row per message
    and shuffle all copies of a message to one task. Processed offsets are instead stored as a bitmap, 64 per row.
    """

    fields: Sequence[str] = tuple(PAYLOAD_SCHEMA)

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._ledger = MergedTable(folder / "offsets", _merge_bitmaps)

    def decode(self, messages_df: DataFrame) -> DataFrame:
        """Parse the message bodies. By default, decode them as change messages and extract ``fields``."""
        return decode_changes(messages_df, self.fields).withColumn(
            "body", F.when(self.needs_body(), F.col("body"))
        )

    def needs_body(self) -> Column:
        """Return a predicate for messages that retain their raw ``body`` for quarantine. It is nulled for the rest."""
        return F.lit(False)

    @abstractmethod
    def handle(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Process a batch's new messages. Implementations must be idempotent."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch, pass the new messages to ``handle`` and record their offsets."""
        spark = batch_df.sparkSession
        # The session is private to this stream. Without this, a small cached batch would keep every shuffle partition.
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        word_index = F.shiftright("msg_offset", 6)
        bit_mask = F.expr("shiftleft(1L, int(msg_offset & 63))")

        new_df = self.decode(batch_df).dropDuplicates(["msg_offset"])
        ledger_df = self._ledger.before(batch_id)
        if ledger_df is not None:
            is_duplicate = (word_index == F.col("word")) & (
                bit_mask.bitwiseAND(F.col("bits")) != 0
            )
            new_df = new_df.join(
                ledger_df.where(build_ledger_range_filter(batch_df)),
                is_duplicate,
                "left_anti",
            )
        with cached(new_df) as decoded_df:
            bitmap_df = decoded_df.select(
                word_index.alias("word"), bit_mask.alias("bits")
            )
            run_concurrently(
                spark,
                [
                    lambda: self.handle(decoded_df, batch_id),
                    lambda: self._ledger.merge(bitmap_df, batch_id),
                ],
            )


def build_ledger_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate for ledger rows whose ``word`` is within the batch's range in any topic partition.

    The ledger files are sorted, so predicate pushdown skips the Parquet pages outside these ranges.
    """
    word_index, partition = (
        F.shiftright("msg_offset", bits) for bits in (6, OFFSET_BITS)
    )
    bounds = (
        batch_df.groupBy(partition).agg(F.min(word_index), F.max(word_index)).collect()
    )
    predicates = [
        F.col("word").between(lower, upper) for _, lower, upper in bounds
    ] or [F.lit(False)]
    # OR the predicates pairwise to keep the expression tree shallow for topics with thousands of partitions.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[start : start + 2])
            for start in range(0, len(predicates), 2)
        ]
    return predicates[0]


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return (
        words.groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .sortWithinPartitions("word")
    )
