"""Output tables for streaming services. All writes are idempotent, so replaying a batch adds no duplicates."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillwise.operators.joins import prefilter_by_keys
from tillwise.sources.buckets import read_buckets, write_buckets
from tillwise.sources.folders import Folder, materialize
from tillwise.sources.tables import union_all

# Number of batches to retain a superseded segment for, so that in-progress reads can finish.
GRACE_BATCHES = 64


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with one ``batch=N`` partition per batch."""

    folder: Folder

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows atomically."""
        (self.folder / f"batch={batch_id}").publish(
            lambda staging_dir: df.write.parquet(staging_dir.path)
        )

    def seed(self, df: DataFrame) -> None:
        """Load the rows that predate the stream, unless the table is already seeded."""
        self.append(df, -1)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.folder.spark.read.parquet(self.folder.path).drop("batch")


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. ``combine`` reduces rows to one per key and must be associative and commutative.

    Rewriting the whole table would make every batch cost as much as all previous batches together. Instead, segments
    are compacted like carries in a binary counter: every second batch merges the previous one, every fourth the
    previous three, and so on. After n batches, a row has been rewritten O(log n) times and reads merge O(log n) segments.

    Superseded segments written by this instance are deleted after a grace period. Those from earlier runs are kept.
    """

    folder: Folder
    combine: Callable[[DataFrame], DataFrame]
    _own_batches: set[int] = field(default_factory=set, init=False, repr=False)

    @property
    def batches(self) -> int:
        """The number of batches merged so far."""
        return max(self.folder.numbers("batch"), default=-1) + 1

    def seed(self, df: DataFrame) -> None:
        """Load the rows that predate the stream (one per key), unless the table is already seeded."""
        (self.folder / "seed").publish(
            lambda staging_dir: df.write.parquet(staging_dir.path)
        )

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows into the table. Batch IDs must be contiguous and start at 0."""

        def write_segment(staging_dir: Folder) -> None:
            paths_to_compact = sorted(
                {*self._pieces(batch_id)} - {*self._pieces(batch_id + 1)}
            )
            self._write(
                (
                    df.unionByName(self._read(paths_to_compact))
                    if paths_to_compact
                    else df
                ),
                staging_dir,
            )

        if (self.folder / f"batch={batch_id}").publish(write_segment):
            self._own_batches.add(batch_id)
        for expired_id in [
            own_id
            for own_id in self._own_batches
            if _get_compaction_batch_id(own_id) + GRACE_BATCHES < batch_id
        ]:
            (self.folder / f"batch={expired_id}").discard()
            self._own_batches.remove(expired_id)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the unmerged segment rows as of just before ``batch_id``, or None if there were no segments."""
        segment_paths = self._pieces(batch_id)
        return self._read(segment_paths) if segment_paths else None

    def pieces(self) -> DataFrame:
        """Return the rows of the current segments without merging them."""
        return self._read(self._current_pieces())

    def stored(self) -> DataFrame:
        """Return the current rows for repeated scans, materializing them if segments need merging."""
        return (
            materialize(self.read()) if len(self._current_pieces()) > 1 else self.read()
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        segment_paths = self._current_pieces()
        return (
            self.combine(self._read(segment_paths))
            if len(segment_paths) > 1
            else self._read(segment_paths)
        )

    def obsolete_pieces(self) -> list[str]:
        """Return segment paths not needed by reads or a replay of the last batch, for a retention job to delete."""
        batch_ids = self.folder.numbers("batch")
        required_paths = {
            *self._current_pieces(),
            *self._pieces(max(batch_ids, default=0)),
        }
        return [
            path
            for batch_id in batch_ids
            if (path := (self.folder / f"batch={batch_id}").path) not in required_paths
        ]

    def _current_pieces(self) -> list[str]:
        return self._pieces(self.batches)

    def _pieces(self, num_batches: int) -> list[str]:
        """Return the segment paths that cover the seed and the first ``num_batches`` batches."""
        seed_dir = self.folder / "seed"
        segment_paths = [seed_dir.path] if seed_dir.exists() else []
        while num_batches:
            segment_paths.append((self.folder / f"batch={num_batches - 1}").path)
            num_batches &= num_batches - 1
        return segment_paths

    def _read(self, segment_paths: list[str]) -> DataFrame:
        return self.folder.spark.read.parquet(*segment_paths)

    def _write(self, df: DataFrame, segment_dir: Folder) -> None:
        self.combine(df).write.parquet(segment_dir.path)


class BucketedKeySet(MergedTable):
    """A merged table of distinct keys, with bucketed segments so that a batch can avoid a full scan."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, lambda keys_df: keys_df.distinct())

    def new_among(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct keys in ``keys_df`` that were not seen before ``batch_id``."""
        existing_dfs = [
            read_buckets(Folder(self.folder.spark, path), keys_df)
            for path in self._pieces(batch_id)
        ]
        if not existing_dfs:
            return keys_df.distinct()
        return keys_df.distinct().join(
            prefilter_by_keys(union_all(*existing_dfs), keys_df),
            keys_df.columns,
            "left_anti",
        )

    def _read(self, segment_paths: list[str]) -> DataFrame:
        return union_all(
            *[read_buckets(Folder(self.folder.spark, path)) for path in segment_paths]
        )

    def _write(self, df: DataFrame, segment_dir: Folder) -> None:
        write_buckets(self.combine(df), df.columns, df.count(), segment_dir)


def _get_compaction_batch_id(batch_id: int) -> int:
    """Return the ID of the batch that compacts this batch's segment, when the counter's lowest set bit next carries."""
    return batch_id + (batch_id + 1 & -(batch_id + 1))
