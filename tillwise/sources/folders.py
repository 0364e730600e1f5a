"""Output and scratch folders on the cluster's shared file system.

Outputs are never overwritten. Each is written to a hidden staging folder and then renamed, so readers never
see a partial write. Like Structured Streaming checkpoints, this requires an atomic rename.
"""

from __future__ import annotations

import json
import logging
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def _location(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        self._files.mkdirs(self._location)
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths in this folder that match the glob ``pattern``."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus((self / pattern)._location) or []
        ]

    def numbers(self, label: str) -> list[int]:
        """Return N for each ``label=N`` subfolder, in ascending order."""
        return sorted(
            int(name.removeprefix(f"{label}=")) for name in self.names(f"{label}=*")
        )

    def latest(self, label: str) -> Folder:
        """Return the highest-numbered ``label=N`` subfolder."""
        numbers = self.numbers(label)
        if not numbers:
            raise FileNotFoundError(f"no {label} has been published in {self.path}")
        return self / f"{label}={numbers[-1]}"

    def next(self, label: str) -> Folder:
        """Return the next ``label=N`` subfolder in the sequence, starting at 1."""
        return self / f"{label}={max(self.numbers(label), default=0) + 1}"

    def publish(self, write_fn: Callable[[Folder], object]) -> bool:
        """Atomically create this folder from the output of ``write_fn``. If it exists, do nothing and return False."""
        if self.exists():
            return False
        staging = (
            Folder(self.spark, self._location.getParent().toString())
            / f"_draft-{uuid4().hex}"
        )
        write_fn(staging)
        staging.rename(self)
        return True

    def rename(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete this folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def snapshot(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet snapshot at this path, building it first unless an earlier run completed it."""
        self.publish(lambda staging: build_fn().write.parquet(staging.path))
        return self.spark.read.parquet(self.path)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a small set of metrics and write them to ``reports/<name>/run=N/figures.json``."""
        metrics_json = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)

        def write(staging: Folder) -> None:
            stream = self._files.create((staging / "figures.json")._location, False)
            try:
                stream.write(f"{metrics_json}\n".encode())
            finally:
                stream.close()

        (self / "reports" / name).next("run").publish(write)

    def report_table(self, name: str, summary: DataFrame) -> None:
        """Write a summary DataFrame as JSON Lines to ``reports/<name>/run=N``."""
        target = (self / "reports" / name).next("run")
        target.publish(
            lambda staging: summary.write.json(staging.path, ignoreNullFields=False)
        )
        log.info("%s: written to %s", name, target.path)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest run of the named report."""
        return self.spark.read.json((self / "reports" / name).latest("run").path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the Spark application."""
    with _scratch_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_roots:
            app_root = (
                Folder(spark, checkpoint_dir) / f"tillwise-{uuid4().hex}"
            ).create()
            app_root._files.deleteOnExit(app_root._location)
            _scratch_roots[cache_key] = app_root.uri
    return (
        Folder(spark, _scoped_scratch_root.get() or _scratch_roots[cache_key])
        / f"{prefix}-{uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created inside the ``with`` block on exit. Required for long-running services."""
    scoped_root = create_scratch_folder(spark, "block").create()
    token = _scoped_scratch_root.set(scoped_root.path)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        scoped_root.discard()


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a job's tables, checkpoints and reports: ``output_dir``, or a scratch folder if unset."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else create_scratch_folder(spark, "job")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the planner its actual size.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "step").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all machines of the cluster share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()
