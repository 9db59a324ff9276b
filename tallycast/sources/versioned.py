"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

Every write goes to a new numbered subdirectory and is committed by creating a marker file. Readers never
see partial writes, a failed rebuild leaves the previous version in place, and nothing is ever deleted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallycast.sources import folders

_COMMIT_MARKER = "_COMPLETE"


class VersionedFolder:
    """Manages the numbered versions under ``path``. A version can have a label for later lookup."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, label: str | None = None) -> list[str]:
        """List committed version directories, oldest first, optionally filtered by ``label``."""
        markers = folders.glob(
            self.spark, f"{self.path}/*{_suffix(label)}/{_COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]

    def last(self, label: str | None = None) -> list[str]:
        """Return ``versions(label)[-1:]`` without checking the commit markers of earlier versions."""
        for version in reversed(
            folders.glob(self.spark, f"{self.path}/*{_suffix(label)}")
        ):
            if folders.exists(self.spark, f"{version}/{_COMMIT_MARKER}"):
                return [version]
        return []

    def exists(self, label: str | None = None) -> bool:
        return bool(self.last(label))

    def latest(self) -> str:
        """Return the latest committed version directory. Raises ``FileNotFoundError`` if there is none."""
        return self._required(self.last())[0]

    @contextmanager
    def new_version(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it when the block exits successfully."""
        version_dir = f"{self.path}/{latest_version_number(self.last()) + 1:08d}-{uuid.uuid4().hex[:8]}{_suffix(label)}"
        yield version_dir
        folders.touch(self.spark, f"{version_dir}/{_COMMIT_MARKER}")

    def _read(
        self, versions: Sequence[str], schema: str | None, subdir: str = ""
    ) -> DataFrame:
        """Read Parquet from each version, or from its ``subdir``. ``versions`` may be empty if a schema is given."""
        paths = [f"{version}/{subdir}" for version in versions]
        if schema:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.parquet(*self._required(paths))

    def _required(self, versions: list[str]) -> list[str]:
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return versions


def latest_version_number(versions: Sequence[str]) -> int:
    """Return the version number of the last path in ``versions``, or 0 if there are none."""
    return int(versions[-1].rpartition("/")[2].partition("-")[0]) if versions else 0


def _suffix(label: str | None) -> str:
    return f".{label}" if label else ""


class SnapshotTable(VersionedFolder):
    """A Parquet table where each write is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame that reads it back."""
        if partition_by:
            # Unlike a plain repartition, rebalance splits skewed partitions across multiple tasks.
            df = df.hint("rebalance", *partition_by)
        with self.new_version() as version_dir:
            df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the latest snapshot. Before the first write, fails or returns no rows if ``schema`` is given."""
        return self._read(self.last(), schema)


class AppendTable(VersionedFolder):
    """An append-only Parquet table."""

    def append(self, df: DataFrame, once: str | None = None) -> None:
        """Append ``df``. ``once`` is an idempotency key: later appends with the same key are skipped."""
        if once and self.exists(once):
            return
        with self.new_version(once) as version_dir:
            df.write.parquet(version_dir)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all committed rows. Before the first write, fails or returns no rows if ``schema`` is given."""
        return self._read(self.versions(), schema)
