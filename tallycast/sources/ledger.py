"""Tables that ingest each numbered invoice line and each file exactly once, even if it is redelivered."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.lines import deduplicate_lines
from tallycast.placement import materialize
from tallycast.sources.versioned import VersionedFolder, latest_version_number

LOAD = "load"
RESET = "reset"

_COMPACTED_LABEL = f"compacted.{LOAD}"
_RECEIPT_SCHEMA = "batch bigint, word bigint, bits bigint, path string"
_LOCKS: dict[str, threading.Lock] = {}


class ConcurrentWriteError(RuntimeError):
    """Another application loaded or reset the table concurrently. This load committed nothing and can be retried."""


class Ledger(VersionedFolder):
    """A table whose loads commit their data together with receipts that record the ingested lines and files.

    A batch may be redelivered at any time, so no watermark can bound the deduplication state. Receipts use one bit
    per line. Each load carries earlier receipts forward and they are periodically compacted, so a load reads at most
    two sets of receipts. A lock serializes streams within one application, and a reset discards all receipts.
    """

    @contextmanager
    def new_load(
        self, batches: DataFrame, *columns: str
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield ``columns`` of the lines not yet ingested, along with this load's version folder."""
        word_index = F.shiftright("line_no", 6)
        bit_mask = F.expr("shiftleft(1L, int(line_no & 63))")
        with self._next_load() as folder:
            new_lines = deduplicate_lines(batches, *columns)
            if self.current(LOAD):
                batch_ids = batches.select(F.col("batch_id").alias("batch")).distinct()
                keys_match = (F.col("batch") == F.col("batch_id")) & (
                    F.col("word") == word_index
                )
                receipts = self._receipts().join(batch_ids, "batch", "left_semi")
                new_lines = new_lines.join(
                    receipts,
                    keys_match & (F.col("bits").bitwiseAND(bit_mask) != 0),
                    "left_anti",
                )
            new_lines = materialize(new_lines)
            yield new_lines, folder
            grouped_lines = new_lines.groupBy(
                F.col("batch_id").alias("batch"), word_index.alias("word")
            )
            self._write_receipts(
                grouped_lines.agg(F.bit_or(bit_mask).alias("bits")), folder
            )

    @contextmanager
    def new_file_load(self, files: DataFrame) -> Iterator[tuple[DataFrame, str]]:
        """Like ``new_load``, but for files identified by ``path``."""
        with self._next_load() as folder:
            new_files = materialize(self.unseen_files(files))
            yield new_files, folder
            self._write_receipts(new_files.select("path"), folder)

    def unseen_files(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``path`` has not been ingested yet."""
        return files.join(self._receipts(), "path", "left_anti")

    def current(self, label: str) -> list[str]:
        """Return the latest version with ``label`` as a list, empty if there is none since the last reset."""
        return self.since_reset(self.last(label))

    def since_reset(self, versions: list[str]) -> list[str]:
        last_reset = max(self.last(RESET), default="")
        return [version for version in versions if version >= last_reset]

    def _receipts(self) -> DataFrame:
        return self._read(
            sorted({*self.current(_COMPACTED_LABEL), *self.current(LOAD)}),
            _RECEIPT_SCHEMA,
            "receipts",
        )

    @contextmanager
    def _next_load(self) -> Iterator[str]:
        with _LOCKS.setdefault(self.path, threading.Lock()):
            expected_versions = self.last(LOAD) + self.last(RESET)
            compacted = self.current(_COMPACTED_LABEL)
            # Compact every sqrt(n) of n total versions to balance compaction cost against carrying receipts forward.
            latest_version = latest_version_number(self.last())
            should_compact = (
                not compacted
                or (latest_version - latest_version_number(compacted)) ** 2
                >= latest_version
            )
            with self.new_version(
                _COMPACTED_LABEL if should_compact else LOAD
            ) as folder:
                yield folder
                if self.last(LOAD) + self.last(RESET) != expected_versions:
                    raise ConcurrentWriteError(
                        f"{self.path} was written by another job meanwhile"
                    )

    def _write_receipts(self, receipts: DataFrame, folder: str) -> None:
        compacted = set(self.current(_COMPACTED_LABEL))
        latest = set(self.current(LOAD))
        source_versions = (
            latest | compacted
            if folder.endswith(_COMPACTED_LABEL)
            else latest - compacted
        )
        receipts = self._read(
            sorted(source_versions), _RECEIPT_SCHEMA, "receipts"
        ).unionByName(receipts, allowMissingColumns=True)
        receipts.hint("rebalance", "batch", "path").write.parquet(f"{folder}/receipts")
