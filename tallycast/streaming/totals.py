"""Aggregate daily totals from streams of invoice batches and invoice files."""

import uuid
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.operators.lines import MODELLING_FIELDS, filter_not_null, with_date
from tallycast.operators.series import (
    DAILY_TOTALS_SCHEMA,
    upsert_totals,
    aggregate_daily_totals,
)
from tallycast.placement import materialize
from tallycast.sources import invoice_files
from tallycast.sources.json_arrays import JsonFolder
from tallycast.sources.ledger import ConcurrentWriteError, Ledger
from tallycast.sources.storage import BLOCK_BYTES
from tallycast.sources.versioned import AppendTable
from tallycast.streaming.runner import follow
from tallycast.workspace import Workspace

_LATE_SCHEMA = (
    "batch_id bigint, line_no bigint, exported_at timestamp_ntz, "
    "date date, country string, price decimal(18,2), times_viewed bigint"
)


def upsert_running_totals(
    workspace: Workspace, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of dated, numbered invoice lines into the daily store. Late data is never dropped."""
    return follow(
        workspace,
        "running_totals",
        batches,
        lambda batch_df, _: workspace.daily_store.merge(batch_df),
        every,
    )


class ClosedDayPublisher(Ledger):
    """Publishes each day's final totals once, when the export date is more than ``wait_days`` past that day.

    Late lines are stored separately for a rebuild. Lateness is based on the export date, rather than a
    watermark on the sale date, so the result does not depend on micro-batch boundaries.
    """

    def __init__(self, workspace: Workspace, wait_days: int = 35):
        super().__init__(workspace.spark, workspace.path("closed_days"))
        self._workspace = workspace
        self._wait_days = wait_days

    def follow(self, batches: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of dated, numbered invoice lines that arrive in ``exported_at`` order."""
        return follow(
            self._workspace,
            "closed_days",
            batches,
            lambda batch_df, _: self.take_in(batch_df),
            every,
        )

    def published(self) -> DataFrame:
        return self._read(self.versions(), DAILY_TOTALS_SCHEMA, "closed")

    def late_lines(self) -> DataFrame:
        return self._read(self.versions(), _LATE_SCHEMA, "late")

    def take_in(self, batch_df: DataFrame) -> None:
        """Atomically commit a micro-batch's export high-water mark, late lines, newly closed days and open days."""
        previous_version = self.last()
        previous_high_water_mark = self._read(
            previous_version, "exported_at timestamp_ntz", "clock"
        )
        open_days = self._read(previous_version, DAILY_TOTALS_SCHEMA, "open")
        with self.new_load(batch_df, "exported_at", *MODELLING_FIELDS) as (
            lines,
            version_dir,
        ):
            export_times = lines.select("exported_at").union(previous_high_water_mark)
            high_water_mark = materialize(
                export_times.agg(F.max("exported_at").alias("exported_at"))
            )
            # An out-of-order line for an already published day also counts as late.
            is_late = self._closed_by(F.col("exported_at")) | self._closed_by(
                previous_high_water_mark.scalar()
            )
            sales = filter_not_null(lines, "date", "country")
            daily_totals = materialize(
                upsert_totals(open_days, aggregate_daily_totals(sales.filter(~is_late)))
            )
            is_closed = self._closed_by(high_water_mark.scalar())

            high_water_mark.write.parquet(f"{version_dir}/clock")
            sales.filter(is_late).write.parquet(f"{version_dir}/late")
            daily_totals.filter(is_closed).write.parquet(f"{version_dir}/closed")
            daily_totals.filter(~is_closed).write.parquet(f"{version_dir}/open")

    def _closed_by(self, exported_at: Column) -> Column:
        return F.coalesce(
            F.datediff(exported_at.cast("date"), "date") > self._wait_days, F.lit(False)
        )


class InvoiceFolderWatcher:
    """Upserts invoice files into the daily store as they land in a directory, and quarantines invalid files.

    Files must arrive atomically, via a rename or an object store upload, because each file name is read only once.
    """

    def __init__(
        self, workspace: Workspace, invoice_folder: str, split_bytes: int = BLOCK_BYTES
    ):
        self._workspace = workspace
        self._store = workspace.daily_store
        self._folder = JsonFolder(
            workspace.spark, invoice_folder, invoice_files.JSON_FILE_GLOB, split_bytes
        )
        self._rejected = AppendTable(
            workspace.spark, workspace.path("watch/rejected_files")
        )
        self._contents = AppendTable(
            workspace.spark, workspace.path("watch/rejected_contents")
        )

    def follow(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Poll the directory on every trigger and ingest new files.

        Spark's file source skips hidden and empty files, so the stream only supplies the triggers. Processed files
        are tracked by the store's receipts, and each run uses a new checkpoint.
        """
        trigger_stream = self._workspace.spark.readStream.format(
            "rate-micro-batch"
        ).load(rowsPerBatch=1, numPartitions=1)
        checkpoint_name = f"watch/{uuid.uuid4().hex}"
        return follow(
            self._workspace,
            checkpoint_name,
            trigger_stream,
            lambda *_: self.take_in(files_per_batch),
            every,
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined files with their rejection reasons."""
        return self._rejected.read(
            "file_name string, reason string, path string, size bigint"
        ).distinct()

    def rejected_contents(self) -> DataFrame:
        """Return the raw bytes of the quarantined files, one row per block."""
        return self._contents.read(
            "file_name string, start bigint, data binary"
        ).dropDuplicates(["file_name", "start"])

    def take_in(self, files_per_batch: int | None = None) -> None:
        """Ingest all unprocessed files in one commit, or oldest first in batches of ``files_per_batch``."""
        files = self._folder.files()
        while not (pending := self._store.unseen_files(files)).isEmpty():
            self._load(
                pending.orderBy("modified_at", "path").limit(files_per_batch)
                if files_per_batch
                else pending
            )

    def _load(self, files: DataFrame) -> None:
        # After a write conflict with another application, the files remain pending and are retried.
        with suppress(ConcurrentWriteError), self._store.new_file_load(files) as (
            new_files,
            version_dir,
        ):
            parsed = invoice_files.parse_invoice_files(
                invoice_files.check_by_name(self._folder.parts_of(new_files))
            )
            # Quarantine before the commit (at-least-once): a crash may record a file twice but never loses it.
            if not parsed.rejected.isEmpty():
                self._contents.append(parsed.rejected_contents())
                self._rejected.append(parsed.rejected)
            file_totals = aggregate_daily_totals(
                with_date(parsed.lines), ["country", "file_name"]
            )
            self._store.upsert(
                file_totals.withColumn("file_count", F.lit(1)), version_dir
            )
