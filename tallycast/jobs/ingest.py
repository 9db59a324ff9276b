"""Jobs that ingest invoice exports and server logs and maintain the daily store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import year_month
from tallycast.functions.text import invoice_number
from tallycast.jobs import LoadLines
from tallycast.operators.lines import drop_price_outliers, with_date
from tallycast.operators.logs import parse_log_entries, find_malformed_lines
from tallycast.operators.series import aggregate_daily_totals
from tallycast.placement import scratch_scope
from tallycast.sources import invoice_files
from tallycast.sources.json_arrays import JsonFolder
from tallycast.sources.log_files import read_log_lines
from tallycast.workspace import Workspace


def cleaned(lines: DataFrame) -> DataFrame:
    """Replace the year, month and day of parsed lines with a ``date`` column, and strip non-digits from invoice ids."""
    return (
        with_date(lines)
        .drop("year", "month", "day")
        .withColumn("invoice", invoice_number(F.col("invoice")))
    )


def load_invoices(
    workspace: Workspace, folder: str, *, strict: bool = False
) -> DataFrame:
    """Load and clean invoice lines from all JSON files in a folder whose columns match by name or alias.

    Other JSON files are quarantined: the reason goes to the ``rejected_files`` table and the raw bytes to
    ``rejected_contents``. If ``strict`` is set, any rejected file also fails the job.
    """
    checked_files = invoice_files.check_by_name(
        JsonFolder(workspace.spark, folder, invoice_files.JSON_FILE_GLOB).read()
    )
    return cleaned(_load_valid_lines(workspace, checked_files, strict))


def load_invoices_by_position(
    workspace: Workspace,
    folder: str,
    pattern: str = invoice_files.INVOICE_FILE_GLOB,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load typed but uncleaned lines from nine-column files matching ``pattern``, mapping columns by position."""
    checked_files = invoice_files.check_by_position(
        JsonFolder(workspace.spark, folder, pattern).read()
    )
    return _load_valid_lines(workspace, checked_files, strict)


def _load_valid_lines(
    workspace: Workspace, checked_files: DataFrame, strict: bool
) -> DataFrame:
    parsed_files = invoice_files.parse_invoice_files(checked_files)
    workspace.table("rejected_files").replace(parsed_files.rejected)
    workspace.table("rejected_contents").replace(parsed_files.rejected_contents())
    if strict:
        parsed_files.raise_if_rejected()
    return parsed_files.lines


def ingest_invoices(
    workspace: Workspace, folder: str, *, strict: bool = False
) -> DataFrame:
    """Load a folder into the ``invoice_lines`` table, sorted by date to enable data skipping."""
    with scratch_scope(workspace.spark):
        lines = load_invoices(workspace, folder, strict=strict)
        return workspace.table("invoice_lines").replace(
            lines.orderBy("date", "file_name", "record_no")
        )


def ensure_daily_store(
    workspace: Workspace,
    load_lines: LoadLines,
    *,
    reset: bool = False,
    price_bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Read the daily store, building it first if it is missing or ``reset`` is set.

    Price outliers are dropped only when ``price_bounds`` is provided.
    """
    store = workspace.daily_store
    if reset or not store.exists():
        lines = (
            drop_price_outliers(load_lines(), *price_bounds)
            if price_bounds
            else load_lines()
        )
        (store.reset if reset else store.replace_history)(aggregate_daily_totals(lines))
    return store.read()


def merge_monthly_loads(workspace: Workspace, batches: DataFrame) -> DataFrame:
    """Merge dated, numbered batches into the daily store, one month of ``exported_at`` at a time."""
    exported_at = F.col("exported_at")
    month = F.trunc(exported_at.cast("date"), "month")
    for bounds in sorted(
        batches.select(month, F.add_months(month, 1)).distinct().collect()
    ):
        start, end = (F.lit(day).cast("timestamp_ntz") for day in bounds)
        workspace.daily_store.merge(
            batches.filter((exported_at >= start) & (exported_at < end))
        )
    return workspace.daily_store.read()


def ingest_logs(workspace: Workspace, folder: str, kind: str) -> DataFrame:
    """Load the ``train`` or ``predict`` logs under a folder into the ``<kind>_entries`` table.

    The table is partitioned by test flag and month. Malformed lines are written to ``malformed_<kind>_lines``.
    """
    with scratch_scope(workspace.spark):
        lines = read_log_lines(workspace.spark, folder, f"{kind}-*")
        workspace.table(f"malformed_{kind}_lines").replace(
            find_malformed_lines(lines, kind)
        )
        entries = parse_log_entries(lines, kind).withColumn(
            "log_month", year_month(F.col("logged_at"))
        )
        return workspace.table(f"{kind}_entries").replace(
            entries, partition_by=["is_test", "log_month"]
        )
