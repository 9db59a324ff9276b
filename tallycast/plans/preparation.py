"""Queries that validate raw data, maintain the daily store and build daily time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.ingest import ensure_daily_store, merge_monthly_loads
from tallycast.operators.features import lag_rows
from tallycast.operators.lines import (
    MODELLING_FIELDS,
    drop_price_outliers,
    aggregate_by_invoice_number,
    deduplicate_lines,
    filter_not_null,
    profile_errors,
)
from tallycast.operators.series import aggregate_daily_totals
from tallycast.plans.inputs import (
    load_country_series,
    read_history_lines,
    read_production_batches,
    result,
)
from tallycast.sources.invoice_files import audit
from tallycast.sources.json_arrays import parse_arrays
from tallycast.sources.tables import read_table
from tallycast.workspace import Workspace

_PREVIEW_ROWS = 5


def audit_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file can be loaded, along with its aliased, missing and extra columns."""
    return audit(parse_arrays(read_table(spark, data_dir, "invoice_files")))


def profile_input_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid dates, price outliers, and late-arriving and duplicate lines per monthly file."""
    return profile_errors(read_table(spark, data_dir, "invoice_lines"))


def filter_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with negative or implausibly high prices and return the modelling fields."""
    return result(
        drop_price_outliers(read_history_lines(spark, data_dir)), *MODELLING_FIELDS
    )


def match_invoices_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by invoice number, net of credit notes."""
    return result(aggregate_by_invoice_number(read_history_lines(spark, data_dir)), "*")


def build_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily store and read back its contents."""
    stored_df = ensure_daily_store(
        Workspace.scratch(spark),
        lambda: read_history_lines(spark, data_dir),
        reset=True,
    )
    return result(stored_df, *MODELLING_FIELDS)


def append_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily store after appending the nightly batch totals twice to simulate a retry."""
    store = Workspace.scratch(spark).daily_store
    store.reset(aggregate_daily_totals(read_history_lines(spark, data_dir)))
    new_lines_df = deduplicate_lines(
        read_production_batches(spark, data_dir), *MODELLING_FIELDS
    )
    store.append(aggregate_daily_totals(new_lines_df))
    store.append(aggregate_daily_totals(new_lines_df))
    return result(store.loaded_rows(), *MODELLING_FIELDS)


def upsert_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly batches into the daily store by month and return each row with its change type."""
    workspace = Workspace.scratch(spark)
    ensure_daily_store(workspace, lambda: read_history_lines(spark, data_dir))
    totals_df = merge_monthly_loads(workspace, read_production_batches(spark, data_dir))
    change_type = (
        F.when(F.col("line_count") == 0, "unchanged")
        .when(F.col("is_loaded"), "updated")
        .otherwise("inserted")
    )
    return result(
        totals_df.withColumn("change", change_type), *MODELLING_FIELDS, "change"
    )


def chronological_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest lines of the history as a preview of the data."""
    lines_df = filter_not_null(read_history_lines(spark, data_dir), "date")
    return result(
        lines_df.orderBy(*MODELLING_FIELDS).limit(_PREVIEW_ROWS), *MODELLING_FIELDS
    )


def series_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available series and their date coverage."""
    return load_country_series(spark, data_dir).coverage()


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and views for every series, gap-filled over a shared calendar."""
    return result(
        load_country_series(spark, data_dir, "times_viewed").dense(),
        "country",
        "date",
        "price",
        "times_viewed",
    )


def lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with daily revenue as the label and five days of lag features, with and without views."""
    daily_df = load_country_series(spark, data_dir, "times_viewed").dense()
    return lag_rows(
        daily_df,
        "country",
        label="price",
        lags=["price"],
        lags_with_views=["price", "times_viewed"],
    )
