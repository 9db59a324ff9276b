"""Queries that monitor deployed models using run logs and newly delivered sales."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.monitoring import monitor_service
from tallycast.models.average import MovingAverage
from tallycast.operators import monitoring
from tallycast.operators.lines import MODELLING_FIELDS, deduplicate_lines
from tallycast.operators.logs import first_entries, parse_log_entries
from tallycast.operators.series import DailySeries
from tallycast.operators.statistics import compute_input_drift
from tallycast.plans.inputs import (
    read_all_sales,
    read_history_lines,
    read_production_batches,
)
from tallycast.plans.serving import create_scratch_service
from tallycast.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return parse_log_entries(
        read_table(spark, data_dir, "run_log_lines"), kind
    ).withColumn("kind", F.lit(kind))


def first_log_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry of each log file, excluding its ID and timestamp."""
    return first_entries(read_table(spark, data_dir, "run_log_lines"))


def logged_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served forecast with the actual revenue over its 30-day horizon."""
    series = DailySeries.from_lines(read_all_sales(spark, data_dir))
    return monitoring.compare_forecasts_to_actuals(
        _entries(spark, data_dir, "predict"), series
    )


def logged_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error drift and bias of served forecasts per series, model version and month."""
    return monitoring.compute_monthly_drift(logged_forecast_vs_actual(spark, data_dir))


def runtime_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training and prediction run counts and runtimes per model version and month."""
    train_log_df = _entries(spark, data_dir, "train")
    predict_log_df = _entries(spark, data_dir, "predict")
    return monitoring.summarize_runtimes(
        train_log_df.unionByName(predict_log_df, allowMissingColumns=True)
    )


def monitor_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the prediction requests, merge the nightly batches, and evaluate the service from its logs.

    The intervening test-mode run of the baseline must not affect the result.
    """
    service = create_scratch_service(spark, data_dir)
    requests_df = read_table(spark, data_dir, "forecast_requests")
    service.predict(requests_df)
    replace(service, forecaster=MovingAverage()).predict(requests_df, test=True)
    service.workspace.daily_store.merge(read_production_batches(spark, data_dir))
    # Use a new service instance so that the series is reloaded from the updated daily store.
    return monitor_service(service.workspace, replace(service).series)


def production_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly price and view drift against the history, as an early warning of forecast errors."""
    production_df = deduplicate_lines(
        read_production_batches(spark, data_dir), "exported_at", *MODELLING_FIELDS
    )
    sample_stat_cols = ("history_count", "new_count", "history_mean", "new_mean")
    drift_df = compute_input_drift(read_history_lines(spark, data_dir), production_df)
    return drift_df.select(
        "country", "measure", "year_month", *sample_stat_cols, "distance"
    )
