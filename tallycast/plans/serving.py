"""Batch request processing for the daily forecasting service."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.serving import ForecastService
from tallycast.models.arima import Arima
from tallycast.models.average import MovingAverage
from tallycast.models.base import Forecaster
from tallycast.models.boosting import BoostedTrees
from tallycast.operators import requests
from tallycast.plans.inputs import load_country_series, read_history_lines, result
from tallycast.sources.tables import read_table
from tallycast.workspace import Workspace

_RESOLVED_COLUMNS = ("request_id", "status", "series", "origin")


def create_scratch_service(
    spark: SparkSession, data_dir: str, forecaster: Forecaster = BoostedTrees()
) -> ForecastService:
    """Create a service over the sales history in an empty workspace, with no store, models or logs."""
    return ForecastService(
        Workspace.scratch(spark),
        lambda: read_history_lines(spark, data_dir),
        forecaster,
    )


def _read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's series and origin, or report why it failed validation."""
    validated = requests.validate_forecast_requests(
        _read_forecast_requests(spark, data_dir).distinct(),
        load_country_series(spark, data_dir),
    )
    return validated.select(*_RESOLVED_COLUMNS, "history_days")


def request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history available to a forecaster for each requested series and origin."""
    series = load_country_series(spark, data_dir, "times_viewed")
    origins = requests.get_requested_origins(
        requests.validate_forecast_requests(
            _read_forecast_requests(spark, data_dir), series
        )
    )
    return result(
        series.dense_until(origins),
        "country AS series",
        "origin",
        "date",
        "price",
        "times_viewed",
    )


def answer_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each predict request with boosted trees trained on its own history, then save and log the runs."""
    responses = create_scratch_service(spark, data_dir).predict(
        _read_forecast_requests(spark, data_dir)
    )
    return responses.select(
        *_RESOLVED_COLUMNS,
        "history_revenue",
        "forecast_total",
        "forecast",
        "fit.train_mae",
    )


def answer_train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and log a versioned model for each train request."""
    service = create_scratch_service(spark, data_dir)
    version = F.when(requests.is_ok(), service.version).alias("model_version")
    responses = service.train(_read_forecast_requests(spark, data_dir))
    return responses.select(
        *_RESOLVED_COLUMNS,
        "fit.training_rows",
        "fit.label_sd",
        version,
        "fit.train_rmse",
    )


def serve_and_backtest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week's views for each predict request and backtest two forecasters on the preceding weeks."""
    service = replace(
        create_scratch_service(spark, data_dir), measure="times_viewed", horizon=7
    )
    responses = service.with_backtest(
        service.predict(_read_forecast_requests(spark, data_dir)),
        [BoostedTrees(), MovingAverage()],
    )
    views = F.col("history_views").try_cast("bigint").alias("history_views")
    return responses.select(
        *_RESOLVED_COLUMNS,
        "last_day",
        views,
        "forecast_total",
        "boosted_mae",
        "average_mae",
    )


def serve_from_folder(
    workspace: Workspace, invoice_folder: str, requests_df: DataFrame
) -> DataFrame:
    """Cold-start a service from files with columns matched by position, and serve all train and predict requests.

    Train responses report the training error, and predict responses report the forecast.
    """
    responses = ForecastService.on_folder(
        workspace, invoice_folder, by_position=True
    ).serve(requests_df)
    is_train = F.col("endpoint") == "train"
    return responses.select(
        *(
            "request_id",
            "endpoint",
            "status",
            "series",
            "origin",
            "history_days",
            "history_revenue",
        ),
        *(
            F.when(is_train, F.col("fit")[name]).alias(name)
            for name in ("label_sd", "train_rmse")
        ),
        *(
            F.when(~is_train, F.col(name)).alias(name)
            for name in ("forecast_total", "forecast")
        ),
    )


def answer_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each predict request from a model saved by an earlier train request, without refitting."""
    service = create_scratch_service(spark, data_dir)
    service.train(_read_forecast_requests(spark, data_dir))
    responses = service.replay_from_saved(_read_forecast_requests(spark, data_dir))
    return responses.select(
        *_RESOLVED_COLUMNS, "train_request_id", "forecast_total", "forecast"
    )


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted tree and ARIMA models, then return each stored model's forecast total and metric."""
    service = create_scratch_service(spark, data_dir)
    for forecaster in (BoostedTrees(), Arima()):
        replace(
            service,
            forecaster=forecaster,
            version=f"{service.version}-{forecaster.name}",
        ).forecast_all()
    models = service.workspace.forecasters.load(required=False)
    return models.select(
        "series",
        "origin",
        "model",
        "model_version",
        "forecast_total",
        "metric",
        "metric_value",
    )


def append_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log baseline runs for all valid requests in both production and test mode, then aggregate the logs."""
    service = create_scratch_service(spark, data_dir, MovingAverage())
    start_time = time.monotonic()
    responses = service.answer(
        _read_forecast_requests(spark, data_dir).distinct()
    ).filter(requests.is_ok())
    for is_test in (False, True):
        for kind in ("train", "predict"):
            service.log(
                kind,
                responses.filter(F.col("endpoint") == kind),
                start_time,
                test=is_test,
            )
    return (
        service.workspace.logs.read_all()
        .groupBy("kind", "is_test", "country", "entry_date")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("unique_id").alias("distinct_ids"),
            F.max("forecast").alias("forecast"),
            F.max("model_version").alias("model_version"),
        )
    )
