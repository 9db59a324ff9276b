"""Plans that run the streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.ingest import ensure_daily_store
from tallycast.jobs.serving import ForecastService
from tallycast.models.average import MovingAverage
from tallycast.models.base import forecast
from tallycast.plans.inputs import (
    read_history_lines,
    read_production_batches,
    read_production_stream,
    result,
)
from tallycast.plans.serving import create_scratch_service
from tallycast.sources.tables import stream_table
from tallycast.streaming.forecasts import (
    FORECAST_TRACKING,
    LIVE_FORECASTS,
    refresh_forecasts,
    track_forecast,
)
from tallycast.streaming.service import LogMonitor, PredictRequestHandler
from tallycast.streaming.totals import (
    ClosedDayPublisher,
    InvoiceFolderWatcher,
    upsert_running_totals,
)
from tallycast.workspace import Workspace


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current daily totals per country, handling late and redelivered nightly batches."""
    workspace = Workspace.scratch(spark)
    upsert_running_totals(workspace, read_production_stream(spark, data_dir))
    return result(
        workspace.daily_store.read(),
        "date",
        "country",
        "price",
        "times_viewed",
        "line_count",
    )


def forecast_from_every_source(
    workspace: Workspace, data_dir: str, invoice_folder: str
) -> DataFrame:
    """Forecast from one daily store populated by the history, a batch load, the line stream and a watched folder.

    The batch load ingests the exports of all completed months. The stream then redelivers those along with the rest.
    """
    spark = workspace.spark
    service = ForecastService(workspace, lambda: read_history_lines(spark, data_dir))
    ensure_daily_store(workspace, service.load_lines)
    batches = read_production_batches(spark, data_dir)
    export_month = F.trunc(F.col("exported_at").cast("date"), "month")
    workspace.daily_store.merge(
        batches.filter(
            export_month < F.lit(batches.agg(F.max(export_month)).first()[0])
        )
    )
    upsert_running_totals(workspace, read_production_stream(spark, data_dir))
    InvoiceFolderWatcher(workspace, invoice_folder).follow()

    series = service.series
    moving_average = MovingAverage()
    baseline = forecast(series.latest_values(moving_average.n_steps), moving_average)
    history_totals = series.rows.groupBy("country").agg(
        F.count("*").cast("int").alias("active_days"),
        F.sum("price").alias("history_revenue"),
        F.sum("times_viewed").alias("history_views"),
    )
    forecasts = (
        service.forecast_all()
        .selectExpr("series AS country", "origin", "forecast_total")
        .join(
            baseline.selectExpr("country", "forecast_total AS baseline_total"),
            "country",
        )
        .join(history_totals, "country")
    )
    return result(
        forecasts,
        "country",
        "origin",
        *history_totals.columns[1:],
        "baseline_total",
        "forecast_total"
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final daily totals per country, each published once after allowing 35 days for late data."""
    publisher = ClosedDayPublisher(Workspace.scratch(spark))
    publisher.follow(read_production_stream(spark, data_dir))
    return result(publisher.published(), "*")


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the baseline forecast for each series as nightly batches extend the history."""
    workspace = Workspace.scratch(spark)
    refresh_forecasts(
        workspace,
        read_history_lines(spark, data_dir),
        read_production_stream(spark, data_dir),
    )
    return workspace.table(LIVE_FORECASTS).read()


def stream_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast made at the end of the history with actual daily sales from the stream."""
    workspace = Workspace.scratch(spark)
    track_forecast(
        workspace,
        read_history_lines(spark, data_dir),
        read_production_stream(spark, data_dir),
    )
    return result(workspace.table(FORECAST_TRACKING).read(), "*")


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce one baseline response for each predict request as it arrives."""
    handler = PredictRequestHandler(
        create_scratch_service(spark, data_dir, MovingAverage())
    )
    handler.follow(stream_table(spark, data_dir, "forecast_requests"))
    return handler.responses()


def stream_predict_log_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed predict logs into daily request counts, runtimes and missing forecasts per model version."""
    monitor = LogMonitor(Workspace.scratch(spark))
    monitor.follow(stream_table(spark, data_dir, "run_log_lines"))
    return monitor.read()
