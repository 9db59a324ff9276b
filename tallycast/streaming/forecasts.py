"""Refresh baseline forecasts, or track them against actuals, from a stream of dated and numbered invoice lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.jobs.ingest import ensure_daily_store
from tallycast.models.average import MovingAverage
from tallycast.models.base import forecast, explode_forecasts
from tallycast.operators.series import DailySeries, left_join_zero_fill
from tallycast.streaming.runner import follow
from tallycast.workspace import Workspace

LIVE_FORECASTS = "live_forecasts/forecasts"
FORECAST_TRACKING = "forecast_tracking/comparison"


def refresh_forecasts(
    workspace: Workspace,
    history: DataFrame,
    batches: DataFrame,
    model: MovingAverage = MovingAverage(),
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite ``LIVE_FORECASTS`` on each micro-batch. ``history`` initializes the daily store if it is missing."""
    daily_store = workspace.daily_store
    forecast_table = workspace.table(LIVE_FORECASTS)

    def publish_forecasts() -> None:
        series = DailySeries.of(daily_store.read().select("date", "country", "price"))
        forecasts = forecast(series.latest_values(model.n_steps), model)
        forecast_table.replace(
            forecasts.select(
                "country",
                "origin",
                F.col("history").alias("latest_values"),
                "forecast_total",
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_store.merge(batch_df)
        publish_forecasts()

    if not forecast_table.exists():
        ensure_daily_store(workspace, lambda: history)
        publish_forecasts()
    return follow(workspace, "live_forecasts", batches, process_batch, every)


def track_forecast(
    workspace: Workspace,
    history: DataFrame,
    batches: DataFrame,
    model: MovingAverage = MovingAverage(),
    every: str | None = None,
) -> StreamingQuery:
    """Snapshot a daily forecast per country from the daily store and track it against actuals in ``FORECAST_TRACKING``.

    ``history`` initializes the daily store if it is missing.
    """
    forecast_table = workspace.table("forecast_tracking/forecast")
    daily_store = workspace.daily_store
    comparison_table = workspace.table(FORECAST_TRACKING)

    def publish_comparison() -> None:
        cumulative_window = Window.partitionBy("country").orderBy("step")
        actuals = daily_store.read().select(
            "country", "date", F.col("price").alias("actual")
        )
        running_totals = {
            f"{name}_to_date": F.sum(name).over(cumulative_window)
            for name in ("forecast", "actual")
        }
        comparison_table.replace(
            left_join_zero_fill(
                forecast_table.read(), actuals, ["country", "date"]
            ).withColumns(running_totals)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_store.merge(batch_df)
        publish_comparison()

    if not forecast_table.exists():
        daily_totals = ensure_daily_store(workspace, lambda: history)
        series = DailySeries.of(
            daily_totals.select("date", "country", "price"), worldwide=False
        )
        daily_forecasts = explode_forecasts(
            forecast(series.latest_values(model.n_steps), model)
        )
        forecast_table.replace(
            daily_forecasts.select("country", "step", "date", "forecast")
        )
    if not comparison_table.exists():
        publish_comparison()
    return follow(workspace, "forecast_tracking", batches, process_batch, every)
