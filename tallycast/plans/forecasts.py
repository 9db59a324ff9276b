"""Forecast queries that use the last date of the sales history as the forecast origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.functions.numbers import total
from tallycast.jobs.selection import publish_best_forecasts, publish_pooled_booster
from tallycast.models.arima import Arima
from tallycast.models.average import MovingAverage
from tallycast.models.base import forecast, explode_forecasts, sum_daily_values
from tallycast.models.boosting import BoostedTrees
from tallycast.models.pooled_boosting import train_pooled_booster
from tallycast.operators.lines import is_price_outlier, filter_not_null
from tallycast.operators.series import (
    Calendar,
    DailySeries,
    aggregate_daily_totals,
    latest_values,
)
from tallycast.placement import spread, tasks_sized_for
from tallycast.plans.inputs import load_country_series, read_history_lines, result
from tallycast.workspace import Workspace

QUARTER_DAYS = 90


def next_30_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30-day revenue per country and worldwide using a moving average."""
    model = MovingAverage()
    forecast_df = forecast(
        load_country_series(spark, data_dir).latest_values(model.n_steps), model
    )
    return forecast_df.select(
        "country", "origin", "first_day", "last_day", "forecast_total", "forecast"
    )


def forecast_quarter_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue and views for the next 90 days using a recursive moving average."""
    series = load_country_series(spark, data_dir, "times_viewed")
    model = MovingAverage()
    histories_df = series.recent(model.n_steps).histories(
        revenue="price", views="times_viewed"
    )
    forecast_cols = {
        name: model.fit(F.col(name), QUARTER_DAYS)["forecasts"]
        for name in ("revenue", "views")
    }
    daily_df = histories_df.withColumns(forecast_cols).select(
        "country", "origin", F.posexplode(F.arrays_zip(*forecast_cols))
    )
    step = F.col("pos") + 1
    return daily_df.select(
        "country", step.alias("step"), F.date_add("origin", step).alias("date"), "col.*"
    ).withColumn(
        "revenue_to_date",
        F.sum("revenue").over(Window.partitionBy("country").orderBy("step")),
    )


def forecast_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price outliers per series and compute the baseline forecast with and without them."""
    is_outlier = is_price_outlier()
    price = F.col("price")
    series = DailySeries.of(
        filter_not_null(read_history_lines(spark, data_dir), "date", "country")
        .groupBy("date", "country")
        .agg(
            total(price).alias("raw"),
            total(F.when(~is_outlier, price)).alias("cleaned"),
            total(F.when(is_outlier, price)).alias("outlier_revenue"),
            F.count_if(is_outlier).alias("outlier_lines"),
        )
    )
    outlier_aggs = (
        F.sum(name).alias(name) for name in ("outlier_lines", "outlier_revenue")
    )
    report_df = series.rows.groupBy("country").agg(*outlier_aggs)
    model = MovingAverage()
    for name in ("raw", "cleaned"):
        forecast_df = forecast(series.latest_values(model.n_steps, name), model)
        report_df = report_df.join(
            forecast_df.select(
                "country", F.col("forecast_total").alias(f"{name}_total")
            ),
            "country",
        )
    return result(report_df, "*")


def forecast_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30-day revenue for every stream in the catalogue using a moving average."""
    lines_df = filter_not_null(read_history_lines(spark, data_dir), "stream_id")
    model = MovingAverage()
    latest_df = latest_values(
        lines_df, "stream_id", Calendar.of(lines_df), model.n_steps
    )
    forecast_total = model.total(
        [F.get("history", day) for day in range(model.n_steps)]
    ).alias("forecast_total")
    return latest_df.select(
        "stream_id", "origin", F.col("history").alias("latest_values"), forecast_total
    )


def forecast_boosted_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days with one boosted-tree model per series, refitting after each predicted day."""
    daily_df = explode_forecasts(
        forecast(
            spread(load_country_series(spark, data_dir).histories()), BoostedTrees()
        )
    )
    return daily_df.select(
        "country", "step", "date", "forecast", "fit.label_sd", "fit.train_rmse"
    )


def fit_arima_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ARIMA model per series and return its order, coefficients and diagnostics."""
    fits_df = forecast(
        spread(load_country_series(spark, data_dir).histories()), Arima()
    ).select("country", "fit.*")
    coefficient_exprs = ("level", "level_se", "get(ar, 0) AS ar", "ma")
    return result(
        fits_df,
        "country",
        "series_variance",
        "arima_order",
        *coefficient_exprs,
        "residual_mse",
    )


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days with one ARIMA model per series."""
    daily_df = explode_forecasts(
        forecast(spread(load_country_series(spark, data_dir).histories()), Arima())
    )
    return result(
        daily_df,
        "country",
        "step",
        "date",
        "fit.arima_order",
        "fit.level",
        "get(fit.ar, 0) AS ar",
        "forecast",
    )


def select_best_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' 30-day forecast from the model with the lowest backtest error."""
    best_df = publish_best_forecasts(
        Workspace.scratch(spark), load_country_series(spark, data_dir)
    )
    return best_df.select(
        "country",
        "origin",
        "average_mae",
        "boosted_mae",
        "arima_mae",
        "model",
        "forecast_total",
    )


def forecast_boosted_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty days per country from one boosted model that has learnt from all countries."""
    histories_df = DailySeries.from_lines(
        read_history_lines(spark, data_dir), worldwide=False
    ).histories()
    daily_df = explode_forecasts(
        publish_pooled_booster(
            Workspace.scratch(spark), histories_df, "country_revenue"
        )
    )
    return daily_df.select(
        "country", "step", "date", "forecast", "fit.label_sd", "fit.train_rmse"
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error of the ``forecast_boosted_pooled`` model after each boosting iteration."""
    histories_df = DailySeries.from_lines(
        read_history_lines(spark, data_dir), worldwide=False
    ).histories()
    return train_pooled_booster(histories_df).learning_curve(histories_df)


def forecast_stream_views_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30-day views per stream with a single boosted-tree model trained on all streams."""
    lines_df = read_history_lines(spark, data_dir)
    booster = BoostedTrees()
    views_df = aggregate_daily_totals(lines_df, ["stream_id"]).select(
        "date", "stream_id", "times_viewed"
    )
    with tasks_sized_for(lines_df):
        # Partition by stream so that later stages shuffle one row per stream instead of one per day.
        series = DailySeries.of(
            spread(views_df, "stream_id"), "stream_id", worldwide=False
        )
        model = train_pooled_booster(series.histories(history="times_viewed"), booster)
    latest_df = series.latest_values(booster.n_steps, "times_viewed").filter(
        F.lit(model.training_rows > 0)
    )
    return forecast(latest_df, model).select(
        "stream_id",
        sum_daily_values(F.col("history")).cast("bigint").alias("recent_views"),
        F.col("forecast_total").alias("forecast_views"),
        "fit.label_sd",
        "fit.train_rmse",
    )
