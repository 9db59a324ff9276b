"""Backtest queries that evaluate the forecasters on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.selection import CANDIDATES
from tallycast.models.average import MovingAverage
from tallycast.models.base import HORIZON
from tallycast.models.custom import SIMPLE_FORECASTERS
from tallycast.operators import backtest
from tallycast.operators.lines import filter_not_null
from tallycast.operators.series import Calendar, DailySeries, aggregate_block_totals
from tallycast.plans.inputs import (
    read_all_sales,
    load_country_series,
    read_history_lines,
    result,
)
from tallycast.workspace import Workspace

AVERAGE_WINDOWS = (5, 7, 14, 28, 70)


def backtest_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each series' last three 30-day blocks, returning its forecasts and MAE."""
    scores = backtest.backtest_averages(
        load_country_series(spark, data_dir), [MovingAverage()]
    )
    return scores.select("country", "fold", "fold_start", "actual", "predicted", "mae")


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average, boosted trees and ARIMA for comparison."""
    scores = backtest.backtest(load_country_series(spark, data_dir), CANDIDATES)
    return scores.select(
        "country", "model", "fold", "fold_start", "actual", "predicted", "mae"
    )


def backtest_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for a comparison chart: revenue per 30-day block, with one column per forecaster."""
    table = backtest.comparison_table(load_country_series(spark, data_dir), CANDIDATES)
    return result(
        table,
        "country",
        "block_start",
        "price AS revenue",
        *(model.name for model in CANDIDATES)
    )


def backtest_custom_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three custom Python forecasters and flag the folds where each failed."""
    scores = backtest.backtest(load_country_series(spark, data_dir), SIMPLE_FORECASTERS)
    status = F.when(F.col("predicted").isNull(), "failed").otherwise("ok")
    return scores.select(
        "country", "model", "fold", status.alias("status"), "actual", "predicted"
    )


def tune_average_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate moving-average windows and flag the best one for each series."""
    return backtest.tune_average(load_country_series(spark, data_dir), AVERAGE_WINDOWS)


def backtest_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline at the finest grain: per country and stream."""
    return backtest.backtest_average_from_lines(
        read_history_lines(spark, data_dir), ["country", "stream_id"]
    )


def revenue_30_day_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series into 30-day blocks aligned with the backtest folds, for comparison with the forecasts."""
    blocks = aggregate_block_totals(
        load_country_series(spark, data_dir, "times_viewed"), HORIZON
    ).withColumn(
        "role",
        F.when(F.col("blocks_back") < backtest.FOLDS, "test").otherwise("training"),
    )
    return result(
        blocks, "country", "block_start", "role", "price AS revenue", "times_viewed"
    )


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline forecast and the actuals for every historical origin, and return the table."""
    forecasts = backtest.walk_forward_average(load_country_series(spark, data_dir))
    return (
        Workspace.scratch(spark)
        .table("walk_forward")
        .replace(forecasts.sortWithinPartitions("country", "origin"))
    )


def walk_forward_weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest boosted trees over the production period, with daily forecasts and weekly retraining."""
    history_calendar = Calendar.of(
        filter_not_null(read_history_lines(spark, data_dir), "country")
    )
    return backtest.walk_forward_boosted(
        DailySeries.from_lines(read_all_sales(spark, data_dir)), history_calendar.end
    )
