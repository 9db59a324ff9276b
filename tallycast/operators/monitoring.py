"""Monitoring metrics for served models, computed from server logs or the service's own log entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import date_spine, year_month
from tallycast.functions.text import requested_series
from tallycast.models.base import HORIZON
from tallycast.operators.lines import filter_not_null
from tallycast.operators.ordering import compute_cumulative_counts, quantile
from tallycast.operators.series import DailySeries, left_join_zero_fill
from tallycast.placement import spread


def _model_version() -> Column:
    return F.coalesce("model_version", F.lit("unknown")).alias("model_version")


def get_served_forecasts(
    entries: DataFrame, horizon: int = HORIZON, measure: str = "price"
) -> DataFrame:
    """Return non-test forecasts for one measure and horizon, deduplicated by ``unique_id``.

    ``entry_date`` is set to the day before the first forecast day. Logs without forecast metadata columns are
    assumed to forecast revenue for the ``horizon`` days after their ``entry_date``.
    """
    defaults = {
        "measure": F.lit("price"),
        "horizon": F.lit(horizon),
        "first_day": F.date_add("entry_date", 1),
    }
    entries = entries.withColumns(
        {name: value for name, value in defaults.items() if name not in entries.columns}
    )
    forecast_filter = (
        ~F.col("is_test")
        & (F.col("measure") == measure)
        & (F.col("horizon") == horizon)
    )
    row_number = F.row_number().over(
        Window.partitionBy("unique_id").orderBy("log_path", "line_no")
    )
    return (
        filter_not_null(
            entries.filter(forecast_filter),
            "unique_id",
            "forecast",
            "country",
            "entry_date",
        )
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .withColumns(
            {
                "series": requested_series(F.col("country")),
                "entry_date": F.date_sub("first_day", 1),
            }
        )
        .select("unique_id", "series", "entry_date", "model_version", "forecast")
    )


def with_actuals(
    forecasts: DataFrame,
    series: DailySeries,
    horizon: int = HORIZON,
    measure: str = "price",
) -> DataFrame:
    """Add ``actual`` and ``error`` to ``get_served_forecasts`` output.

    Both are null unless the horizon falls entirely within the calendar.
    """
    calendar = series.calendar
    is_within_calendar = F.col("entry_date").between(
        F.date_sub(calendar.start, 1), F.date_sub(calendar.end, horizon)
    )
    # Each day's sales contribute to the actuals of forecasts made on the preceding ``horizon`` days.
    actuals_df = (
        spread(series.rows, series.key)
        .withColumn(
            "entry_date",
            F.explode(date_spine(F.date_sub("date", horizon), F.date_sub("date", 1))),
        )
        .groupBy(F.col(series.key).alias("series"), "entry_date")
        .agg(F.sum(measure).cast("double").alias("actual"))
    )
    return (
        left_join_zero_fill(forecasts, actuals_df, ["series", "entry_date"])
        .withColumn("actual", F.when(is_within_calendar, F.col("actual")))
        .withColumn("error", F.col("forecast") - F.col("actual"))
    )


def compare_forecasts_to_actuals(
    entries: DataFrame,
    series: DailySeries,
    horizon: int = HORIZON,
    measure: str = "price",
) -> DataFrame:
    """Return served forecasts whose horizon falls within the calendar, with their ``actual`` and ``error``."""
    return filter_not_null(
        with_actuals(
            get_served_forecasts(entries, horizon, measure), series, horizon, measure
        ),
        "actual",
    )


def aggregate_errors_by_origin(forecast_errors: DataFrame) -> DataFrame:
    """Aggregate ``with_actuals`` output into an entry count, mean forecast and error per series and origin.

    ``month_mae`` and ``month_bias`` average the non-null errors per series and origin month, weighted by ``entries``.
    """
    month_window = Window.partitionBy("series", F.trunc("origin", "month"))
    weight = F.when(F.col("error").isNotNull(), F.col("entries"))

    def compute_monthly_mean(error: Column) -> Column:
        return F.sum(error * weight).over(month_window) / F.sum(weight).over(
            month_window
        )

    # When all forecasts are equal, use that value directly to avoid floating-point error from averaging.
    mean_forecast = F.when(
        F.min("forecast") == F.max("forecast"), F.min("forecast")
    ).otherwise(F.avg("forecast"))
    return (
        forecast_errors.groupBy("series", F.col("entry_date").alias("origin"))
        .agg(
            F.count("*").alias("entries"),
            mean_forecast.alias("forecast"),
            F.max("actual").alias("actual"),
        )
        .withColumn("error", F.col("forecast") - F.col("actual"))
        .withColumns(
            {
                "month_mae": compute_monthly_mean(F.abs("error")),
                "month_bias": compute_monthly_mean(F.col("error")),
            }
        )
    )


def compute_monthly_drift(forecast_errors: DataFrame) -> DataFrame:
    """Compute accuracy and bias per series, model version and month from ``compare_forecasts_to_actuals`` output."""
    abs_error = F.abs("error")
    month_index = F.year("month") * 12 + F.month("month")
    prior_month_window = (
        Window.partitionBy("series", "model_version")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    return (
        forecast_errors.groupBy(
            "series", _model_version(), F.trunc("entry_date", "month").alias("month")
        )
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(abs_error).alias("mae"),
            F.avg("error").alias("bias"),
            F.try_divide(F.sum(abs_error), F.sum(F.abs("actual"))).alias(
                "relative_error"
            ),
        )
        .withColumns(
            {
                "previous_mae": F.max("mae").over(prior_month_window),
                "month": year_month(F.col("month")),
            }
        )
        .withColumnRenamed("month", "year_month")
    )


def summarize_runtimes(entries: DataFrame) -> DataFrame:
    """Compute run counts and runtime statistics, with exact percentiles, per ``kind``, month and model version."""
    keys = ["kind", "year_month", "model_version"]
    runs_df = (
        filter_not_null(entries.filter(~F.col("is_test")), "logged_at", "runtime")
        .select("kind", "unique_id", "logged_at", "model_version", "runtime")
        .distinct()
        .select(
            "kind",
            year_month(F.col("logged_at")).alias("year_month"),
            _model_version(),
            "runtime",
        )
    )
    return (
        compute_cumulative_counts(runs_df, keys, "runtime")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("runs"),
            (F.sum(F.col("runtime") * F.col("n_rows")) / F.sum("n_rows")).alias(
                "mean_runtime"
            ),
            quantile("runtime", 500).alias("median_runtime"),
            quantile("runtime", 950).alias("p95_runtime"),
            F.max("runtime").alias("max_runtime"),
        )
    )


def aggregate_daily_load(entries: DataFrame) -> DataFrame:
    """Aggregate requests, missing forecasts and runtimes per day and model version. Also supports streaming input."""
    return (
        filter_not_null(entries.filter(~F.col("is_test")), "logged_at")
        .select("unique_id", "logged_at", "forecast", "model_version", "runtime")
        .dropDuplicates()
        .groupBy(F.col("logged_at").cast("date").alias("date"), _model_version())
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("forecast").isNull()).alias("missing_forecasts"),
            F.avg("runtime").alias("mean_runtime"),
            F.max("runtime").alias("max_runtime"),
        )
    )
