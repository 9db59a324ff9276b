"""Shared interface and helpers for daily forecasters, which map one series per row to one forecast per row."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 30


class Forecaster(Protocol):
    """Forecasts a daily series. ``metric`` names the field of the fit struct that is logged with each forecast."""

    name: str
    metric: str | None
    min_history: int

    def fit(self, history: Column, horizon: int) -> Column:
        """Fit the model to an array of daily values, oldest first, and return a struct.

        The struct contains ``forecasts``, an array of ``horizon`` values, along with the model's parameters and
        diagnostics. ``forecasts`` is null if the history is null or cannot be forecast.
        """


def model_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a ``pandas_udf`` decorator for expensive functions that must run once per row and not be reordered.

    The UDF is marked non-deterministic to stop the optimizer from duplicating it into inferred filters
    and pushing those below a repartition. The models themselves are deterministic.
    """
    return lambda func: F.pandas_udf(func, return_type).asNondeterministic()


def forecast(
    histories: DataFrame, forecaster: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Fit each ``history`` that is long enough, and add the ``fit`` struct, forecast period, total and metric.

    ``forecast`` is ``forecast_total`` in whole currency units, truncated toward zero.
    """
    fitted = histories.where(F.size("history") >= forecaster.min_history).withColumn(
        "fit", forecaster.fit(F.col("history"), horizon)
    )
    metric_value = F.col("fit")[forecaster.metric] if forecaster.metric else F.lit(None)
    return fitted.withColumns(
        {
            "model": F.lit(forecaster.name),
            "metric": F.lit(forecaster.metric).cast("string"),
            "metric_value": metric_value.cast("double"),
            "first_day": F.date_add("origin", 1),
            "last_day": F.date_add("origin", horizon),
            "forecast_total": sum_daily_values(F.col("fit.forecasts")),
        }
    ).withColumn("forecast", F.col("forecast_total").try_cast("bigint"))


def explode_forecasts(fitted: DataFrame) -> DataFrame:
    """Explode fitted series into one row per ``step``, with its ``date`` and daily ``forecast``."""
    exploded = fitted.drop("forecast").select(
        "*", F.posexplode("fit.forecasts").alias("step", "forecast")
    )
    return exploded.withColumn("step", F.col("step") + 1).withColumn(
        "date", F.date_add("origin", "step")
    )


def sum_daily_values(values: Column) -> Column:
    """Sum an array in order, rounding off floating-point error so that 30 days of 4.10 truncate to 123, not 122."""
    return F.round(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), 9)
