"""An adapter for user-defined forecast functions, plus three baseline forecasters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column

from tallycast.models.base import model_udf


@dataclass(frozen=True)
class CustomForecaster:
    """A forecaster that calls ``function(values, horizon)`` with each series' daily values, oldest first.

    If the function raises, or does not return exactly ``horizon`` finite numbers, the forecast for that series
    is null and the result's ``error`` field holds the reason. The job does not fail.
    """

    name: str
    function: Callable[[np.ndarray, int], Sequence[float]]
    min_history: int = 1
    metric = None

    def fit(self, history: Column, horizon: int) -> Column:
        @model_udf("forecasts array<double>, error string")
        def fit_custom(histories: pd.Series) -> pd.DataFrame:
            results = [self._attempt(values, horizon) for values in histories]
            return pd.DataFrame(results, columns=["forecasts", "error"])

        return fit_custom(history)

    def _attempt(
        self, values: np.ndarray | None, horizon: int
    ) -> tuple[np.ndarray | None, str | None]:
        if values is None:
            return None, None
        try:
            forecasts = np.asarray(self.function(values.copy(), horizon), dtype=float)
        except Exception as error:
            return None, repr(error)
        if forecasts.shape != (horizon,) or not np.isfinite(forecasts).all():
            return None, f"expected {horizon} finite values"
        return forecasts, None


def last_value(values: np.ndarray, horizon: int) -> np.ndarray:
    """Return a naive forecast that repeats the last observed value."""
    return np.full(horizon, values[-1])


def last_week(values: np.ndarray, horizon: int) -> np.ndarray:
    """Return a seasonal naive forecast that repeats the last seven days."""
    return np.resize(values[-7:], horizon)


def active_median(values: np.ndarray, horizon: int) -> np.ndarray:
    """Return a constant forecast equal to the median non-zero daily revenue."""
    if not values.any():
        raise ValueError("the series has no day with revenue")
    return np.full(horizon, np.median(values[values != 0]))


SIMPLE_FORECASTERS = tuple(
    CustomForecaster(func.__name__, func)
    for func in (last_value, last_week, active_median)
)
