"""Per-series ARIMA with a constant term, fitted by conditional least squares (Box and Jenkins 1970)."""

from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column

from tallycast.models.base import model_udf

_FIT_FIELDS = {
    "forecasts": "array<double>",
    "series_variance": "double",
    "arima_order": "string",
    "level": "double",
    "level_se": "double",
    "ar": "array<double>",
    "ma": "array<double>",
    "residual_mse": "double",
}

_TOLERANCE = 1e-8
# An inverse AR root with a modulus above this threshold is treated as a unit root.
_MAX_INVERSE_ROOT = 0.999


@dataclass(frozen=True)
class Arima:
    """Tries each ``(p, d, q)`` in ``orders`` until one converges to a stationary, invertible fit within ``max_steps``.

    If a series is constant or no order fits, the model falls back to a mean forecast with order ``constant``.
    ``level`` is the mean of the differenced series. Both ``ar`` and ``ma`` use the positive sign convention.
    """

    orders: tuple[tuple[int, int, int], ...] = ((1, 0, 5), (1, 1, 3))
    name: str = "arima"
    max_steps: int = 500
    metric = "level_se"
    min_history = 1

    def fit(self, history: Column, horizon: int) -> Column:
        @model_udf(
            ", ".join(f"{name} {data_type}" for name, data_type in _FIT_FIELDS.items())
        )
        def fit_arima(histories: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                [self._fit_series(values, horizon) for values in histories]
            )

        return fit_arima(history)

    def _fit_series(self, values: np.ndarray | None, horizon: int) -> dict:
        fit = dict.fromkeys(_FIT_FIELDS)
        if values is None or not len(values):
            return fit
        is_constant = np.ptp(values) == 0
        fit["series_variance"] = 0.0 if is_constant else values.var()
        for order in () if is_constant else self.orders:
            with suppress(np.linalg.LinAlgError):
                if estimate := _fit_order(values, order, horizon, self.max_steps):
                    return fit | estimate
        level = values[0] if is_constant else values.mean()
        return fit | {
            "arima_order": "constant",
            "level": level,
            "forecasts": np.full(horizon, level),
        }


def _fit_order(
    values: np.ndarray, order: tuple[int, int, int], horizon: int, max_steps: int
) -> dict | None:
    """Return the fit fields, or ``None`` if the series is too short or the fit is unconverged or non-stationary."""
    p, d, q = order
    if len(values) - d <= p + q + 1:
        return None
    differenced = np.diff(values, d)
    mean = differenced.mean()
    scale = max(differenced.std(), np.spacing(np.abs(values).max()))
    params = _least_squares((differenced - mean) / scale, p, q, max_steps)
    if params is None:
        return None
    level = mean + scale * params[0]
    ar = params[1 : p + 1]
    ma = params[p + 1 :]
    if _max_inverse_root(-ar) > _MAX_INVERSE_ROOT:
        return None

    residuals, jacobian = _residuals_and_jacobian(differenced - level, ar, ma)
    mse = np.mean(residuals**2)
    # Forecast recursively: future values are replaced by their forecasts and future shocks are 0.
    deviations = np.append(differenced - level, np.zeros(horizon))
    shocks = np.append(residuals, np.zeros(horizon))
    for day in range(len(differenced), len(deviations)):
        deviations[day] = (
            ar[::-1] @ deviations[day - p : day] + ma[::-1] @ shocks[day - q : day]
        )
    forecasts = level + deviations[len(differenced) :]
    for degree in reversed(range(d)):
        forecasts = np.diff(values, degree)[-1] + forecasts.cumsum()
    return {
        "forecasts": forecasts,
        "arima_order": f"{p},{d},{q}",
        "level": level,
        "level_se": max(np.sqrt(mse / (jacobian[0] @ jacobian[0])), np.spacing(scale)),
        "ar": ar,
        "ma": ma,
        "residual_mse": mse,
    }


def _least_squares(
    values: np.ndarray, p: int, q: int, max_steps: int
) -> np.ndarray | None:
    """Estimate the level, stationary AR and invertible MA terms by damped Gauss-Newton, or ``None`` if unconverged."""

    def evaluate(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray | None, np.ndarray | None]:
        ar, ma = params[1 : p + 1], params[p + 1 :]
        if max(_max_inverse_root(-ar), _max_inverse_root(ma)) >= 1 - 1e-4:
            return np.inf, None, None
        residuals, jacobian = _residuals_and_jacobian(values - params[0], ar, ma)
        return (
            np.mean(residuals**2),
            jacobian @ residuals / len(values),
            jacobian @ jacobian.T / len(values),
        )

    params, damping = np.zeros(1 + p + q), 1e-2
    loss, gradient, hessian = evaluate(params)
    for _ in range(max_steps):
        step = -np.linalg.solve(hessian + damping * np.eye(len(params)), gradient)
        if -gradient @ step <= _TOLERANCE * loss:
            return params
        trial = evaluate(params + step)
        if trial[0] < loss:
            params, (loss, gradient, hessian), damping = (
                params + step,
                trial,
                max(damping / 4, 1e-9),
            )
        else:
            damping *= 8
    return None


def _residuals_and_jacobian(
    deviations: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step residuals and their Jacobian (one row per parameter), assuming presample values of 0."""
    num_days = len(deviations)
    fft_size = 2 << num_days.bit_length()
    frequency_response = np.fft.rfft(_reciprocal(np.append(1, ma), num_days), fft_size)

    def invert_ma(signal: np.ndarray) -> np.ndarray:
        return np.fft.irfft(
            np.fft.rfft(signal, fft_size) * frequency_response, fft_size
        )[:num_days]

    def invert_ar(signal: np.ndarray) -> np.ndarray:
        return np.convolve(signal, np.append(1, -ar))[:num_days]

    def get_lags(signal: np.ndarray, max_lag: int) -> list[np.ndarray]:
        return [
            np.append(np.zeros(lag), signal[:-lag]) for lag in range(1, max_lag + 1)
        ]

    resid = invert_ma(invert_ar(deviations))
    d_level = invert_ma(invert_ar(np.ones(num_days)))
    return resid, -np.array(
        [
            d_level,
            *get_lags(invert_ma(deviations), len(ar)),
            *get_lags(invert_ma(resid), len(ma)),
        ]
    )


def _reciprocal(polynomial: np.ndarray, length: int) -> np.ndarray:
    """Compute the power series of ``1 / polynomial``, doubling the number of terms on each iteration."""
    series = np.ones(1)
    while len(series) < length:
        remainder = np.append(np.convolve(series, polynomial)[len(series) :], 0)
        series = np.append(series, -np.convolve(series, remainder)[: len(series)])
    return series[:length]


def _max_inverse_root(coefs: np.ndarray) -> float:
    """Return the largest inverse root modulus of ``1 + coefs[0] z + ...``. The filter is stable if it is below 1."""
    return np.abs(np.roots(np.append(1, coefs))).max(initial=0)
