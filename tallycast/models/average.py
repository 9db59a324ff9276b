"""The moving-average baseline, written in SQL expressions only."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.models.base import HORIZON


@dataclass(frozen=True)
class MovingAverage:
    """Each forecast day is the mean of the ``n_steps`` days before it, earlier forecasts included."""

    n_steps: int = 5
    name: str = "average"
    metric = None

    @property
    def min_history(self) -> int:
        return self.n_steps

    def fit(self, history: Column, horizon: int) -> Column:
        def latest(values: Column) -> Column:
            return F.slice(values, -self.n_steps, self.n_steps)

        def add_day(values: Column, _: Column) -> Column:
            window_sum = F.aggregate(
                latest(values), F.lit(0.0), lambda running, value: running + value
            )
            return F.array_append(values, window_sum / self.n_steps)

        continued = F.aggregate(
            F.sequence(F.lit(1), F.lit(horizon)),
            latest(history).cast("array<double>"),
            add_day,
        )
        forecasts = F.when(
            F.size(history) >= self.n_steps,
            F.slice(continued, self.n_steps + 1, horizon),
        )
        return F.struct(
            forecasts.alias("forecasts"), F.lit(self.n_steps).alias("n_steps")
        )

    def total(self, latest: Sequence[Column], horizon: int = HORIZON) -> Column:
        """The forecast total from the ``latest`` ``n_steps`` days, oldest first, by way of ``weights``."""
        return sum(
            weight * value
            for weight, value in zip(
                self.weights(horizon), reversed(latest), strict=True
            )
        )

    def weights(self, horizon: int = HORIZON) -> list[float]:
        """What one unit sold 0, 1, 2, ... days before the origin adds to the forecast total.

        The forecast is linear in its inputs, so a total is a weighted sum. Jobs with millions of
        forecasts use this to skip both the recursion and the days without sales.
        """
        days = list(np.eye(self.n_steps)[::-1])
        for _ in range(horizon):
            days.append(np.mean(days[-self.n_steps :], axis=0))
        return np.sum(days[self.n_steps :], axis=0).tolist()
