"""Batch training and prediction with a daily forecaster.

Requests have ``request_id``, ``received_at``, ``endpoint``, ``country`` and ``entry_date``. Retries are exact
duplicate rows and get a single response. Requests for the same series and origin share one fit.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallycast.jobs import LoadLines
from tallycast.jobs.ingest import (
    ensure_daily_store,
    load_invoices,
    load_invoices_by_position,
)
from tallycast.models.base import HORIZON, Forecaster, forecast, sum_daily_values
from tallycast.models.boosting import BoostedTrees
from tallycast.operators.backtest import backtest_histories, errors_by_model
from tallycast.operators.lines import MODELLING_FIELDS, with_date
from tallycast.operators.requests import (
    get_endpoint_requests,
    is_ok,
    get_latest_train_requests,
    get_requested_origins,
    require,
    validate_forecast_requests,
)
from tallycast.operators.series import DailySeries
from tallycast.placement import broadcast_if_small, materialize, spread
from tallycast.sources.run_logs import LogKind
from tallycast.workspace import Workspace

MODEL_VERSION = "1.1"
RESPONSE_FIELDS = (
    "request_id",
    "status",
    "series",
    "origin",
    "model",
    "forecast_total",
    "forecast",
)
# Maps each supported measure to the name used for its total.
MEASURES = {"price": "revenue", "times_viewed": "views"}

_MODEL_KEY = ["series", "origin"]
_RESULT_FIELDS = ("model", "forecast_total", "forecast", "metric", "metric_value")


def serialize_fits(fits: DataFrame) -> DataFrame:
    """Convert fits to the model store schema shared by all forecasters, with ``parameters`` as JSON."""
    return fits.select(
        *_MODEL_KEY,
        *_RESULT_FIELDS,
        "fit.forecasts",
        F.to_json("fit").alias("parameters"),
    )


def _select_diagnostics(fits: DataFrame) -> DataFrame:
    """Keep only the scalar fields of ``fit``; responses do not need trees, coefficients or daily values."""
    scalar_fields = (
        field.name
        for field in fits.schema["fit"].dataType
        if isinstance(field.dataType, AtomicType)
    )
    return fits.withColumn(
        "fit", F.struct(*(F.col("fit")[name].alias(name) for name in scalar_fields))
    )


@dataclass
class ForecastService:
    """Serves one forecaster from a workspace. The daily store is built from ``load_lines`` if it does not exist.

    A forecast is the total of ``measure`` over ``horizon`` days. Models and log entries are tagged with both, so
    services can share a workspace. Runs with ``test`` write to the test logs, and their models are never served.
    The runtime logged for a request is that of its entire batch.
    """

    workspace: Workspace
    load_lines: LoadLines
    forecaster: Forecaster = BoostedTrees()
    version: str = MODEL_VERSION
    measure: str = "price"
    horizon: int = HORIZON

    def __post_init__(self) -> None:
        if self.measure not in MEASURES or self.horizon < 1:
            raise ValueError(
                f"Cannot forecast {self.horizon} days of {self.measure}; measures are {list(MEASURES)}"
            )

    @classmethod
    def on_folder(
        cls,
        workspace: Workspace,
        invoice_folder: str,
        *,
        by_position: bool = False,
        **kwargs,
    ) -> Self:
        """Create a service that builds its store from raw invoice files, matching columns by name or position."""
        if by_position:
            return cls(
                workspace,
                lambda: with_date(load_invoices_by_position(workspace, invoice_folder)),
                **kwargs,
            )
        return cls(
            workspace, lambda: load_invoices(workspace, invoice_folder), **kwargs
        )

    @cached_property
    def series(self) -> DailySeries:
        """A snapshot of the daily store, taken on first access."""
        return DailySeries.of(
            ensure_daily_store(self.workspace, self.load_lines).select(
                *MODELLING_FIELDS
            )
        )

    def forecast_all(self, *, test: bool = False) -> DataFrame:
        """Fit, save and log a forecast for every series, using the store's latest date as the origin."""
        start_time = time.monotonic()
        fits = self._fit(self.series.histories(history=self.measure))
        self._save(fits, test)
        self.log("predict", fits, start_time, test=test)
        return fits

    def serve(
        self,
        requests: DataFrame,
        endpoints: Sequence[LogKind] = ("train", "predict"),
        *,
        test: bool = False,
    ) -> DataFrame:
        """Process requests to ``endpoints``: fit and save their models, and log valid requests by endpoint."""
        start_time = time.monotonic()
        responses, fits = self._answer(
            requests.filter(F.col("endpoint").isin(*endpoints)).dropDuplicates(
                ["request_id"]
            )
        )
        self._save(fits, test)
        for endpoint in endpoints:
            self.log(
                endpoint,
                responses.filter(is_ok() & (F.col("endpoint") == endpoint)),
                start_time,
                test=test,
            )
        return responses

    def train(self, requests: DataFrame, *, test: bool = False) -> DataFrame:
        """Process ``train`` requests, returning each with its ``status`` and, if valid, its ``fit`` diagnostics."""
        return self.serve(requests, ["train"], test=test)

    def predict(self, requests: DataFrame, *, test: bool = False) -> DataFrame:
        """Serve ``predict`` requests from newly fitted models, and save those models."""
        return self.serve(requests, ["predict"], test=test)

    def predict_from_saved(
        self, requests: DataFrame, *, test: bool = False
    ) -> DataFrame:
        """Serve ``predict`` requests from saved models without fitting; the status is ``no_model`` if none exists."""
        start_time = time.monotonic()
        responses = self._look_up(get_endpoint_requests("predict", requests))
        self.log("predict", responses.filter(is_ok()), start_time, test=test)
        return responses

    def replay_from_saved(self, requests: DataFrame) -> DataFrame:
        """Replay ``predict_from_saved`` as of each request's timestamp, adding the ``train`` request for its model."""
        responses = self._look_up(get_endpoint_requests("predict", requests))
        train_requests = self._validate(
            get_endpoint_requests("train", requests)
        ).filter(is_ok())
        has_model = F.col("train_request_id").isNotNull()
        return (
            responses.join(
                get_latest_train_requests(responses, train_requests),
                "request_id",
                "left",
            )
            .withColumns(
                {name: F.when(has_model, F.col(name)) for name in _RESULT_FIELDS}
            )
            .transform(require, "train_request_id", otherwise="no_model")
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Serve already deduplicated requests without saving or logging; unsuccessful fits get status ``failed``."""
        return self._answer(requests)[0]

    def with_backtest(
        self, responses: DataFrame, forecasters: Sequence[Forecaster]
    ) -> DataFrame:
        """Add each forecaster's ``<name>_mae`` over the last three horizons up to each response's origin.

        The value is null if the history is too short.
        """
        scores = backtest_histories(
            self._histories(responses), forecasters, horizon=self.horizon
        )
        scores = scores.withColumnRenamed(self.series.key, "series")
        errors = materialize(
            errors_by_model(
                scores, _MODEL_KEY, [forecaster.name for forecaster in forecasters]
            )
        )
        return responses.join(broadcast_if_small(errors), _MODEL_KEY, "left")

    def log(
        self,
        kind: LogKind,
        responses: DataFrame,
        start_time: float,
        *,
        test: bool = False,
        once: str | None = None,
    ) -> None:
        """Append one log entry per response. ``start_time`` must come from ``time.monotonic``."""
        entries = responses.select(
            F.col("series").alias("country"),
            F.col("origin").alias("entry_date"),
            F.col("forecast_total").alias("forecast"),
            F.col("metric_value").alias("prediction_standard_error"),
            "metric",
            F.date_add("origin", 1).alias("first_day"),
            *(F.lit(value).alias(name) for name, value in self._labels().items()),
            F.lit(time.monotonic() - start_time).alias("runtime"),
        )
        self.workspace.logs.append(kind, entries, test=test, once=once)

    def _labels(self) -> dict[str, str | int]:
        return {
            "model_version": self.version,
            "measure": self.measure,
            "horizon": self.horizon,
        }

    def _histories(self, validated: DataFrame) -> DataFrame:
        return self.series.histories_until(
            get_requested_origins(validated), self.measure
        )

    def _answer(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Validate requests and fit their models, returning ``(responses, fits)``."""
        validated = materialize(self._validate(requests))
        fits = self._fit(self._histories(validated))
        results = broadcast_if_small(_select_diagnostics(fits).drop("history_days"))
        return (
            require(
                validated.join(results, _MODEL_KEY, "left"),
                "forecast_total",
                otherwise="failed",
            ),
            fits,
        )

    def _look_up(self, requests: DataFrame) -> DataFrame:
        models = self.workspace.forecasters.load(
            **self._labels(), is_test=False, required=False
        )
        results = broadcast_if_small(models.select(*_MODEL_KEY, *_RESULT_FIELDS))
        responses = validate_forecast_requests(requests, self.series).join(
            results, _MODEL_KEY, "left"
        )
        return materialize(require(responses, "forecast_total", otherwise="no_model"))

    def _validate(self, requests: DataFrame) -> DataFrame:
        return validate_forecast_requests(
            requests, self.series, self.forecaster.min_history
        )

    def _fit(self, histories: DataFrame) -> DataFrame:
        history = F.col("history")
        summary = {
            "history_days": F.size(history),
            f"history_{MEASURES[self.measure]}": sum_daily_values(history),
        }
        fits = (
            forecast(spread(histories), self.forecaster, self.horizon)
            .withColumns(summary)
            .drop("history")
        )
        return materialize(fits.withColumnRenamed(self.series.key, "series"))

    def _save(self, fits: DataFrame, test: bool) -> None:
        self.workspace.forecasters.save(
            serialize_fits(fits), **self._labels(), is_test=test
        )
