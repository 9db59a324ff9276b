"""Streaming jobs that serve prediction requests and monitor server logs."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallycast.jobs.serving import RESPONSE_FIELDS, ForecastService
from tallycast.operators.logs import parse_log_entries
from tallycast.operators.monitoring import aggregate_daily_load
from tallycast.operators.requests import get_endpoint_requests, is_ok
from tallycast.sources.versioned import AppendTable
from tallycast.streaming.runner import follow
from tallycast.workspace import Workspace


class PredictRequestHandler:
    """Appends one response per ``predict`` request, and one log entry per forecast, each exactly once."""

    def __init__(self, service: ForecastService):
        self._service = service
        self._responses = AppendTable(
            service.workspace.spark, service.workspace.path("responses")
        )

    def follow(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start serving requests. Retries can arrive at any time, so deduplication state retains every request ID."""
        return follow(
            self._service.workspace,
            "responses",
            get_endpoint_requests("predict", requests),
            self._take_in,
            every,
        )

    def responses(self) -> DataFrame:
        return self._responses.read(
            "request_id bigint, status string, series string, origin date, forecast_total double, forecast bigint"
        )

    def _take_in(self, requests: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently. A replay after a restart writes only the missing outputs."""
        start_time = time.monotonic()
        idempotency_key = f"responses{batch_id}"
        # Use a fresh copy of the service to pick up the current state of the daily store.
        responses = replace(self._service).answer(requests)
        self._service.log(
            "predict", responses.filter(is_ok()), start_time, once=idempotency_key
        )
        self._responses.append(responses.select(*RESPONSE_FIELDS), once=idempotency_key)


class LogMonitor:
    """Tracks request counts, runtimes and missing forecasts per day and model version from streamed predict logs."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._table = workspace.table("predict_monitor")

    def follow(self, log_lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start monitoring. Duplicates can arrive at any time, so deduplication state retains every entry."""
        daily_metrics = aggregate_daily_load(parse_log_entries(log_lines, "predict"))
        return follow(
            self._workspace,
            "predict_monitor",
            daily_metrics,
            self._replace,
            every,
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        return self._table.read(
            "date date, model_version string, requests bigint, missing_forecasts bigint, "
            "mean_runtime double, max_runtime double"
        )

    def _replace(self, daily_metrics: DataFrame, _: int) -> None:
        self._table.replace(daily_metrics)
