"""Append-only run logs for training and prediction jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.logs import filter_by_log_paths
from tallycast.sources.versioned import AppendTable

LogKind = Literal["train", "predict"]

# Each log schema starts with the fields of the servers' text logs, in the same order.
_REQUEST_FIELDS = {"country": "string", "entry_date": "date"}
_TARGET_FIELDS = {"measure": "string", "horizon": "int"}
_FIELDS = {
    "train": {
        **_REQUEST_FIELDS,
        "runtime": "double",
        "model_version": "string",
        **_TARGET_FIELDS,
        "first_date": "date",
        "rmse": "double",
        "duration": "string",
        "note": "string",
    },
    "predict": {
        "forecast": "double",
        **_REQUEST_FIELDS,
        "prediction_standard_error": "double",
        "model_version": "string",
        "runtime": "double",
        **_TARGET_FIELDS,
        "first_day": "date",
        "metric": "string",
    },
}


class RunLogs:
    """Run logs partitioned by kind and write month, such as ``predict-2025-04``, plus one test log per kind.

    ``runtime`` is in seconds. ``metric`` names the model-specific error metric in ``prediction_standard_error``.
    ``forecast`` is the total of ``measure`` over ``horizon`` days starting at ``first_day``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(
        self,
        kind: LogKind,
        entries: DataFrame,
        *,
        test: bool = False,
        once: str | None = None,
    ) -> None:
        """Append entries to the log with a unique ID and a timestamp. Missing fields are set to null."""
        now = datetime.now(UTC).replace(tzinfo=None)
        log_df = entries.select(
            F.expr("uuid()").alias("unique_id"),
            F.lit(now.isoformat()).cast("timestamp_ntz").alias("timestamp"),
            *(
                (F.col(name) if name in entries.columns else F.lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in _FIELDS[kind].items()
            ),
        )
        if not (once and self._log(kind, test).exists(once)):
            self._log(kind, test, f"{now:%Y-%m}").append(log_df, once)

    def read(
        self, kind: LogKind, *, test: bool = False, month: str | None = None
    ) -> DataFrame:
        """Read the test log, the log for one ``YYYY-MM`` month, or all monthly logs. Fails if no log matches."""
        return self._log(kind, test, month).read()

    def read_all(self) -> DataFrame:
        """Union all logs with a ``kind`` column, as input for the monitoring operators. Fails if no log exists.

        ``log_path`` is the log name. ``line_no`` is the version number of the append, shared by all its entries.
        """
        logs = [
            self._located(kind, test)
            for kind in _FIELDS
            for test in (False, True)
            if self._log(kind, test).exists()
        ]
        if not logs:
            raise FileNotFoundError(f"There is no log in {self._path}")
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), logs
        )

    def first_entries(self, log_paths: Sequence[str] = ()) -> DataFrame:
        """Return each log's first entry as ``content``, without ID and timestamp. Fails if a requested log has none."""
        content = F.lit(None)
        for kind, fields in _FIELDS.items():
            string_cols = (
                F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields
            )
            content = F.when(F.col("kind") == kind, F.array(*string_cols)).otherwise(
                content
            )
        first_content = F.min_by(
            content, F.struct("line_no", "country", "entry_date", "unique_id")
        )
        grouped_logs = filter_by_log_paths(self.read_all(), log_paths).groupBy(
            "log_path"
        )
        return grouped_logs.agg(
            F.min("line_no").alias("line_no"), first_content.alias("content")
        )

    def _located(self, kind: LogKind, test: bool) -> DataFrame:
        log_name, version = (
            F.regexp_extract(
                "_metadata.file_path", r"([^/]+)/(\d+)-[^/]+/[^/]+$", group
            )
            for group in (1, 2)
        )
        entries = self.read(kind, test=test)
        missing_cols = {
            name: F.lit(None).cast(data_type)
            for fields in _FIELDS.values()
            for name, data_type in fields.items()
            if name not in entries.columns
        }
        metadata_cols = {
            "log_path": log_name,
            "line_no": version.cast("bigint"),
            "logged_at": F.col("timestamp"),
        }
        return entries.withColumns(
            {
                **missing_cols,
                **metadata_cols,
                "kind": F.lit(kind),
                "is_test": F.lit(test),
            }
        )

    def _log(self, kind: LogKind, test: bool, month: str | None = None) -> AppendTable:
        period = "test" if test else month or "????-??"
        return AppendTable(self._spark, f"{self._path}/{kind}-{period}")
