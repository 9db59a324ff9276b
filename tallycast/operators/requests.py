"""Request validation. An invalid request gets an error ``status`` instead of failing its batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import parse_date
from tallycast.functions.text import requested_series
from tallycast.operators.ordering import forward_fill
from tallycast.operators.series import DailySeries
from tallycast.placement import broadcast_if_small, materialize

OK = "ok"


def is_ok() -> Column:
    return F.col("status") == OK


def require(answers: DataFrame, column: str, otherwise: str) -> DataFrame:
    """Set ``status`` to ``otherwise`` for valid requests where ``column`` is null."""
    return answers.withColumn(
        "status",
        F.when(is_ok() & F.col(column).isNull(), otherwise).otherwise(F.col("status")),
    )


def get_endpoint_requests(endpoint: str, requests: DataFrame) -> DataFrame:
    """Filter requests to one endpoint and deduplicate by ``request_id``. Supports streaming DataFrames."""
    return requests.filter(F.col("endpoint") == endpoint).dropDuplicates(["request_id"])


def validate_forecast_requests(
    requests: DataFrame, series: DailySeries, min_history: int = 1
) -> DataFrame:
    """Resolve each request's ``country`` and optional ``entry_date`` string to a series and a forecast origin.

    ``status`` is the first of ``missing_country``, ``bad_date``, ``date_out_of_range``,
    ``unknown_country``, ``insufficient_history`` and ``ok`` that applies. ``series``, ``origin`` and
    ``history_days`` are populated only for the last two.
    """
    calendar = series.calendar
    known_series = series.names().select(
        F.col(series.key).alias("series"), F.lit(True).alias("known")
    )
    entry_date = F.col("entry_date")
    origin = F.col("origin")
    history_days = F.datediff(origin, calendar.start) + 1
    status = (
        F.when(F.col("country").isNull(), "missing_country")
        .when(entry_date.isNotNull() & origin.isNull(), "bad_date")
        .when(
            ~F.coalesce(origin.between(calendar.start, calendar.end), F.lit(False)),
            "date_out_of_range",
        )
        .when(F.col("known").isNull(), "unknown_country")
        .when(history_days < min_history, "insufficient_history")
        .otherwise(OK)
    )
    is_resolved = F.col("status").isin(OK, "insufficient_history")
    resolved_columns = {
        "series": F.col("series"),
        "origin": origin,
        "history_days": history_days,
    }
    return (
        requests.withColumns(
            {
                "series": requested_series(F.col("country")),
                "origin": F.when(entry_date.isNull(), calendar.end).otherwise(
                    parse_date(entry_date, padded=False)
                ),
            }
        )
        .join(broadcast_if_small(known_series), "series", "left")
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(is_resolved, value)
                for name, value in resolved_columns.items()
            }
        )
        .drop("known", "country", "entry_date")
    )


def get_requested_origins(
    validated_requests: DataFrame, key: str = "country"
) -> DataFrame:
    """Return the distinct (series, ``origin``) pairs of the valid requests."""
    return (
        validated_requests.filter(is_ok())
        .select(F.col("series").alias(key), "origin")
        .distinct()
    )


def get_latest_train_requests(
    validated_requests: DataFrame, train_requests: DataFrame
) -> DataFrame:
    """As-of join each valid request to the latest training request with the same series and origin.

    Returns ``request_id`` and ``train_request_id``, which is null if there is no match at or before ``received_at``.
    The join is a union and a sorted forward fill, which avoids a row explosion on hot keys.
    """
    columns = ["series", "origin", "received_at", "request_id"]
    train_events = train_requests.select(
        *columns,
        F.lit(False).alias("asks"),
        F.col("request_id").alias("train_request_id")
    )
    lookup_events = validated_requests.filter(is_ok()).select(
        *columns, F.lit(True).alias("asks")
    )
    events = train_events.unionByName(lookup_events, allowMissingColumns=True)
    filled = forward_fill(
        events,
        ["series", "origin"],
        ["received_at", "asks", "request_id"],
        "train_request_id",
    )
    return filled.filter("asks").select("request_id", "train_request_id")


def join_request_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Join each scoring request to the feature row of its series and its ``year``, ``month`` and ``day``.

    ``status`` is the first of ``unknown_series``, ``bad_date`` (a part is missing or not all digits),
    ``date_out_of_range`` and ``ok`` that applies. The feature columns are null unless the status is ``ok``.
    """
    features = materialize(features)
    all_digits = F.coalesce(
        F.concat("year", "month", "day").rlike(r"\A\d*\z"), F.lit(False)
    )
    date = F.when(
        all_digits, parse_date(F.concat_ws("-", "year", "month", "day"), padded=False)
    )
    status = (
        F.when(F.col("known").isNull(), "unknown_series")
        .when(~all_digits, "bad_date")
        .when(F.col("found").isNull(), "date_out_of_range")
        .otherwise(OK)
    )
    return (
        requests.withColumns({"series": F.col("country"), "date": date})
        .join(
            broadcast_if_small(
                features.select("series", F.lit(True).alias("known")).distinct()
            ),
            "series",
            "left",
        )
        .join(
            broadcast_if_small(features.withColumn("found", F.lit(True))),
            ["series", "date"],
            "left",
        )
        .withColumn("status", status)
        .withColumn("date", F.when(is_ok(), F.col("date")))
        .drop("known", "found", "country", "year", "month", "day")
    )
