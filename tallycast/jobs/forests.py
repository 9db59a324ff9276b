"""Jobs that train, version and score one random forest per top series."""

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.text import duration_label, model_name
from tallycast.jobs import LoadLines
from tallycast.jobs.ingest import load_invoices
from tallycast.models.base import HORIZON
from tallycast.models.forest import ForestSearch, apply_forests
from tallycast.operators.activity import top_series
from tallycast.operators.backtest import rmse
from tallycast.operators.features import feature_table
from tallycast.operators.requests import OK, is_ok, join_request_features, require
from tallycast.operators.sampling import (
    SAMPLE_FRACTION,
    random_sort_key,
    with_sample_flag,
    with_train_test_splits,
)
from tallycast.placement import materialize
from tallycast.sources.model_store import NoModelError
from tallycast.workspace import Workspace

FOREST_VERSION = "0.1"
# Model name prefixes for production and test runs.
PREFIX = "sl"
TEST_PREFIX = "test"
# Minimum row count that leaves two rows in each of five cross-validation folds after a 25% holdout.
MIN_ROWS = 14

_MODEL_NOTE = "random forest on look-back features"
_REJECTION_MESSAGES = {
    "bad_date": "is not made of digits",
    "date_out_of_range": "is not among the series' days",
}


def filter_trainable_series(features: DataFrame, key_col: str = "series") -> DataFrame:
    """Keep feature rows only for series with at least ``MIN_ROWS`` rows."""
    with_counts = features.withColumn(
        "_rows", F.count("*").over(Window.partitionBy(key_col))
    )
    return with_counts.filter(F.col("_rows") >= MIN_ROWS).drop("_rows")


def _with_revenue_metadata(entries: DataFrame) -> DataFrame:
    return entries.withColumns({"measure": F.lit("price"), "horizon": F.lit(HORIZON)})


def load_cached_series(
    workspace: Workspace, load_lines: LoadLines, *, refresh: bool = False
) -> DataFrame:
    """Read cached activity for the top series, building the cache first if it is missing or ``refresh`` is set."""
    if refresh or not workspace.series_cache.exists():
        workspace.series_cache.replace(top_series(load_lines()))
    return workspace.series_cache.read()


def train_forests(
    workspace: Workspace,
    load_lines: LoadLines,
    *,
    version: str = FOREST_VERSION,
    test: bool = False,
    refresh: bool = False,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Tune, evaluate, save and log a forest per series, and return one summary row per model.

    A ``test`` run samples rows from two series, worldwide and the top-ranked country, and writes only
    under the test prefix and to the test log.
    """
    start_time = time.monotonic()
    activity = load_cached_series(workspace, load_lines, refresh=refresh)
    training = feature_table(
        activity.filter("place <= 1") if test else activity, "series"
    ).filter("is_training")
    sampled = (
        with_sample_flag(training, "series", SAMPLE_FRACTION if test else 1)
        .withColumn(
            "target_sd", F.stddev_pop("target").over(Window.partitionBy("series"))
        )
        .filter(F.col("in_sample") & (F.col("sample_rows") >= MIN_ROWS))
    )
    prefix = TEST_PREFIX if test else PREFIX
    tuned_models = _tune_and_score(
        materialize(with_train_test_splits(sampled, "series")), search
    )
    models = materialize(
        tuned_models.withColumn(
            "model_name", model_name(prefix, F.col("series"), version)
        )
    )
    workspace.forests.save(models, prefix=prefix, model_version=version)
    runtime = F.lit(time.monotonic() - start_time)
    entries = models.withColumnsRenamed(
        {"series": "country", "last_date": "entry_date"}
    ).withColumns(
        {
            "runtime": runtime,
            "duration": duration_label(runtime),
            "model_version": F.lit(version),
            "note": F.lit(_MODEL_NOTE),
        }
    )
    workspace.logs.append("train", _with_revenue_metadata(entries), test=test)
    return models.drop("forest")


def _tune_and_score(df: DataFrame, search: ForestSearch) -> DataFrame:
    """Run two hyperparameter searches together: on the train split for holdout RMSE, and on all rows for serving."""
    is_test_row = F.col("shuffled_split") == "test"
    search_df = df.withColumn("is_trial", F.explode(F.lit([True, False]))).filter(
        ~(F.col("is_trial") & is_test_row)
    )
    fold_order = F.when(F.col("is_trial"), random_sort_key("series", "folds"))
    forests = materialize(
        search.fit_best(search_df, ["series", "is_trial"], fold_order)
    )
    metrics = (
        apply_forests(df.filter(is_test_row), forests.filter("is_trial"), "series")
        .groupBy("series")
        .agg(F.bround(rmse("y_pred")).cast("bigint").alias("rmse"))
    )
    summary = df.groupBy(
        "series", "n_rows", "sample_rows", "test_rows", "target_sd"
    ).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return (
        forests.filter("NOT is_trial")
        .drop("is_trial")
        .join(summary, "series")
        .join(metrics, "series")
    )


def score_all_dates(
    workspace: Workspace,
    *,
    version: str = FOREST_VERSION,
    prefix: str = PREFIX,
    required: bool = True,
) -> DataFrame:
    """Overwrite the ``forest_predictions`` table with each saved forest's ``y_pred`` for all of its feature rows.

    If no matching forest exists, raises when ``required`` is set and returns an empty DataFrame otherwise.
    """
    models = workspace.forests.load(
        prefix=prefix, model_version=version, required=required
    )
    scored = apply_forests(_load_cached_features(workspace), models, "series")
    with_metadata = scored.join(
        models.select("series", "model_name", "n_rows"), "series"
    )
    return workspace.table("forest_predictions").replace(
        with_metadata.sortWithinPartitions("series", "date")
    )


def train_and_predict_from_folder(
    workspace: Workspace, invoice_folder: str, *, version: str = FOREST_VERSION
) -> DataFrame:
    """Train and save forests from raw invoice files, and return predictions for each month's 15th and last day."""
    train_forests(
        workspace, lambda: load_invoices(workspace, invoice_folder), version=version
    )
    is_report_date = (F.dayofmonth("date") == 15) | (
        F.col("date") == F.last_day("date")
    )
    return score_all_dates(workspace, version=version, required=False).filter(
        is_report_date
    )


def score_request(
    workspace: Workspace,
    series: str,
    year: str | int,
    month: str | int,
    day: str | int,
    *,
    version: str = FOREST_VERSION,
    test: bool = False,
) -> DataFrame:
    """Score and log a single request, returning one row. Reads only that series' forest and cached daily data.

    Raises ``NoModelError`` if the series has no forest, and ``ValueError`` for a non-numeric or out-of-range date.
    """
    fields = {
        "country": series,
        "year": str(year),
        "month": str(month),
        "day": str(day),
        "is_test": test,
    }
    request = workspace.spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in fields.items())
    )
    response = score_requests(workspace, request, version=version, series=series)
    if (status := response.first().status) != OK:
        if status in _REJECTION_MESSAGES:
            raise ValueError(
                f"The date {year}-{month}-{day} {_REJECTION_MESSAGES[status]}"
            )
        raise NoModelError(
            f"The series {series} is no longer in the cache; train again"
        )
    return response


def score_requests(
    workspace: Workspace,
    requests: DataFrame,
    *,
    version: str = FOREST_VERSION,
    prefix: str = PREFIX,
    series: str | None = None,
) -> DataFrame:
    """Score requests with the saved forests, optionally restricted to one ``series``, and log each prediction.

    Each feature row is scored once, regardless of request volume; requests are then joined to the predictions.
    """
    start_time = time.monotonic()
    series_filter = {} if series is None else {"series": series}
    models = workspace.forests.load(
        prefix=prefix, model_version=version, **series_filter
    )
    features = materialize(_load_cached_features(workspace, series))
    predictions = apply_forests(features, models, "series").select(
        "series", "date", "target", "y_pred"
    )
    scored = features.select("series", "date").join(
        predictions, ["series", "date"], "left"
    )
    responses = materialize(
        require(join_request_features(requests, scored), "y_pred", otherwise="no_model")
    )

    entries = (
        responses.filter(is_ok())
        .select(
            "is_test",
            F.col("series").alias("country"),
            F.col("date").alias("entry_date"),
            F.col("date").alias("first_day"),
            F.col("y_pred").alias("forecast"),
            F.lit(time.monotonic() - start_time).alias("runtime"),
            F.lit(version).alias("model_version"),
        )
        .transform(_with_revenue_metadata)
    )
    for test in (False, True):
        workspace.logs.append(
            "predict",
            entries.filter(F.col("is_test").eqNullSafe(True) == test),
            test=test,
        )
    return responses


def retrain_forests(
    workspace: Workspace, load_lines: LoadLines, old_version: str, new_version: str
) -> DataFrame:
    """Refresh the cache, train ``new_version``, and compare both versions on dates after the old training cutoff."""
    train_forests(workspace, load_lines, version=new_version, refresh=True)
    old_models, new_models = (
        materialize(
            workspace.forests.load(prefix=PREFIX, model_version=version, required=False)
        )
        for version in (old_version, new_version)
    )
    unseen_features = (
        _load_cached_features(workspace)
        .join(old_models.select("series", "last_date"), "series")
        .filter(F.col("is_training") & (F.col("date") > F.col("last_date")))
    )
    metrics = (
        apply_forests(
            apply_forests(unseen_features, old_models, "series", "old"),
            new_models,
            "series",
            "new",
        )
        .groupBy("series")
        .agg(
            F.count("*").cast("int").alias("unseen_rows"),
            rmse("old").alias("old_rmse"),
            rmse("new").alias("new_rmse"),
        )
    )
    change = (
        F.when(F.col("old_rows").isNull(), "new")
        .when(F.col("new_rows").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        old_models.select("series", F.col("n_rows").alias("old_rows"))
        .join(
            new_models.select("series", F.col("n_rows").alias("new_rows")),
            "series",
            "full",
        )
        .join(metrics, "series", "left")
        .withColumns(
            {
                "change": change,
                "unseen_rows": F.when(
                    change == "kept", F.coalesce("unseen_rows", F.lit(0))
                ),
            }
        )
    )


def _load_cached_features(workspace: Workspace, series: str | None = None) -> DataFrame:
    return feature_table(workspace.series_cache.read(series), "series")
