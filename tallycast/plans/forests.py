"""Queries for random forests that predict a 30-day total directly."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.jobs import forests
from tallycast.jobs.selection import backtest_against_forests, evaluate_pooled_forest
from tallycast.models.forest import ForestSearch
from tallycast.operators.activity import top_series
from tallycast.plans.features import build_feature_table, country_training_rows
from tallycast.plans.inputs import read_all_sales, read_history_lines
from tallycast.sources.tables import read_table
from tallycast.workspace import Workspace

NEXT_VERSION = "0.2"

_RESULT_COLUMNS = ("target_sd", "criterion", "n_trees", "rmse")


def _create_trained_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark)
    forests.train_forests(workspace, lambda: read_history_lines(spark, data_dir))
    return workspace


def train_series_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate, save and log a forest for the worldwide series and each of the top ten countries."""
    models_df = forests.train_forests(
        Workspace.scratch(spark), lambda: read_history_lines(spark, data_dir)
    )
    return models_df.select(
        "series",
        "model_name",
        "n_rows",
        "test_rows",
        "first_date",
        "last_date",
        *_RESULT_COLUMNS
    )


def train_forests_test_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a smoke test of ``train_series_forests`` without modifying production models or logs."""
    models_df = forests.train_forests(
        Workspace.scratch(spark), lambda: read_history_lines(spark, data_dir), test=True
    )
    return models_df.select(
        "series", "model_name", "n_rows", "sample_rows", "test_rows", *_RESULT_COLUMNS
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold grid search scores for each top series with enough rows, flagging its best candidate."""
    training_df = forests.filter_trainable_series(
        build_feature_table(spark, data_dir).filter("is_training")
    )
    scores_df = ForestSearch().cross_validate(training_df, ["series"])
    fold_cols = ("fold", "fold_start", "fold_rows", "r2")
    return scores_df.select(
        "series", "criterion", "n_trees", *fold_cols, "mean_r2", "is_best"
    )


def score_requests_with_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the saved forests and log the predictions."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    responses_df = forests.score_requests(
        _create_trained_workspace(spark, data_dir), requests_df
    )
    return responses_df.select("request_id", "status", "date", "target", "y_pred")


def score_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score every date of each series with its saved forest and publish the predictions."""
    predictions_df = forests.score_all_dates(_create_trained_workspace(spark, data_dir))
    return predictions_df.select(
        "series", "date", "model_name", "is_training", "target", "y_pred"
    )


def retrain_forests_on_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next model version on history plus nightly batches and compare it with the previous version."""
    comparison_df = forests.retrain_forests(
        _create_trained_workspace(spark, data_dir),
        lambda: read_all_sales(spark, data_dir, "invoice", "stream_id"),
        forests.FOREST_VERSION,
        NEXT_VERSION,
    )
    return comparison_df.select(
        "series",
        "change",
        "old_rows",
        "new_rows",
        "unseen_rows",
        "old_rmse",
        "new_rmse",
    )


def pooled_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one forest, tuned on all countries together, predicts for each country's latest rows."""
    predictions_df = evaluate_pooled_forest(
        Workspace.scratch(spark), country_training_rows(spark, data_dir), "country"
    )
    return predictions_df.select("country", "date", "target", "y_pred", "n_trees")


def compare_direct_and_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the direct forest (without look-ahead) and recursive models on the same folds for model selection."""
    scores_df = backtest_against_forests(
        top_series(read_history_lines(spark, data_dir), count_streams=False)
    )
    return scores_df.select(
        "series",
        "model",
        "fold",
        "fold_start",
        "forest_rows",
        "actual",
        "predicted",
        "mae",
    )
