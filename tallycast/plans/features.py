"""Activity series, lookback features, and samples and train/test splits for supervised models."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.jobs.forests import load_cached_series
from tallycast.operators.activity import (
    COUNTS,
    daily_activity,
    top_series,
    zero_fill_months,
)
from tallycast.operators.backtest import baseline_scores
from tallycast.operators.features import FEATURES, feature_table, standardize
from tallycast.operators.requests import join_request_features
from tallycast.operators.sampling import with_sample_flag, with_train_test_splits
from tallycast.plans.inputs import read_history_lines, result
from tallycast.sources.tables import read_table
from tallycast.workspace import Workspace


def build_series_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache and return daily activity worldwide and for the top ten countries."""
    cache = load_cached_series(
        Workspace.scratch(spark), lambda: read_history_lines(spark, data_dir)
    )
    return result(cache, "series", "date", *COUNTS, "year_month", "revenue")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily features and the 30-day target for the series covered by ``build_series_cache``."""
    return feature_table(
        top_series(read_history_lines(spark, data_dir), count_streams=False), "series"
    )


def lookup_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feature row for each scoring request, with an error ``status`` if there is no match."""
    features = build_feature_table(spark, data_dir)
    request_features = join_request_features(
        read_table(spark, data_dir, "scoring_requests"), features
    )
    return request_features.select("request_id", "status", "date", *FEATURES)


def features_for_every_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and 30-day target for all countries, however small."""
    activity = daily_activity(read_history_lines(spark, data_dir), count_streams=False)
    return feature_table(zero_fill_months(activity, "country"), "country")


def country_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows of ``features_for_every_country``."""
    return features_for_every_country(spark, data_dir).filter("is_training")


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic sample of exactly 30% of each country's training rows."""
    sampled = with_sample_flag(country_training_rows(spark, data_dir), "country")
    return sampled.select("country", "date", "n_rows", "sample_rows", "in_sample")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of each country's training rows for testing, in both a time-based and a random split."""
    split = with_train_test_splits(country_training_rows(spark, data_dir), "country")
    return split.select("country", "date", "test_rows", "time_split", "shuffled_split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each country's features using the mean and standard deviation of its training rows."""
    scaled = standardize(features_for_every_country(spark, data_dir), "country")
    return scaled.select("country", "date", "is_training", *FEATURES)


def baseline_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of naive predictors per country, as a baseline for trained models."""
    return baseline_scores(country_training_rows(spark, data_dir), "country")
