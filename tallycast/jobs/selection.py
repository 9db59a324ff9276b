"""Jobs that run model selection or train pooled models, then publish forecasts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.jobs.forests import FOREST_VERSION, filter_trainable_series
from tallycast.jobs.serving import MODEL_VERSION, serialize_fits
from tallycast.models.arima import Arima
from tallycast.models.average import MovingAverage
from tallycast.models.base import HORIZON, Forecaster, forecast
from tallycast.models.boosting import BoostedTrees
from tallycast.models.forest import ForestSearch, apply_forests
from tallycast.models.pooled_boosting import PooledModel, train_pooled_booster
from tallycast.models.pooled_forest import apply_pooled_forest, train_pooled_forest
from tallycast.operators.backtest import (
    backtest,
    select_best_models,
    split_folds,
    predict_folds,
    with_mae,
)
from tallycast.operators.features import feature_table
from tallycast.operators.sampling import with_train_test_splits
from tallycast.operators.series import DailySeries
from tallycast.placement import materialize, spread
from tallycast.workspace import Workspace

CANDIDATES = (MovingAverage(), BoostedTrees(), Arima())


def publish_best_forecasts(
    workspace: Workspace,
    series: DailySeries,
    candidates: Sequence[Forecaster] = CANDIDATES,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Select each series' ``model`` by backtest, refit on the full history, save it and return its forecast total."""
    best_models = select_best_models(
        backtest(series, candidates),
        series.key,
        [candidate.name for candidate in candidates],
    )
    selected = materialize(
        spread(
            best_models.join(series.histories(), series.key).withColumnRenamed(
                series.key, "series"
            )
        )
    )
    refitted = (
        serialize_fits(forecast(selected.filter(F.col("model") == model.name), model))
        for model in candidates
    )
    models = materialize(reduce(DataFrame.unionByName, refitted))
    workspace.forecasters.save(
        models, model_version=version, measure="price", horizon=HORIZON, is_test=False
    )
    totals = models.select("series", "forecast_total")
    return (
        selected.drop("history")
        .join(totals, "series", "left")
        .withColumnRenamed("series", series.key)
    )


def backtest_against_forests(
    activity: DataFrame,
    candidates: Sequence[Forecaster] = CANDIDATES,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Backtest the direct-forecast forest against the daily ``candidates`` on each activity series' last three folds.

    To avoid leakage, each fold's forest is tuned and fitted only on the ``forest_rows`` whose 30-day target window
    ends before the fold starts. A fold is included if it has enough such rows and its first day has features.
    All models are evaluated on the same folds.
    """
    activity = materialize(activity)
    daily = F.sort_array(
        F.collect_list(
            F.struct("date", F.col("revenue").cast("double").alias("revenue"))
        )
    )
    folds = split_folds(
        activity.groupBy("series").agg(
            F.max("date").alias("origin"), daily["revenue"].alias("history")
        )
    )
    folds = materialize(
        folds.withColumn("cut", F.struct("series", "fold")).drop("origin")
    )
    features = materialize(
        feature_table(activity, "series").join(
            folds.select("series", "cut", "fold_start"), "series"
        )
    )

    fold_starts = features.filter(F.col("date") == F.col("fold_start"))
    prior_rows = features.filter(F.datediff("fold_start", "date") >= HORIZON).join(
        fold_starts, "cut", "left_semi"
    )
    training = materialize(filter_trainable_series(prior_rows, "cut"))
    valid_folds = folds.join(
        training.groupBy("cut").agg(F.count("*").cast("int").alias("forest_rows")),
        "cut",
    )
    forest_preds = apply_forests(
        fold_starts, search.fit_best(training, ["cut"]), "cut", "predicted"
    )
    forest_preds = valid_folds.drop("history").join(
        forest_preds.select("cut", F.lit("forest").alias("model"), "predicted"), "cut"
    )
    return with_mae(
        predict_folds(valid_folds, candidates).unionByName(forest_preds).drop("cut"),
        ["series"],
    )


def publish_pooled_booster(
    workspace: Workspace,
    histories: DataFrame,
    subject: str,
    booster: BoostedTrees = BoostedTrees(),
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Train and save one pooled model across ``histories``, then reload it to forecast each series."""
    eligible_histories = histories.filter(F.size("history") >= booster.min_history)
    model = train_pooled_booster(eligible_histories, booster)
    workspace.pooled_boosters.save(
        model.to_frame(workspace.spark), subject=subject, model_version=version
    )
    return forecast(
        eligible_histories, load_pooled_booster(workspace, subject, version)
    )


def load_pooled_booster(
    workspace: Workspace, subject: str, version: str = MODEL_VERSION
) -> PooledModel:
    return PooledModel.from_row(
        workspace.pooled_boosters.load(subject=subject, model_version=version).first()
    )


def evaluate_pooled_forest(
    workspace: Workspace,
    training: DataFrame,
    key_col: str,
    version: str = FOREST_VERSION,
    **train_kwargs,
) -> DataFrame:
    """Tune and save a pooled forest with each series' latest rows held out, then score them with the saved model.

    The model is stored in the ``models/pooled_forest/<version>`` table. ``train_kwargs`` are passed to
    ``train_pooled_forest``.
    """
    split_df = materialize(with_train_test_splits(training, key_col))
    model = train_pooled_forest(
        split_df.filter(F.col("time_split") == "train"), key_col, **train_kwargs
    )
    saved_model = workspace.table(f"models/pooled_forest/{version}").replace(model)
    return apply_pooled_forest(
        split_df.filter(F.col("time_split") == "test"), saved_model
    )
