"""Backtesting and walk-forward evaluation of forecasters on held-out data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import date_spine
from tallycast.functions.numbers import total
from tallycast.models.average import MovingAverage
from tallycast.models.base import HORIZON, Forecaster, sum_daily_values
from tallycast.models.boosting import BoostedTrees
from tallycast.operators.lines import filter_not_null
from tallycast.operators.sampling import with_train_test_splits
from tallycast.operators.series import Calendar, DailySeries, aggregate_block_totals
from tallycast.placement import spread

FOLDS = 3


def split_folds(
    histories: DataFrame, n_folds: int = FOLDS, horizon: int = HORIZON
) -> DataFrame:
    """Split each history into one row per ``fold``, numbered oldest first.

    Folds are the last ``n_folds`` blocks of ``horizon`` days up to ``origin``. Each row has the block's
    ``fold_start`` and ``actual`` total, with ``history`` truncated to the preceding days.
    """
    holdout_days = (n_folds + 1 - F.col("fold")) * horizon
    train_days = F.size("history") - holdout_days
    return (
        histories.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
        .filter(train_days >= 0)
        .withColumns(
            {
                "fold_start": F.date_sub("origin", holdout_days - 1),
                "actual": sum_daily_values(F.slice("history", train_days + 1, horizon)),
                "history": F.slice("history", 1, train_days),
            }
        )
    )


def predict_folds(
    folds: DataFrame, forecasters: Sequence[Forecaster], horizon: int = HORIZON
) -> DataFrame:
    """Replace each ``history`` with one row per ``model`` and its ``predicted`` total, null if the fit failed."""
    predictions = (
        F.struct(
            F.lit(forecaster.name).alias("model"),
            sum_daily_values(
                forecaster.fit(F.col("history"), horizon)["forecasts"]
            ).alias("predicted"),
        )
        for forecaster in forecasters
    )
    fold_cols = folds.drop("history").columns
    return (
        spread(folds)
        .select(*fold_cols, F.array(*predictions).alias("outcomes"))
        .select(*fold_cols, F.inline("outcomes"))
    )


def with_mae(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the mean absolute error across folds per key and model, null if any fold failed."""
    abs_error = F.abs(F.col("predicted") - F.col("actual"))
    window = Window.partitionBy(*keys, "model").orderBy("fold")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return scores.withColumn(
        "mae",
        F.when(
            F.min(abs_error.isNotNull()).over(window), F.avg(abs_error).over(window)
        ),
    )


def backtest_histories(
    histories: DataFrame,
    forecasters: Sequence[Forecaster],
    n_folds: int = FOLDS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run an expanding-window backtest on the last ``n_folds`` blocks of each ``history``.

    Returns one row per history, ``model`` and ``fold``, with the block's ``actual`` and ``predicted`` totals
    and the model's ``mae``. A history is skipped unless the days before its first fold cover both ``horizon``
    and every forecaster's ``min_history``.
    """
    min_days = n_folds * horizon + max(
        horizon, *(forecaster.min_history for forecaster in forecasters)
    )
    folds_df = split_folds(
        histories.filter(F.size("history") >= min_days), n_folds, horizon
    )
    return with_mae(
        predict_folds(folds_df, forecasters, horizon), histories.drop("history").columns
    )


def backtest(
    series: DailySeries,
    forecasters: Sequence[Forecaster],
    n_folds: int = FOLDS,
    horizon: int = HORIZON,
    measure: str = "price",
) -> DataFrame:
    """Run ``backtest_histories`` on one measure of every series, up to the end of the calendar."""
    return backtest_histories(
        series.histories(history=measure), forecasters, n_folds, horizon
    ).drop("origin")


def comparison_table(
    series: DailySeries, forecasters: Sequence[Forecaster], horizon: int = HORIZON
) -> DataFrame:
    """Return ``aggregate_block_totals`` with a prediction column per forecaster, populated for backtested blocks."""
    predictions_df = (
        backtest(series, forecasters, horizon=horizon)
        .groupBy(series.key, F.col("fold_start").alias("block_start"))
        .pivot("model", [forecaster.name for forecaster in forecasters])
        .agg(F.max("predicted"))
    )
    return aggregate_block_totals(series, horizon).join(
        predictions_df, [series.key, "block_start"], "left"
    )


def errors_by_model(
    scores: DataFrame, keys: Sequence[str], model_names: Sequence[str]
) -> DataFrame:
    """Pivot backtest results to one row per key with a ``<name>_mae`` column per model."""
    mae_aggs = (
        F.max(F.when(F.col("model") == name, F.col("mae"))).alias(f"{name}_mae")
        for name in model_names
    )
    return scores.groupBy(*keys).agg(*mae_aggs)


def select_best_models(
    scores: DataFrame, key: str, model_names: Sequence[str]
) -> DataFrame:
    """Return ``errors_by_model`` with the lowest-MAE ``model``. Ties are broken by ``model_names`` order."""
    mae_cols = {name: F.col(f"{name}_mae") for name in model_names}
    min_mae = F.array_min(F.array(*mae_cols.values()))
    best_model = F.coalesce(
        *(F.when(mae == min_mae, name) for name, mae in mae_cols.items())
    )
    return errors_by_model(scores, [key], model_names).withColumn("model", best_model)


def backtest_averages(
    series: DailySeries, models: Sequence[MovingAverage]
) -> DataFrame:
    """Backtest moving averages, building histories from only the recent days they need."""
    max_lookback = max(HORIZON, *(model.n_steps for model in models))
    return backtest(series.recent(FOLDS * HORIZON + max_lookback), models)


def tune_average(series: DailySeries, window_sizes: Sequence[int]) -> DataFrame:
    """Compute the backtest ``mae`` per series and window size (``n_steps``).

    ``is_best`` flags the lowest MAE, with ties broken by the shortest window.
    """
    scores_df = backtest_averages(
        series, [MovingAverage(n_steps, name=str(n_steps)) for n_steps in window_sizes]
    )
    rank_window = Window.partitionBy(series.key).orderBy(F.round("mae", 6), "n_steps")
    return (
        scores_df.filter("fold = 1")
        .select(series.key, F.col("model").cast("int").alias("n_steps"), "mae")
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def backtest_average_from_lines(
    lines: DataFrame,
    keys: Sequence[str],
    model: MovingAverage = MovingAverage(),
    n_folds: int = FOLDS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest a moving average on high-cardinality, sparse series, summing actuals and predictions across folds.

    Each line contributes its price to one fold's actual and a weighted price to a later fold's prediction.
    This needs only a single aggregation and avoids building dense daily series.
    """
    lines = filter_not_null(lines, *keys, "date")
    calendar = Calendar.of(lines)
    weights = F.lit(model.weights(horizon))
    price = F.col("price")
    actuals, predictions = [], []
    for origin_age in range(horizon, (n_folds + 1) * horizon, horizon):
        actuals.append(
            total(
                F.when(
                    F.col("age").between(origin_age - horizon, origin_age - 1), price
                )
            ).cast("double")
        )
        predictions.append(total(F.get(weights, F.col("age") - origin_age) * price))
    errors = [
        F.abs(predicted - actual) for predicted, actual in zip(predictions, actuals)
    ]
    return (
        lines.filter(
            F.lit(calendar.days >= n_folds * horizon + max(horizon, model.n_steps))
        )
        .withColumn("age", calendar.age)
        .groupBy(*keys)
        .agg(
            sum(actuals).alias("actual"),
            sum(predictions).alias("predicted"),
            (sum(errors) / n_folds).alias("mae"),
        )
    )


def walk_forward_average(
    series: DailySeries, model: MovingAverage = MovingAverage(), horizon: int = HORIZON
) -> DataFrame:
    """Compute the moving average's ``forecast_total`` and the corresponding ``actual`` for every ``origin``.

    ``actual`` and ``error`` are null when the horizon extends past the end of the calendar.
    """
    calendar, key = series.calendar, series.key
    window = Window.partitionBy(key).orderBy("date")
    running_revenue = F.sum("price").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lags = [
        F.lag(F.col("price").cast("double"), offset).over(window)
        for offset in reversed(range(model.n_steps))
    ]
    return (
        spread(series.dense(), key)
        .select(
            key,
            "date",
            model.total(lags, horizon).alias("forecast_total"),
            running_revenue.alias("so_far"),
        )
        .withColumn(
            "actual",
            (F.lead("so_far", horizon).over(window) - F.col("so_far")).cast("double"),
        )
        .filter(F.datediff("date", calendar.start) + 1 >= model.n_steps)
        .select(key, F.col("date").alias("origin"), "forecast_total", "actual")
        .withColumn("error", F.col("forecast_total") - F.col("actual"))
    )


def walk_forward_boosted(
    series: DailySeries,
    first_origin: Column,
    booster: BoostedTrees = BoostedTrees(),
    retrain_days: int = 7,
    horizon: int = HORIZON,
) -> DataFrame:
    """Generate daily walk-forward forecasts from ``first_origin``, retraining the trees every ``retrain_days`` days.

    One model is fitted per series and ``trained_through`` date, and the fits are distributed across the cluster.
    """
    calendar, key = series.calendar, series.key
    train_days = F.datediff("trained_through", calendar.start) + 1
    splits_df = (
        series.histories()
        .filter(F.datediff(first_origin, calendar.start) + 1 >= booster.min_history)
        .withColumn(
            "trained_through",
            F.explode(date_spine(first_origin, calendar.end, retrain_days)),
        )
        .select(
            key,
            "trained_through",
            F.slice("history", 1, train_days).alias("history"),
            F.slice("history", train_days + 1, retrain_days - 1 + horizon).alias(
                "later"
            ),
        )
    )
    forecast_totals = booster.totals_without_refit(
        F.col("history"), F.slice("later", 1, retrain_days - 1), horizon
    )
    daily_actuals = F.slice("later", F.col("offset") + 1, horizon)
    return (
        spread(splits_df)
        .select(key, "trained_through", "later", forecast_totals.alias("totals"))
        .select("*", F.posexplode("totals").alias("offset", "forecast_total"))
        .select(
            key,
            F.date_add("trained_through", "offset").alias("origin"),
            "trained_through",
            "forecast_total",
            F.when(
                F.size(daily_actuals) == horizon, sum_daily_values(daily_actuals)
            ).alias("actual"),
        )
    )


def rmse(prediction_col: str, actual_col: str = "target") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((F.col(prediction_col) - F.col(actual_col)) ** 2))


def baseline_scores(training_data: DataFrame, key: str) -> DataFrame:
    """Compute the RMSE of three baseline predictors on each series' chronological test split."""
    train_mean = F.avg(F.when(F.col("time_split") == "train", F.col("target"))).over(
        Window.partitionBy(key)
    )
    predictors = {
        "train_mean": train_mean,
        "last_28_days": F.col("previous_28") * HORIZON / 28,
        "last_year": F.col("previous_year"),
    }
    return (
        with_train_test_splits(training_data, key)
        .withColumns(predictors)
        .filter((F.col("time_split") == "test") & F.col("train_mean").isNotNull())
        .unpivot([key, "target"], list(predictors), "predictor", "predicted")
        .groupBy(key, "predictor")
        .agg(
            F.count("*").cast("int").alias("test_rows"), rmse("predicted").alias("rmse")
        )
        .withColumn("rmse_rounded", F.bround("rmse").cast("bigint"))
    )
