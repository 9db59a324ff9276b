import json

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tallycast.jobs.selection import publish_best_forecasts
from tallycast.models.arima import Arima
from tallycast.models.average import MovingAverage
from tallycast.models.base import forecast
from tallycast.models.boosting import BoostedTrees
from tallycast.models.custom import CustomForecaster
from tallycast.operators.backtest import backtest, walk_forward_boosted
from tallycast.operators.series import aggregate_block_totals
from tests import brute_force, made_up
from tests.made_up import day

BOOSTER = BoostedTrees(n_trees=8, min_leaf_rows=8)
FORECASTERS = [MovingAverage(), BOOSTER, Arima()]


def make_prices(n_days, seed):
    return np.round(
        np.arange(n_days) % 5 * 10 + np.random.default_rng(seed).uniform(0, 5, n_days),
        2,
    )


def test_backtest_scores_linear_trend(spark):
    series = made_up.series(spark, a=range(1, 151))
    scores_df = (
        backtest(series, [MovingAverage()])
        .orderBy("fold")
        .select("fold_start", "actual", "predicted", "mae")
    )
    assert scores_df.collect() == [
        (day(start), actual, approx(actual - 505.7778), approx(505.7778))
        for start, actual in [(60, 2265), (90, 3165), (120, 4065)]
    ]
    assert sorted(
        row.price for row in aggregate_block_totals(series, 30).collect()
    ) == [465, 1365, 2265, 3165, 4065]


def test_backtest_requires_training_block_before_first_fold(spark):
    counts = [
        backtest(made_up.series(spark, a=[1] * n_days), [MovingAverage()]).count()
        for n_days in (119, 120)
    ]
    assert counts == [0, 3]


def test_backtest_folds_do_not_leak_future_data(spark):
    values = make_prices(130, 1)
    series = made_up.series(
        spark,
        a=values,
        changed_later=[*values[:70], *values[70:] * 9],
        flat=[2.5] * 130,
    )
    predicted = {
        (row.country, row.model, row.fold): row.predicted
        for row in backtest(series, FORECASTERS).collect()
    }
    train_df = made_up.series(spark, a=values[:70]).histories()
    for forecaster in FORECASTERS:
        name = forecaster.name
        assert (
            predicted["a", name, 2]
            == forecast(train_df, forecaster).first().forecast_total
        )
        assert predicted["a", name, 2] == predicted["changed_later", name, 2]
        assert predicted["a", name, 3] != predicted["changed_later", name, 3]
        assert predicted["flat", name, 1] == approx(75)


def test_model_with_failed_fold_is_not_scored_or_selected(spark, workspace):
    failing_model = CustomForecaster(
        "picky", lambda values, horizon: [1.0] * horizon if len(values) > 30 else None
    )
    series = made_up.series(spark, a=[5] * 30 + [1] * 90)
    scores_df = (
        backtest(series, [failing_model]).orderBy("fold").select("predicted", "mae")
    )
    assert scores_df.collect() == [(None, None), (30, None), (30, None)]
    assert (
        publish_best_forecasts(workspace, series, [failing_model, MovingAverage()])
        .first()
        .model
        == "average"
    )


def test_best_forecaster_is_refitted_and_saved(spark, workspace):
    series = made_up.series(
        spark,
        zero=[0] * 150,
        line=range(150),
        cycle=np.arange(150) % 5 * 10 + np.arange(150) % 2,
    )
    best = {
        row.country: row
        for row in publish_best_forecasts(workspace, series, FORECASTERS, "7").collect()
    }
    saved = {
        row.series: row
        for row in workspace.forecasters.load(model_version="7").collect()
    }

    assert (best["zero"].model, best["line"].model) == ("average", "arima")
    for name, row in best.items():
        errors = [row.average_mae, row.boosted_mae, row.arima_mae]
        best_model = FORECASTERS[errors.index(min(errors))]
        expected = (
            forecast(series.histories().filter(F.col("country") == name), best_model)
            .first()
            .forecast_total
        )
        assert (row.model, row.origin, row.forecast_total) == (
            best_model.name,
            day(149),
            expected,
        )
        assert (saved[name].model, sum(saved[name].forecasts)) == (
            best_model.name,
            approx(expected),
        )
    assert json.loads(saved["line"].parameters)["arima_order"] == "1,1,3"


def test_weekly_retraining_matches_brute_force(spark):
    values = make_prices(100, 2)
    rows = (
        walk_forward_boosted(made_up.series(spark, a=values), F.lit(day(59)), BOOSTER)
        .orderBy("origin")
        .collect()
    )
    expected = []
    for origin in range(59, 100):
        trained_through = 59 + (origin - 59) // 7 * 7
        predict, _ = brute_force.fit_boosted_trees(
            *brute_force.lag_rows(values[: trained_through + 1]), BOOSTER
        )
        total = sum(brute_force.roll_forward(predict, values[: origin + 1], 30))
        actual = approx(values[origin + 1 : origin + 31].sum()) if origin < 70 else None
        expected.append(("a", day(origin), day(trained_through), approx(total), actual))
    assert rows == expected
