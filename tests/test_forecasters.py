from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallycast.jobs.selection import load_pooled_booster, publish_pooled_booster
from tallycast.models.arima import Arima
from tallycast.models.average import MovingAverage
from tallycast.models.base import forecast, explode_forecasts
from tallycast.models.boosting import BoostedTrees
from tallycast.models.custom import CustomForecaster
from tallycast.models.pooled_boosting import train_pooled_booster
from tests import brute_force
from tests.brute_force import root_mean_square
from tests.made_up import START_DATE, day

SMALL_BOOSTER = BoostedTrees(n_trees=12, min_leaf_rows=8)


def histories(spark, **series):
    rows = [
        (name, START_DATE, [float(value) for value in values])
        for name, values in series.items()
    ]
    return spark.createDataFrame(
        rows, "name string, origin date, history array<double>"
    ).coalesce(1)


def fits(spark, forecaster, horizon=30, **series):
    return {
        row.name: row.fit
        for row in forecast(histories(spark, **series), forecaster, horizon).collect()
    }


def make_weekly_seasonal_series(n_days, seed):
    """Generate a noisy series with weekly seasonality and one zero-sales day per week."""
    weekday = np.arange(n_days) % 7
    return (weekday * 10 + np.random.default_rng(seed).normal(0, 4, n_days)) * (
        weekday > 0
    )


def test_moving_average_forecasts_recursively(spark):
    fitted_df = forecast(
        histories(spark, rising=[9, 1, 2, 3, 4, 5], flat=[-4.1] * 5, short=[1] * 4),
        MovingAverage(),
    )
    totals = {
        row.name: (row.first_day, row.last_day, row.forecast_total, row.forecast)
        for row in fitted_df.collect()
    }
    assert totals == {
        "rising": (day(1), day(30), approx(109.2222), 109),
        "flat": (day(1), day(30), -123, -123),
    }
    daily_df = (
        explode_forecasts(fitted_df)
        .filter("name = 'rising' AND step <= 3")
        .orderBy("step")
        .select("date", "forecast")
    )
    assert daily_df.collect() == [
        (day(1), 3),
        (day(2), approx(3.4)),
        (day(3), approx(3.68)),
    ]
    assert np.dot(MovingAverage().weights(), [5, 4, 3, 2, 1]) == approx(109.2222)


def test_boosted_trees_match_brute_force_with_refitting(spark):
    series = {
        "long": make_weekly_seasonal_series(120, 1),
        "medium": make_weekly_seasonal_series(45, 2),
        "barely_splits": make_weekly_seasonal_series(19, 3),
    }
    for name, fit in fits(spark, SMALL_BOOSTER, 4, **series).items():
        values, errors = list(series[name]), []
        for _ in range(4):
            predict, errors_by_tree = brute_force.fit_boosted_trees(
                *brute_force.lag_rows(values), SMALL_BOOSTER
            )
            values += brute_force.roll_forward(predict, values, 1)
            errors.append(errors_by_tree[-1])
        assert fit.forecasts == approx(values[-4:])
        assert (fit.training_rows, fit.label_sd) == (
            len(series[name]) - 5,
            approx(series[name][5:].std()),
        )
        assert (fit.train_rmse, fit.train_mae) == approx(
            (root_mean_square(errors[0]), np.abs(errors[-1]).mean())
        )


def test_boosted_trees_match_brute_force_without_refitting(spark):
    values = make_weekly_seasonal_series(90, 4)
    booster = replace(SMALL_BOOSTER, n_steps=7, refit=False)
    predict, _ = brute_force.fit_boosted_trees(
        *brute_force.lag_rows(values, 7), booster
    )
    assert fits(spark, booster, a=values)["a"].forecasts == approx(
        brute_force.roll_forward(predict, values, 30, 7)
    )


@pytest.mark.parametrize(
    ("n_steps", "share", "per_tree"),
    [(5, 0.3, 1), (14, 0.3, 4), (28, 0.3, 8), (5, 1, 5), (2, 0, 1)],
)
def test_each_tree_samples_configured_fraction_of_lags(n_steps, share, per_tree):
    sampled_lags = BoostedTrees(n_steps=n_steps, column_share=share).drawn_lags()
    assert {len(set(lags)) for lags in sampled_lags} == {per_tree}
    assert set(sampled_lags.ravel()) == set(range(n_steps))


def test_trees_with_multiple_lags_match_brute_force(spark):
    values = make_weekly_seasonal_series(150, 4)
    booster = replace(SMALL_BOOSTER, n_steps=14, refit=False)
    predict, errors = brute_force.fit_boosted_trees(
        *brute_force.lag_rows(values, 14), booster
    )
    fit = fits(spark, booster, a=values)["a"]
    assert max(len(set(tree.lags)) for tree in fit.ensemble.trees) >= 3
    assert fit.train_rmse == approx(root_mean_square(errors[-1]))
    assert fit.forecasts[0] == approx(
        brute_force.roll_forward(predict, values, 1, 14)[0]
    )


def test_boosted_fit_is_independent_of_other_series_in_partition(spark):
    values = make_weekly_seasonal_series(200, 5)
    batch_fits = fits(
        spark,
        SMALL_BOOSTER,
        b=make_weekly_seasonal_series(30, 6) * 1e9,
        a=values,
        c=make_weekly_seasonal_series(333, 7),
    )
    assert batch_fits["a"] == fits(spark, SMALL_BOOSTER, a=values)["a"]


def test_boosted_trees_without_splits_forecast_the_mean(spark):
    values = make_weekly_seasonal_series(375, 8)
    fitted = fits(
        spark,
        BoostedTrees(),
        few_rows=values,
        constant=[2.5] * 500,
        six=range(6),
        five=range(5),
    )
    assert {name: sum(fit.forecasts) for name, fit in fitted.items()} == approx(
        {"few_rows": 30 * values[5:].mean(), "constant": 75, "six": 150}
    )


def test_boosted_trees_outperform_mean_baseline_on_holdout(spark):
    values = make_weekly_seasonal_series(914, 9)
    train, holdout = values[:-14], values[-14:]
    errors = fits(spark, BoostedTrees(), 14, a=train)["a"].forecasts - holdout
    assert root_mean_square(errors) < 0.6 * root_mean_square(holdout - train.mean())


def simulate_arma(level, ar, ma, n_days, seed):
    shocks = np.convolve(np.random.default_rng(seed).normal(size=n_days), [1, *ma])[
        :n_days
    ]
    return level + np.convolve(shocks, ar ** np.arange(n_days))[:n_days]


def test_arima_recovers_simulated_process_parameters(spark):
    fit = fits(
        spark,
        Arima(orders=((1, 0, 2),)),
        a=simulate_arma(50, 0.7, [0.4, -0.2], 5000, 1),
    )["a"]
    assert fit.arima_order == "1,0,2"
    assert [*fit.ar, *fit.ma] == approx([0.7, 0.4, -0.2], abs=0.06)
    assert fit.level_se == approx(1.2 / 0.3 / np.sqrt(5000), rel=0.15)
    assert fit.level == approx(50, abs=3 * fit.level_se)


def test_arima_metrics_and_forecasts_match_fitted_parameters(spark):
    series = {
        "steady": simulate_arma(20, 0.5, [0.3], 400, 2),
        "trending": np.arange(900) + make_weekly_seasonal_series(900, 3) / 50,
    }
    fitted = fits(spark, Arima(), **series)
    assert {name: fit.arima_order for name, fit in fitted.items()} == {
        "steady": "1,0,5",
        "trending": "1,1,3",
    }
    for name, fit in fitted.items():
        differenced = np.diff([*series[name], *fit.forecasts], int(fit.arima_order[2]))
        residuals = brute_force.arma_errors(differenced, fit.level, fit.ar[0], fit.ma)
        assert fit.residual_mse == approx(np.mean(residuals[:-30] ** 2))
        assert residuals[-30:] == approx(np.zeros(30), abs=1e-7)
        assert abs(fit.ar[0]) < 1 and np.abs(np.roots([1, *fit.ma])).max() < 1
        assert fit.residual_mse < fit.series_variance == approx(series[name].var())


def test_arima_falls_back_to_constant_on_non_convergence(spark):
    values = simulate_arma(20, 0.5, [0.3], 400, 2)
    fit = fits(spark, Arima(max_steps=2), a=values)["a"]
    assert (fit.arima_order, fit.forecasts) == (
        "constant",
        approx([values.mean()] * 30),
    )


def test_arima_forecasts_are_finite_for_edge_case_series(spark):
    rng = np.random.default_rng(4)
    sparse_series = {
        f"sparse{n_days}": rng.choice([0, 0, 0, 0, 1, -3, 1e12], n_days)
        for n_days in range(1, 60)
    }
    fitted = fits(
        spark,
        Arima(),
        **sparse_series,
        line=range(150),
        spike=[0] * 99 + [5],
        flat=[0.1] * 50,
        brief=[1, 2, 6],
    )
    assert all(
        len(fit.forecasts) == 30 and np.isfinite(fit.forecasts).all()
        for fit in fitted.values()
    )
    assert all(
        fit.level_se > 0 for fit in fitted.values() if fit.arima_order != "constant"
    )
    assert fitted["line"].forecasts == approx(range(150, 180))
    assert fitted["flat"] == ([0.1] * 30, 0, "constant", 0.1, None, None, None, None)
    assert (fitted["brief"].arima_order, fitted["brief"].forecasts) == (
        "constant",
        [3] * 30,
    )


@pytest.mark.parametrize(
    ("function", "error"),
    [
        (lambda values, horizon: 1 // 0, "ZeroDivisionError"),
        (lambda values, horizon: ["soon"] * horizon, "ValueError"),
        (lambda values, horizon: values, "30 finite values"),
        (lambda values, horizon: [float("nan")] * horizon, "30 finite values"),
    ],
)
def test_custom_forecaster_failure_is_reported(spark, function, error):
    fit = fits(spark, CustomForecaster("broken", function), a=[1, 2])["a"]
    assert fit.forecasts is None
    assert error in fit.error


@pytest.mark.parametrize(
    "booster", [SMALL_BOOSTER, replace(SMALL_BOOSTER, n_trees=6, column_share=0.6)]
)
def test_pooled_boosting_matches_brute_force(spark, workspace, booster):
    # Each of these small integers gets its own bin, so binning is lossless.
    series = {
        f"s{seed}": np.round(make_weekly_seasonal_series(40 + seed, seed) / 9) - 2
        for seed in range(6)
    }
    lags, labels = map(np.concatenate, zip(*map(brute_force.lag_rows, series.values())))
    predict, errors = brute_force.fit_boosted_trees(lags, labels, booster)
    histories_df = histories(spark, **series, too_short=[1] * 5).repartition(3)

    fitted = publish_pooled_booster(workspace, histories_df, "weeks", booster).collect()

    model = load_pooled_booster(workspace, "weeks")
    assert model.ensemble.predict(lags) == approx(predict(lags))
    assert (model.label_sd, model.train_rmse) == approx(
        (labels.std(), root_mean_square(errors[-1]))
    )
    assert {row.name: row.fit.forecasts for row in fitted} == {
        name: approx(
            brute_force.roll_forward(
                lambda features: model.ensemble.predict(np.array(features)), values, 30
            )
        )
        for name, values in series.items()
    }
    assert sorted(model.learning_curve(histories_df).collect()) == [
        approx(
            (
                n_trees,
                len(labels),
                labels.std(),
                np.abs(error).mean(),
                root_mean_square(error),
            )
        )
        for n_trees, error in enumerate(errors, start=1)
    ]


def test_pooled_histogram_rmse_is_exact_on_heavy_tailed_data(spark):
    rng = np.random.default_rng(5)
    series = {
        f"s{power}": rng.normal(1, 1, 300) * 10.0**power for power in range(-2, 9)
    }
    lags, labels = map(np.concatenate, zip(*map(brute_force.lag_rows, series.values())))
    model = train_pooled_booster(histories(spark, **series).repartition(4))
    assert model.train_rmse == approx(
        root_mean_square(model.ensemble.predict(lags) - labels)
    )
    assert model.train_rmse < 0.8 * model.label_sd


def test_all_forecasters_return_null_for_null_history(spark):
    valid_df = histories(spark, known=range(20))
    histories_df = valid_df.union(
        valid_df.selectExpr("'unknown'", "origin", "NULL")
    ).coalesce(1)
    constant_model = CustomForecaster("ones", lambda values, horizon: [1] * horizon)
    for forecaster in (
        MovingAverage(),
        SMALL_BOOSTER,
        Arima(),
        constant_model,
        train_pooled_booster(valid_df),
    ):
        sizes_df = histories_df.select(
            "name", F.array_size(forecaster.fit(F.col("history"), 3)["forecasts"])
        )
        assert dict(sizes_df.collect()) == {"known": 3, "unknown": None}
