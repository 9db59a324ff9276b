"""Tests for model-fitting queries: exact columns match the reference SQL, and model outputs agree across queries."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pytest
from pytest import approx

from tallycast.plans import (
    backtests,
    features,
    features_sql,
    forecasts,
    forests,
    monitoring,
    serving,
    serving_sql,
)
from tallycast.plans.inputs_sql import ALL_SALES_SERIES, HISTORY_SERIES
from tallycast.sources.model_store import NoModelError
from tests import brute_force, made_up
from tests.brute_force import root_mean_square
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return cache(lambda query: query(spark, data_dir).collect())


def group_rows(rows, key, order_by=None):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]) if order_by else rows:
        groups[row[key]].append(row)
    return dict(groups)


def column(rows, name):
    return np.array([row[name] for row in rows])


def series_values(ctes, data_dir, measure="price"):
    sql = f"WITH {ctes} SELECT country, list({measure}::DOUBLE ORDER BY date) AS days FROM series GROUP BY country"
    return {
        row["country"]: np.array(row["days"])
        for row in run_sql(sql, data_dir).to_pylist()
    }


@pytest.fixture(scope="module")
def revenue(data_dir):
    return series_values(HISTORY_SERIES, data_dir)


@pytest.fixture(scope="module")
def top_features(data_dir):
    return group_rows(
        run_sql(features_sql.BUILD_FEATURE_TABLE, data_dir).to_pylist(),
        "series",
        "date",
    )


@pytest.fixture(scope="module")
def top_training(top_features):
    return {name: rows[:-30] for name, rows in top_features.items() if len(rows) >= 44}


@pytest.fixture(scope="module")
def country_training(data_dir):
    rows = run_sql(
        f"{features_sql.FEATURES_FOR_EVERY_COUNTRY} WHERE is_training", data_dir
    ).to_pylist()
    return group_rows(rows, "country", "date")


def totals(rows):
    return {
        country: column(group, "forecast").sum()
        for country, group in group_rows(rows, "country").items()
    }


def is_within_expanded_range(predictions, values):
    return np.all(
        np.abs(predictions - (values.min() + values.max()) / 2)
        <= 1.5 * np.ptp(values) + 1e-6
    )


def test_boosted_forecasts(run, revenue):
    by_country = group_rows(
        run(forecasts.forecast_boosted_recursive), "country", "step"
    )
    assert by_country.keys() == revenue.keys()
    for country, rows in by_country.items():
        assert [row.step for row in rows] == list(range(1, 31))
        assert (
            rows[0].train_rmse - 1e-6
            <= rows[0].label_sd
            == approx(revenue[country][5:].std())
        )
        assert country != "all" or rows[0].train_rmse < rows[0].label_sd - 0.001
        assert is_within_expanded_range(column(rows, "forecast"), revenue[country])


def test_arima_forecasts_match_fitted_parameters(run, revenue):
    by_country = group_rows(run(forecasts.forecast_arima), "country", "step")
    assert (
        sorted(row.country for row in run(forecasts.fit_arima_models))
        == sorted(by_country)
        == sorted(revenue)
    )
    for fit in run(forecasts.fit_arima_models):
        history, forecast_rows = revenue[fit.country], by_country[fit.country]
        assert {row[3:6] for row in forecast_rows} == {
            (fit.arima_order, fit.level, fit.ar)
        }
        assert fit.series_variance == approx(history.var())
        if fit.arima_order == "constant":
            assert column(forecast_rows, "forecast") == approx(
                np.full(30, history.mean())
            )
            continue
        differenced = np.diff(
            [*history, *column(forecast_rows, "forecast")], int(fit.arima_order[2])
        )
        residuals = brute_force.arma_errors(differenced, fit.level, fit.ar, fit.ma)
        assert fit.residual_mse == approx(np.mean(residuals[:-30] ** 2), rel=1e-9)
        assert np.abs(residuals[-30:]).max() < 1e-5
        assert (
            fit.level_se > 0
            and abs(fit.ar) < 1
            and np.abs(np.roots([1, *fit.ma])).max() < 1
        )
        assert fit.arima_order == "1,1,3" or fit.residual_mse <= fit.series_variance * (
            1 + 1e-9
        )


def test_selected_forecaster_has_lowest_backtest_mae(run, revenue):
    scores = {
        (row.country, row.model): row.mae for row in run(backtests.compare_forecasters)
    }
    expected = {
        "average": {
            row.country: row.forecast_total
            for row in run(forecasts.next_30_day_revenue)
        },
        "boosted": totals(run(forecasts.forecast_boosted_recursive)),
        "arima": totals(run(forecasts.forecast_arima)),
    }
    assert (
        len(run(backtests.compare_forecasters))
        == 9 * len(run(forecasts.select_best_forecaster))
        == 9 * len(revenue)
    )
    for row in run(forecasts.select_best_forecaster):
        assert [row[f"{model}_mae"] for model in expected] == [
            scores[row.country, model] for model in expected
        ]
        assert row.model == min(expected, key=lambda model: scores[row.country, model])
        assert row.forecast_total == approx(expected[row.model][row.country], abs=1e-6)

    assert len(run(serving.fit_diagnostics)) == 2 * len(revenue)
    level_std_errors = {
        row.country: row.level_se for row in run(forecasts.fit_arima_models)
    }
    for row in run(serving.fit_diagnostics):
        assert row.forecast_total == approx(expected[row.model][row.series], abs=1e-6)
        assert row.metric == "train_mae" or (row.metric, row.metric_value) == (
            "level_se",
            level_std_errors[row.series],
        )


def test_comparison_table_joins_revenue_blocks_with_backtest_predictions(run):
    predicted = {
        (row.country, row.fold_start, row.model): row.predicted
        for row in run(backtests.compare_forecasters)
    }
    assert sorted(run(backtests.backtest_comparison_table)) == sorted(
        (
            *row[:2],
            row.revenue,
            *(
                predicted.get((*row[:2], model))
                for model in ("average", "boosted", "arima")
            ),
        )
        for row in run(backtests.revenue_30_day_blocks)
    )


def test_pooled_model_metrics_match_final_learning_curve_iteration(run, revenue):
    forecast_rows = run(forecasts.forecast_boosted_pooled)
    curve = sorted(run(forecasts.boosting_learning_curve))
    assert len(curve) == (100 if revenue else 0)
    assert np.all(np.diff(column(curve, "train_rmse")) < 1e-9)
    assert all(0 < row.train_mae <= row.train_rmse < row.label_sd for row in curve)
    assert totals(forecast_rows).keys() | {"all"} == revenue.keys() | {"all"}
    assert np.isfinite(column(forecast_rows, "forecast")).all()
    assert all(
        (row.label_sd, row.train_rmse)
        == approx((curve[-1].label_sd, curve[-1].train_rmse))
        for row in forecast_rows
    )


def test_stream_views_model_trains_on_all_streams_and_days(run, data_dir):
    sql = f"""
        WITH {HISTORY_SERIES}
        SELECT stream_id, date - min(date) OVER () AS day, coalesce(times_viewed, 0) AS views
        FROM lines WHERE stream_id IS NOT NULL AND date IS NOT NULL"""
    lines = run_sql(sql, data_dir).to_pylist()
    num_days = 1 + max((line["day"] for line in lines), default=0)
    views = defaultdict(lambda: np.zeros(num_days))
    for line in lines:
        views[line["stream_id"]][line["day"]] += line["views"]

    rows = run(forecasts.forecast_stream_views_boosted)
    forecast_by_lags = {}
    assert {row.stream_id: row.recent_views for row in rows} == {
        stream_id: daily_views[-5:].sum() for stream_id, daily_views in views.items()
    }
    for row in rows:
        assert (
            forecast_by_lags.setdefault(
                tuple(views[row.stream_id][-5:]), row.forecast_views
            )
            == row.forecast_views
        )
    for label_sd, train_rmse in {row[-2:] for row in rows}:
        assert (
            train_rmse
            < label_sd
            == approx(np.std([daily_views[5:] for daily_views in views.values()]))
        )


def test_weekly_retraining_covers_production_period(run, revenue, data_dir):
    by_country = group_rows(
        run(backtests.walk_forward_weekly_retraining), "country", "origin"
    )
    sales = series_values(ALL_SALES_SERIES, data_dir)
    initial_days = len(revenue.get("all", []))
    assert by_country.keys() == sales.keys()
    for country, rows in by_country.items():
        for history_days, row in zip(
            range(initial_days, len(sales[country]) + 1), rows, strict=True
        ):
            actuals = sales[country][history_days : history_days + 30]
            assert (row.origin - row.trained_through).days == (
                history_days - initial_days
            ) % 7
            assert row.actual == (
                approx(actuals.sum(), abs=1e-6) if len(actuals) == 30 else None
            )
            assert is_within_expanded_range(
                row.forecast_total / 30, sales[country][:history_days]
            )


def test_predict_train_and_saved_model_responses_are_consistent(run, revenue, data_dir):
    requests = run_sql(serving_sql.VALIDATE_FORECAST_REQUESTS, data_dir).to_pylist()
    requests_by_id = {row["request_id"]: row for row in requests}
    latest_totals = totals(run(forecasts.forecast_boosted_recursive))
    for row in run(serving.answer_predict_requests) + run(
        serving.answer_train_requests
    ):
        _, status, series, origin, history_days = requests_by_id[
            row.request_id
        ].values()
        assert row[1:4] == (
            "insufficient_history" if history_days and history_days < 6 else status,
            series,
            origin,
        )
        if row.status != "ok":
            assert row[4:] == (None,) * 4
        elif "label_sd" in row:
            assert row[4:7] == (
                history_days - 5,
                approx(revenue[series][5:history_days].std()),
                "1.1",
            )
            assert row.train_rmse == approx(row.label_sd) or (
                history_days >= 405 and row.train_rmse < row.label_sd
            )
        else:
            assert row.history_revenue == approx(revenue[series][:history_days].sum())
            assert row.forecast == int(row.forecast_total)
            assert history_days > 375 or row.forecast_total == approx(
                30 * revenue[series][5:history_days].mean()
            )
            assert history_days < len(revenue[series]) or row.forecast_total == approx(
                latest_totals[series]
            )

    on_demand_totals = {
        row.request_id: row.forecast_total
        for row in run(serving.answer_predict_requests)
    }
    assert sorted(
        row.request_id for row in run(serving.answer_from_saved_models)
    ) == sorted(on_demand_totals)
    for row in run(serving.answer_from_saved_models):
        assert row.forecast_total == (
            on_demand_totals[row.request_id] if row.status == "ok" else None
        )


def test_saved_forests_use_best_grid_search_params(run, top_training):
    scores = run(forests.forest_grid_search)
    models = {row.series: row for row in run(forests.train_series_forests)}
    assert len(scores) == 40 * len(top_training)
    assert sorted(row[:3] for row in scores if row.is_best and row.fold == 1) == [
        (name, models[name].criterion, models[name].n_trees)
        for name in sorted(top_training)
    ]
    test_mode_models = run(forests.train_forests_test_mode)
    assert len(test_mode_models) == min(2, len(top_training))
    for row in [*models.values(), *test_mode_models]:
        targets = column(top_training[row.series], "target")
        assert (row.n_rows, row.target_sd) == (len(targets), approx(targets.std()))
        assert row.rmse < row.target_sd


def test_scoring_requests_return_published_forest_predictions(
    run, top_features, top_training, data_dir
):
    if not top_training:
        with pytest.raises(NoModelError):
            run(forests.score_all_dates)
        return
    published = group_rows(run(forests.score_all_dates), "series", "date")
    assert published.keys() == top_training.keys()
    for name, rows in published.items():
        target = column(top_features[name], "target")
        y_pred = column(rows, "y_pred")
        assert column(rows, "target") == approx(target)
        assert target[:-30].min() <= y_pred.min() and y_pred.max() <= target[:-30].max()
        assert root_mean_square((y_pred - target)[:-30]) < target[:-30].std() / 2

    sql = f"SELECT * FROM ({features_sql.LOOKUP_REQUEST_FEATURES}) JOIN scoring_requests USING (request_id)"
    lookup = {
        (row.series, row.date): (row.target, row.y_pred)
        for row in run(forests.score_all_dates)
    }
    assert sorted(run(forests.score_requests_with_forests)) == sorted(
        (
            row["request_id"],
            row["status"],
            row["date"],
            *lookup.get((row["country"], row["date"]), (None, None)),
        )
        for row in run_sql(sql, data_dir).to_pylist()
    )


def test_retrained_forests_have_lower_rmse_on_new_data(run, top_training):
    rows = run(forests.retrain_forests_on_new_data)
    assert {row.series: row.old_rows for row in rows if row.change != "new"} == {
        name: len(training_rows) for name, training_rows in top_training.items()
    }
    assert all(row.new_rmse < row.old_rmse for row in rows if row.series == "all")


def test_pooled_forest_and_splits_use_per_country_training_rows(run, country_training):
    cutoffs = {
        country: len(rows) * 3 // 4 for country, rows in country_training.items()
    }
    train_targets = [
        row["target"]
        for country, cutoff in cutoffs.items()
        for row in country_training[country][:cutoff]
    ]
    holdout_keys = sorted(
        (country, row["date"])
        for country, cutoff in cutoffs.items()
        for row in country_training[country][cutoff:]
    )
    assert (
        sorted(
            row[:2]
            for row in run(features.split_train_test)
            if row.time_split == "test"
        )
        == holdout_keys
    )
    samples = group_rows(run(features.sample_training_rows), "country")
    assert {
        country: column(rows, "in_sample").sum() for country, rows in samples.items()
    } == {
        country: round(len(rows) * 3 / 10) for country, rows in country_training.items()
    }

    predictions = run(forests.pooled_forest_holdout)
    assert sorted(row[:2] for row in predictions) == holdout_keys
    min_target = min(train_targets, default=0)
    max_target = max(train_targets, default=0)
    assert all(
        min_target - 1e-9 <= row.y_pred <= max_target + 1e-9 for row in predictions
    )


def test_pooled_forest_outperforms_mean_baseline_on_patterned_sales(spark, sample_dir):
    holdout_pdf = forests.pooled_forest_holdout(spark, sample_dir).toPandas()
    assert (
        root_mean_square(holdout_pdf.y_pred - holdout_pdf.target)
        < holdout_pdf.target.std()
    )


def sum_mean_forecasts(values, horizon):
    return sum(
        brute_force.roll_forward(lambda rows: np.mean(rows, axis=1), values, horizon)
    )


def test_weekly_views_forecast_includes_backtest_metrics(run, data_dir):
    views = series_values(HISTORY_SERIES, data_dir, "times_viewed")
    responses = run(serving.serve_and_backtest_views)
    assert sorted(row[:4] for row in responses) == sorted(
        row[:4] for row in run(serving.answer_predict_requests)
    )
    history_days = {
        row.request_id: row.history_days
        for row in run(serving.validate_forecast_requests)
    }
    for row in responses:
        if row.status != "ok":
            assert row[4:] == (None,) * 5
            continue
        history = views[row.series][: history_days[row.request_id]]
        assert ((row.last_day - row.origin).days, row.history_views) == (
            7,
            history.sum(),
        )
        assert len(history) > 398 or row.forecast_total == approx(
            7 * history[5:].mean()
        )
        if len(history) < 28:
            assert row[7:] == (None, None)
            continue
        folds = [
            (history[:-offset], history[-offset:][:7].sum()) for offset in (21, 14, 7)
        ]
        assert row.average_mae == approx(
            np.mean(
                [abs(sum_mean_forecasts(train, 7) - actual) for train, actual in folds]
            )
        )
        constant_model_mae = np.mean(
            [abs(7 * train[5:].mean() - actual) for train, actual in folds]
        )
        assert len(history) > 398 or row.boosted_mae == approx(constant_model_mae)


def test_monitoring_compares_served_forecasts_with_actuals(run, data_dir):
    sql = f"WITH {ALL_SALES_SERIES} SELECT country, date, price::DOUBLE AS price FROM series"
    sales = group_rows(run_sql(sql, data_dir).to_pylist(), "country", "date")
    responses = group_rows(
        [row for row in run(serving.answer_predict_requests) if row.status == "ok"],
        slice(2, 4),
    )
    monitoring_rows = run(monitoring.monitor_served_forecasts)
    assert sorted(row[:2] for row in monitoring_rows) == sorted(responses)
    for row in monitoring_rows:
        actuals = [
            day["price"]
            for day in sales[row.series]
            if 0 < (day["date"] - row.origin).days <= 30
        ]
        assert (row.entries, row.forecast) == (
            len(responses[row[:2]]),
            responses[row[:2]][0].forecast_total,
        )
        assert row.actual == (approx(sum(actuals)) if len(actuals) == 30 else None)


def test_direct_and_recursive_forecasters_are_evaluated_on_same_folds(
    run, top_features, data_dir
):
    activity = group_rows(
        run_sql(features_sql.BUILD_SERIES_CACHE, data_dir).to_pylist(), "series", "date"
    )
    scores = {row[:3]: row for row in run(forests.compare_direct_and_recursive)}
    expected_count = 0
    for name, daily_rows in activity.items():
        for fold, cutoff in enumerate(
            range(len(daily_rows) - 90, len(daily_rows), 30), start=1
        ):
            fold_start, feature_rows = daily_rows[max(cutoff, 0)][
                "date"
            ], top_features.get(name, [])
            targets = [
                row["target"]
                for row in feature_rows
                if (fold_start - row["date"]).days >= 30
            ]
            if len(targets) < 14 or fold_start not in column(feature_rows, "date"):
                continue
            revenue = column(daily_rows, "revenue")
            expected_count = expected_count + 4
            for model in ("forest", "average", "boosted", "arima"):
                errors = [
                    abs(row.predicted - row.actual)
                    for row in scores.values()
                    if row[:2] == (name, model)
                ]
                assert scores[name, model, fold][3:6] == (
                    fold_start,
                    len(targets),
                    approx(revenue[cutoff : cutoff + 30].sum()),
                )
                assert scores[name, model, fold].mae == approx(np.mean(errors))
            assert (
                min(targets) - 1e-9
                <= scores[name, "forest", fold].predicted
                <= max(targets) + 1e-9
            )
            assert scores[name, "average", fold].predicted == approx(
                sum_mean_forecasts(revenue[:cutoff], 30)
            )
    assert len(scores) == expected_count


def test_grid_search_skips_series_with_fewer_than_14_training_rows(spark, tmp_path):
    # A country with sales from day 19 - n into March has n training rows.
    sizes = (1, 4, 13, 14)
    lines = [
        made_up.line(f"c{size}", offset, 1 + offset % 5)
        for size in sizes
        for offset in range(19 - size, 55)
    ]
    data_dir = made_up.write_tables(tmp_path, invoice_lines=lines)
    training_counts_df = (
        features.build_feature_table(spark, data_dir)
        .where("is_training")
        .groupBy("series")
        .count()
    )
    assert dict(training_counts_df.collect()) == {"all": 14} | {
        f"c{size}": size for size in sizes
    }
    score_counts_df = (
        forests.forest_grid_search(spark, data_dir).groupBy("series").count()
    )
    assert dict(score_counts_df.collect()) == {"all": 40, "c14": 40}


def test_model_queries_return_no_rows_for_four_day_history(spark, brief_dir):
    queries = [
        forecasts.forecast_boosted_recursive,
        forecasts.forecast_boosted_pooled,
        backtests.compare_forecasters,
        forests.forest_grid_search,
        forests.train_series_forests,
        forests.pooled_forest_holdout,
        forests.compare_direct_and_recursive,
        monitoring.monitor_served_forecasts,
    ]
    with ThreadPoolExecutor() as pool:
        assert not any(
            pool.map(lambda query: query(spark, brief_dir).collect(), queries)
        )
