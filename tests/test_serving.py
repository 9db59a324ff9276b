import random
from dataclasses import replace

import pytest
from pytest import approx

from tallycast.jobs.monitoring import monitor_service
from tallycast.jobs.serving import ForecastService
from tallycast.models.average import MovingAverage
from tallycast.models.custom import CustomForecaster
from tallycast.operators.monitoring import compare_forecasts_to_actuals
from tallycast.sources.model_store import NoModelError
from tests import made_up
from tests.made_up import (
    make_daily_export,
    make_daily_lines,
    day,
    make_request,
    write_folder,
)


@pytest.fixture
def service(spark, workspace):
    lines = make_daily_lines("Aland", range(20)) + make_daily_lines("Beland", [1] * 10)
    return ForecastService(
        workspace, lambda: made_up.make_df(spark, "invoice_lines", lines)
    )


def create_forecast_requests_df(spark, *requests):
    return made_up.make_df(spark, "forecast_requests", requests)


def test_predict_returns_responses_saves_models_and_logs_runs(spark, service):
    requests = [
        make_request(1, "predict", "Aland", day(9)),
        make_request(1, "predict", "Aland", day(9)),
        make_request(2, "predict", "Aland", day(9)),
        make_request(3, "predict", "All Countries"),
        make_request(4, "predict", "Aland", day(4)),
        make_request(5, "predict", "aland"),
        make_request(6, "predict", None, "soon"),
        make_request(7, "train", "Beland"),
    ]
    responses_df = service.predict(create_forecast_requests_df(spark, *requests))

    # With so few rows no tree can split, so each day's forecast is the mean from the sixth day on.
    columns = (
        "request_id",
        "status",
        "series",
        "origin",
        "history_revenue",
        "forecast",
    )
    assert sorted(responses_df.select(*columns).collect()) == [
        (1, "ok", "Aland", day(9), 45, 210),
        (2, "ok", "Aland", day(9), 45, 210),
        (3, "ok", "all", day(19), 200, 370),
        (4, "insufficient_history", "Aland", day(4), None, None),
        (5, "unknown_country", None, None, None, None),
        (6, "missing_country", None, None, None, None),
    ]
    models_df = service.workspace.forecasters.load().select(
        "series", "origin", "model_version"
    )
    assert sorted(models_df.collect()) == [
        ("Aland", day(9), "1.1"),
        ("all", day(19), "1.1"),
    ]
    log_entries = service.workspace.logs.read("predict").orderBy("country").collect()
    assert [(row.country, row.entry_date, row.forecast) for row in log_entries] == [
        ("Aland", day(9), 210),
        ("Aland", day(9), 210),
        ("all", day(19), 370),
    ]
    assert (log_entries[0].metric, log_entries[0].prediction_standard_error) == (
        "train_mae",
        approx(6 / 34),
    )
    assert log_entries[0].runtime > 0


def test_retraining_replaces_model_and_test_runs_log_separately(spark, service):
    requests_df = create_forecast_requests_df(
        spark,
        make_request(1, "train", "Aland", day(9)),
        make_request(2, "predict", "Aland"),
    )
    service.train(requests_df, test=True)
    (response,) = service.train(requests_df, test=True).collect()

    assert (
        response.fit.training_rows,
        response.fit.label_sd,
        response.fit.train_rmse,
    ) == approx((5, 2**0.5, 2**0.5))
    assert service.workspace.forecasters.load().count() == 1
    assert (
        service.workspace.logs.read_all().select("kind", "is_test").collect()
        == [("train", True)] * 2
    )


def test_predict_from_saved_does_not_refit(spark, service):
    requests_df = create_forecast_requests_df(
        spark,
        make_request(2, "predict", "Aland", day(9)),
        make_request(3, "predict", "Aland", day(10)),
        make_request(4, "predict", "Beland", day(9)),
    )
    inference_only_service = ForecastService(
        service.workspace, service.load_lines, CustomForecaster("broken", None)
    )
    with pytest.raises(NoModelError):
        inference_only_service.predict_from_saved(requests_df)
    service.train(
        create_forecast_requests_df(spark, make_request(1, "train", "Aland", day(9)))
    )
    responses_df = inference_only_service.predict_from_saved(requests_df).select(
        "request_id", "status", "forecast"
    )
    assert sorted(responses_df.collect()) == [
        (2, "ok", 210),
        (3, "no_model", None),
        (4, "no_model", None),
    ]
    assert service.workspace.logs.read("predict").select(
        "forecast", "metric"
    ).collect() == [(210, "train_mae")]


def test_served_model_is_not_overwritten_by_test_runs_or_other_measures(spark, service):
    requests_df = create_forecast_requests_df(
        spark, make_request(1, "predict", "Aland"), make_request(2, "train", "Aland")
    )
    views_service = replace(service, measure="times_viewed", horizon=7)
    service.train(requests_df)
    replace(service, forecaster=MovingAverage()).serve(requests_df, test=True)
    replace(service, forecaster=MovingAverage()).forecast_all(test=True)
    views_service.train(requests_df)
    assert service.predict_from_saved(requests_df).select(
        "model", "forecast"
    ).collect() == [("boosted", 360)]
    assert views_service.predict_from_saved(requests_df).first().forecast == 7


def test_monitor_service_builds_reports_from_run_logs(spark, service):
    weekly_service = replace(service, horizon=7)
    workspace = service.workspace
    with pytest.raises(FileNotFoundError):
        monitor_service(workspace, weekly_service.series, 7)
    requests_df = create_forecast_requests_df(
        spark,
        *(
            make_request(request_id, "predict", "Aland", day(offset))
            for request_id, offset in enumerate([9, 9, 11, 13])
        ),
    )
    weekly_service.predict(requests_df)
    replace(weekly_service, forecaster=MovingAverage()).predict(requests_df, test=True)
    replace(weekly_service, measure="times_viewed").predict(requests_df)

    errors_df = monitor_service(workspace, weekly_service.series, 7)

    mae = (2 * 42 + 49) / 3
    assert sorted(errors_df.collect()) == [
        ("Aland", day(9), 2, 49, 91, -42, mae, -mae),
        ("Aland", day(11), 1, 56, 105, -49, mae, -mae),
        ("Aland", day(13), 1, 63, None, None, mae, -mae),
    ]
    assert workspace.table("reports/drift").read().select(
        "forecasts", "mae"
    ).collect() == [(3, mae)]
    assert (
        workspace.table("reports/runtimes").read().groupBy().sum("runs").first()[0] == 8
    )
    assert (
        compare_forecasts_to_actuals(
            workspace.logs.read_all(), weekly_service.series, 7, "times_viewed"
        )
        .first()
        .error
        == 0
    )
    assert workspace.logs.first_entries(["predict-test"]).first().content[1:5] == [
        "Aland",
        str(day(9)),
        "",
        "1.1",
    ]
    with pytest.raises(FileNotFoundError, match="no log named train-test"):
        workspace.logs.first_entries(["train-test"])


def test_forecaster_failure_does_not_affect_other_requests(spark, service):
    rising_forecaster = CustomForecaster(
        "rising", lambda values, horizon: [1] * horizon if values[-1] > 1 else None
    )
    requests_df = create_forecast_requests_df(
        spark, make_request(1, "predict", "Aland"), make_request(2, "predict", "Beland")
    )
    responses_df = (
        replace(service, forecaster=rising_forecaster)
        .predict(requests_df)
        .select("status", "forecast")
    )
    assert sorted(responses_df.collect()) == [("failed", None), ("ok", 30)]
    assert service.workspace.logs.read("predict").count() == 1


def test_replay_uses_latest_train_request_as_of_prediction_time(spark, service):
    rng = random.Random(1)
    country_dates = [("Aland", day(9))] * 8 + [
        ("Aland", day(15)),
        ("Beland", day(9)),
        ("Aland", day(2)),
        ("Nowhere", day(9)),
    ]
    requests = [
        make_request(
            request_id,
            "train" if rng.random() < 0.04 else "predict",
            *rng.choice(country_dates),
            minute=rng.randint(0, 40),
        )
        for request_id in range(600)
    ]
    expected_forecasts = {
        ("Aland", str(day(9))): 210,
        ("Aland", str(day(15))): 300,
        ("Beland", str(day(9))): 30,
    }

    def get_expected_response(request):
        model_key = request["country"], request["entry_date"]
        prior_train_requests = [
            (candidate["received_at"], candidate["request_id"])
            for candidate in requests
            if (candidate["endpoint"], candidate["country"], candidate["entry_date"])
            == ("train", *model_key)
            and candidate["received_at"] <= request["received_at"]
        ]
        if prior_train_requests and model_key in expected_forecasts:
            return (
                request["request_id"],
                "ok",
                max(prior_train_requests)[1],
                expected_forecasts[model_key],
            )
        return (
            request["request_id"],
            "unknown_country" if model_key[0] == "Nowhere" else "no_model",
            None,
            None,
        )

    service.train(create_forecast_requests_df(spark, *requests))
    responses_df = service.replay_from_saved(
        create_forecast_requests_df(spark, *requests, *requests[:50])
    )
    assert sorted(
        responses_df.select(
            "request_id", "status", "train_request_id", "forecast"
        ).collect()
    ) == [
        get_expected_response(request)
        for request in requests
        if request["endpoint"] == "predict"
    ]


def test_forecasts_from_invoice_files_and_reuses_store_on_rerun(workspace, tmp_path):
    folder = write_folder(
        tmp_path / "in",
        {"a.json": make_daily_export("Aland", [4.1] * 8), "b.json": "[{"},
    )

    def run_forecasts(invoice_folder):
        forecasts_df = ForecastService.on_folder(
            workspace, invoice_folder
        ).forecast_all()
        return sorted(
            forecasts_df.select(
                "series", "origin", "history_days", "history_revenue", "forecast"
            ).collect()
        )

    assert (
        run_forecasts(folder)
        == run_forecasts(f"{folder}/gone")
        == [(name, day(7), 8, 32.8, 123) for name in ("Aland", "all")]
    )
    assert workspace.table("rejected_files").read().count() == 1
    assert workspace.forecasters.load().count() == 2
    assert workspace.logs.read("predict").count() == 4
