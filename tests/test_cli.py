import json

import pytest

from tallycast.cli import main
from tallycast.plans.inputs import read_production_stream
from tallycast.sources.model_store import NoModelError
from tallycast.streaming.totals import upsert_running_totals
from tests import made_up
from tests.made_up import (
    batch,
    make_daily_export,
    make_daily_lines,
    day,
    line,
    record,
    make_request,
    write_folder,
)


@pytest.fixture
def run(spark, workspace, tmp_path_factory):
    """Return a function that runs a CLI command in the test workspace and collects its output rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--workspace", workspace.root, "--output", output_path])
        return spark.read.parquet(output_path).collect()

    return run_command


def test_store_train_and_ask(run, tmp_path):
    run(
        "store",
        "--invoices",
        write_folder(
            tmp_path / "old", {"a.json": make_daily_export("Aland", [2] * 10)}
        ),
    )
    run(
        "store",
        "--append",
        "--invoices",
        write_folder(
            tmp_path / "new", {"b.json": make_daily_export("Beland", [1] * 10)}
        ),
    )
    made_up.write_tables(
        tmp_path, forecast_requests=[make_request(1, "train", "all", day(8))]
    )

    assert (
        run("train", tmp_path / "forecast_requests.parquet", "--model", "arima")[
            0
        ].status
        == "ok"
    )
    assert run("ask", "ALL", "--date", day(8), "--saved")[0].forecast == 90
    assert run("ask", "Aland", "--saved")[0].status == "no_model"
    forecasts = run("forecast", "--model", "average")
    assert {row.series: row.forecast for row in forecasts} == {
        "Aland": 60,
        "Beland": 30,
        "all": 90,
    }


def test_forecasts_use_data_from_watched_folder(run, tmp_path):
    run(
        "watch",
        write_folder(tmp_path / "in", {"a.json": make_daily_export("Aland", [2] * 10)}),
    )
    assert run("ask", "Aland")[0].forecast == 60


@pytest.mark.parametrize("step", [1, -1])
def test_writers_match_full_rebuild_regardless_of_order(
    spark, run, workspace, tmp_path, stop_before_commit, step
):
    merge_batch = batch(1, 9, make_daily_lines("Aland", [1] * 9))
    made_up.write_tables(
        tmp_path,
        invoice_lines=make_daily_lines("Aland", [1] * 7),
        production_lines=merge_batch,
    )
    made_up.add_file(
        tmp_path / "live",
        "production_lines",
        merge_batch + batch(2, 40, [line("Aland", 10, 60)]),
    )
    append_dir = write_folder(
        tmp_path / "appended", {"a.json": make_daily_export("Aland", [10] * 8)}
    )
    watch_dir = write_folder(
        tmp_path / "watched", {"a.json": make_daily_export("Aland", [100] * 10)}
    )
    writers = [
        lambda: run("store", "--lines", tmp_path / "invoice_lines.parquet"),
        lambda: run("store", "--append", "--invoices", append_dir),
        lambda: run("merge", tmp_path / "production_lines.parquet"),
        lambda: run("watch", watch_dir),
        lambda: upsert_running_totals(
            workspace, read_production_stream(spark, str(tmp_path / "live"))
        ),
    ]
    for write in writers[::step]:
        with stop_before_commit("/daily_store/"):
            write()
        write()

    stored_rows = workspace.daily_store.read().orderBy("date").collect()
    assert [row.price for row in stored_rows] == [112] * 7 + [111, 101, 100, 60]
    (response,) = run("ask", "Aland")
    assert (response.origin, response.model, response.forecast) == (
        day(10),
        "boosted",
        2980,
    )
    assert len(run("store", "--reset", "--invoices", append_dir)) == 8


def test_measure_horizon_and_by_position_options(run, tmp_path):
    misnamed_export = (
        make_daily_export("Aland", [3] * 40)
        .replace("country", "land")
        .replace("price", "amount")
    )
    folder = write_folder(tmp_path / "in", {"invoices.json": misnamed_export})
    measure_args = ("--measure", "times_viewed")
    assert (
        run(
            "ask",
            "Aland",
            "--invoices",
            folder,
            "--by-position",
            "--horizon",
            5,
            "--test",
        )[0].forecast
        == 15
    )
    assert (
        run("ask", "Aland", "--date", day(20), *measure_args, "--horizon", 7)[
            0
        ].forecast
        == 14
    )
    assert {
        (row.actual, row.mae) for row in run("backtest", *measure_args, "--horizon", 7)
    } == {(14, 0)}
    assert run("monitor", *measure_args, "--horizon", 7)[0][:6] == (
        "Aland",
        day(20),
        1,
        14,
        14,
        0,
    )
    assert run("show-own-log", "predict-test")[0].content[:2] == ["15.0", "Aland"]


def test_merge_is_idempotent(run, tmp_path):
    late_batch = batch(1, 40, [line("Aland", 0, 10)])
    made_up.write_tables(
        tmp_path, invoice_lines=[line("Aland", 0, 1)], production_lines=late_batch
    )
    first_result = run(
        "merge",
        tmp_path / "production_lines.parquet",
        "--lines",
        tmp_path / "invoice_lines.parquet",
    )
    assert (
        first_result
        == run("merge", tmp_path / "production_lines.parquet")
        == [(day(0), "Aland", 11, 2)]
    )


def test_ingest_train_forests_and_score(run, workspace, tmp_path):
    folder = write_folder(
        tmp_path / "in",
        {"a.json": make_daily_export("Aland", [2] * 130), "notes.txt": ""},
    )
    assert sorted(row[:3] for row in run("audit", folder)) == [
        ("a.json", "ok", 130),
        ("notes.txt", "ignored", None),
    ]
    run("ingest", folder, "--strict")
    run(
        "train-forests",
        "--lines",
        workspace.table("invoice_lines").latest(),
        "--version",
        "3",
    )
    scoring_request = {
        "request_id": 1,
        "country": "aland",
        "year": "2023",
        "month": "3",
        "day": "1",
    }
    made_up.write_tables(tmp_path, scoring_requests=[scoring_request])
    assert (
        run("score", tmp_path / "scoring_requests.parquet", "--version", "3")[0].y_pred
        == 60
    )

    assert (
        run("ask-forest", "aland", 2023, "03", 1, "--version", "3", "--test")[0].y_pred
        == 60
    )
    assert workspace.logs.read("predict", test=True).first().forecast == 60
    for error_type, message, args in [
        (NoModelError, "no model", ("beland", 2023, 3, 1)),
        (ValueError, "digits", ("aland", 2023, "May", 1)),
        (ValueError, "not among", ("aland", 2031, 3, 1)),
    ]:
        with pytest.raises(error_type, match=message):
            run("ask-forest", *args, "--version", "3")


def test_store_accepts_json_lines(run, tmp_path):
    folder = write_folder(tmp_path / "in", {"a.jsonl": f"{json.dumps(record())}\n" * 2})
    assert run("store", "--json-lines", folder)[0].price == 21


def test_show_and_load_logs(run, tmp_path):
    # The log content is synthetic test data.
    folder = write_folder(
        tmp_path / "logs",
        {"a/train-test.log": "header\nid,now,Aland,2025-01-31,0.5,1.1\n"},
    )
    assert run("show-log", folder, "a/train-test.log")[0].content == [
        "Aland",
        "2025-01-31",
        "0.5",
        "1.1",
    ]
    assert run("load-logs", folder, "train")[0].runtime == 0.5
    with pytest.raises(FileNotFoundError, match="no log named a/predict-test.log"):
        run("show-log", folder, "a/predict-test.log")


def test_job_without_store_or_source_exits_with_usage_hint(run):
    with pytest.raises(SystemExit, match="--invoices, --json-lines or --lines"):
        run("forecast")


def test_query_prints_results(spark, brief_dir, capsys):
    main(["query", "reports.monthly_revenue", brief_dir])
    assert "2023-01-31" in capsys.readouterr().out
