"""Check that streaming jobs match their reference SQL regardless of micro-batch boundaries, failures and restarts."""

import itertools
import os
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pytest

from tallycast.jobs.serving import ForecastService
from tallycast.models.average import MovingAverage
from tallycast.operators.lines import with_date
from tallycast.plans import streams_sql
from tallycast.plans.inputs import read_history_lines, result
from tallycast.session import get_shared_folder
from tallycast.sources.tables import stream_table
from tallycast.streaming.forecasts import (
    FORECAST_TRACKING,
    LIVE_FORECASTS,
    refresh_forecasts,
    track_forecast,
)
from tallycast.streaming.service import LogMonitor, PredictRequestHandler
from tallycast.streaming.totals import (
    ClosedDayPublisher,
    InvoiceFolderWatcher,
    upsert_running_totals,
)
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.made_up import batch, day, make_json_export, line, record, write_folder


@pytest.fixture
def rough_ride(spark, tmp_path, stop_before_commit):
    """Stream an edge-case table to a job in batches, injecting a mid-batch failure and redelivering the first batch."""

    def run_with_faults(table, start_job, failure_path, order_by=None):
        rows = made_up.make_edge_case_tables()[table]
        if order_by:
            rows.sort(key=itemgetter(order_by))
            first, second, third = (
                rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
                for index in range(3)
            )
        else:
            first, second, third = (rows[index::3] for index in range(3))

        def ingest_batches(*batches):
            for batch_rows in batches:
                made_up.add_file(tmp_path, table, batch_rows)
            start_job(stream_table(spark, str(tmp_path), table, files_per_batch=1))

        ingest_batches(first)
        with stop_before_commit(failure_path):
            ingest_batches(second)
        ingest_batches(third + first)

    return run_with_faults


def test_running_totals(workspace, rough_ride, awkward_dir):
    rough_ride(
        "production_lines",
        lambda df: upsert_running_totals(workspace, with_date(df)),
        "/daily_store/",
    )
    totals_df = result(
        workspace.daily_store.read().drop("file_count", "is_loaded"), "*"
    )
    assert_matches_sql(totals_df, streams_sql.STREAM_DAILY_TOTALS, awkward_dir)


def test_closed_days(workspace, rough_ride, awkward_dir):
    publisher = ClosedDayPublisher(workspace)
    rough_ride(
        "production_lines",
        lambda df: publisher.follow(with_date(df)),
        "/closed_days/",
        order_by="exported_at",
    )
    assert_matches_sql(
        result(publisher.published(), "*"), streams_sql.STREAM_CLOSED_DAYS, awkward_dir
    )


def test_late_data_does_not_change_published_days(spark, workspace):
    publisher = ClosedDayPublisher(workspace)
    batch_ids = itertools.count()

    def ingest_and_get_published(export_day, *sales):
        publisher.take_in(
            made_up.make_df(
                spark, "production_lines", batch(next(batch_ids), export_day, sales)
            )
        )
        return publisher.published().select("date", "price").collect()

    assert ingest_and_get_published(1, line("Aland", 0, 1), line("Aland", 300, 5)) == []
    assert ingest_and_get_published(35, line("Aland", 0, 10)) == []
    assert ingest_and_get_published(36, line(None, 36, 7)) == [(day(0), 11)]
    assert ingest_and_get_published(36, line("Aland", 0, 100)) == [(day(0), 11)]
    assert ingest_and_get_published(2, line("Aland", 0, 1000)) == [(day(0), 11)]
    assert sorted(row.price for row in publisher.late_lines().collect()) == [100, 1000]


def test_forecast_refresh_reads_history_once(spark, workspace, rough_ride, awkward_dir):
    history_iter = iter([read_history_lines(spark, awkward_dir)])

    def start_job(lines_df):
        return refresh_forecasts(
            workspace, next(history_iter, None), with_date(lines_df)
        )

    rough_ride("production_lines", start_job, LIVE_FORECASTS)
    assert_matches_sql(
        workspace.table(LIVE_FORECASTS).read(),
        streams_sql.STREAM_FORECAST_REFRESH,
        awkward_dir,
    )


def test_forecast_tracking_preserves_initial_forecast(
    spark, workspace, rough_ride, awkward_dir
):
    history_iter = iter([read_history_lines(spark, awkward_dir)])

    def start_job(lines_df):
        return track_forecast(workspace, next(history_iter, None), with_date(lines_df))

    rough_ride("production_lines", start_job, FORECAST_TRACKING)
    comparison_df = result(workspace.table(FORECAST_TRACKING).read(), "*")
    assert_matches_sql(
        comparison_df, streams_sql.STREAM_FORECAST_VS_ACTUAL, awkward_dir
    )


def test_requests_are_processed_and_logged_exactly_once(
    spark, workspace, rough_ride, awkward_dir
):
    handler = PredictRequestHandler(
        ForecastService(
            workspace, lambda: read_history_lines(spark, awkward_dir), MovingAverage()
        )
    )
    rough_ride("forecast_requests", handler.follow, "/responses/")
    assert_matches_sql(
        handler.responses(), streams_sql.STREAM_ANSWER_REQUESTS, awkward_dir
    )
    assert (
        workspace.logs.read("predict").count()
        == handler.responses().filter("status = 'ok'").count()
        > 0
    )


def test_log_monitor(workspace, rough_ride, awkward_dir):
    monitor = LogMonitor(workspace)
    rough_ride("run_log_lines", monitor.follow, "/predict_monitor/")
    assert_matches_sql(
        monitor.read(), streams_sql.STREAM_PREDICT_LOG_MONITOR, awkward_dir
    )


def test_folder_watcher_ingests_each_file_once(workspace, tmp_path, stop_before_commit):
    folder = write_folder(
        tmp_path / "in",
        {
            "a.json": make_json_export(record(), record(), record(day=32)),
            "empty.json": "",
        },
    )
    watcher = InvoiceFolderWatcher(workspace, folder)
    watcher.follow()

    # cut.json is deliberately truncated to produce malformed JSON.
    write_folder(
        folder,
        {
            "_old.json": make_json_export(record(price=1)),
            "cut.json": make_json_export(record())[:-1],
            "notes.txt": "[]",
        },
    )
    os.utime(f"{folder}/_old.json", (1e9, 1e9))
    with stop_before_commit("/daily_store/"):
        watcher.follow()
    write_folder(
        folder,
        {
            "10:00.JSON": make_json_export(
                record(country="Beland", times_viewed=None), record(country=None)
            )
        },
    )
    watcher.follow(files_per_batch=1)

    totals_df = workspace.daily_store.read().drop("date", "is_loaded")
    rejected_df = watcher.rejected().drop("path", "size")
    assert sorted(totals_df.collect()) == [
        ("Aland", 22, 6, 3, 2),
        ("Beland", Decimal("10.5"), 0, 1, 1),
    ]
    assert sorted(rejected_df.collect()) == [
        ("cut.json", "unreadable"),
        ("empty.json", "unreadable"),
    ]


def test_folder_watcher_skips_commit_without_new_files_and_cleans_up_scratch(
    spark, workspace, tmp_path
):
    watcher = InvoiceFolderWatcher(
        workspace, write_folder(tmp_path / "in", {"a.json": make_json_export(record())})
    )
    paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    for _ in range(3):
        watcher.follow()
    assert (
        workspace.daily_store.read().first().line_count
        == len(workspace.daily_store.versions())
        == 1
    )
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == paths_before


def test_folder_watcher_ingests_each_large_file_once(workspace, tmp_path):
    folder = write_folder(tmp_path / "in", {})
    watcher = InvoiceFolderWatcher(workspace, folder, split_bytes=1000)
    for file_name, record_count in {
        "large 1.json": 40,
        "small.json": 1,
        "large 2.json": 20,
    }.items():
        write_folder(folder, {file_name: make_json_export(*[record()] * record_count)})
        watcher.follow()
    assert workspace.daily_store.read().select(
        "line_count", "file_count"
    ).collect() == [(61, 3)]


def test_stream_with_trigger_interval_keeps_running(spark, workspace, tmp_path):
    made_up.add_file(tmp_path, "production_lines", batch(1, 1, [line("Aland", 0, 1)]))
    lines_df = with_date(stream_table(spark, str(tmp_path), "production_lines"))
    query = upsert_running_totals(workspace, lines_df, every="1 second")
    try:
        query.processAllAvailable()
        made_up.add_file(
            tmp_path, "production_lines", batch(2, 2, [line("Aland", 0, 2)])
        )
        # The first call may return early if a trigger listed the folder just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert workspace.daily_store.read().first().price == 3
