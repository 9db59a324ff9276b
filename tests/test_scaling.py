"""Scalability tests for running the jobs on a cluster: physical plans, broadcast size limits and shared storage."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tallycast.operators.activity import daily_activity
from tallycast.operators.lines import profile_errors
from tallycast.placement import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    spread,
    stage,
    tasks_sized_for,
)
from tallycast.plans import (
    backtests,
    features,
    forecasts,
    monitoring,
    preparation,
    reports,
    serving,
)
from tallycast.session import (
    CHECKPOINT_SETTING,
    default_settings,
    forced_settings,
    get_shared_folder,
)
from tallycast.sources import storage
from tests import made_up


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch, settings):
    """Return a function that collects the physical plans of a query and its checkpointed steps."""
    settings("spark.sql.maxMetadataStringLength", "1000")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class = type(spark.range(0))
    checkpoint, plans = df_class.checkpoint, []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )

    def collect_plans(query):
        final_plan = get_executed_plan(query(spark, awkward_dir))
        return "\n".join([*plans, final_plan])

    return collect_plans


@pytest.mark.parametrize(
    "query",
    [
        preparation.audit_file_schemas,
        preparation.dense_daily_series,
        reports.revenue_by_stream,
        reports.monthly_country_matrix,
        forecasts.forecast_by_stream,
        backtests.backtest_by_stream,
        features.build_feature_table,
        serving.request_histories,
        monitoring.logged_forecast_drift,
        monitoring.runtime_by_model_version,
        monitoring.production_input_drift,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plans_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plans_of(query)
    )


def test_forecast_scans_once_with_column_pruning_and_predicate_pushdown(plans_of):
    (scan,) = re.findall("FileScan.*", plans_of(forecasts.next_30_day_revenue))
    assert (
        "ReadSchema: struct<country:string,price:decimal(18,2),year:int,month:int,day:int>"
        in scan
    )
    assert "PushedFilters: [IsNotNull(country)]" in scan


@pytest.mark.parametrize(
    "query", [reports.daily_activity_metrics, reports.approx_price_quantiles]
)
def test_worldwide_series_is_added_after_single_scan_and_aggregation(plans_of, query):
    plan = plans_of(query)
    assert plan.count("FileScan") == 1
    assert re.search(
        r"Generate explode\(CASE WHEN[^\n]*all.*HashAggregate.*FileScan",
        plan,
        re.DOTALL,
    )


def test_series_cache_scans_once_after_ranking(plans_of):
    assert (
        len(
            re.findall("FileScan.*invoice_lines", plans_of(features.build_series_cache))
        )
        == 1
    )


def test_each_model_is_fitted_once_after_repartitioning(plans_of):
    plan_nodes = re.findall(
        "ArrowEvalPython|RoundRobinPartitioning",
        plans_of(backtests.compare_forecasters),
    )
    assert plan_nodes == ["ArrowEvalPython", "RoundRobinPartitioning"]


@pytest.mark.parametrize(
    "query", [monitoring.first_log_entry, monitoring.logged_forecast_vs_actual]
)
def test_window_group_limit_is_applied_before_shuffle(plans_of, query):
    assert re.search("WindowGroupLimit.*Partial", plans_of(query))


def test_lookup_is_broadcast_only_within_size_limit(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    broadcast_df, shuffled_df = (
        spark.range(99).join(broadcast_if_small(lookup_df, limit), "id")
        for limit in (11_000, 9_000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert broadcast_df.count() == shuffled_df.count() == 10


@pytest.mark.parametrize("keep", [materialize, stage])
def test_intermediate_results_are_written_to_shared_folder(spark, keep):
    folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(folder.glob("*/*"))
    assert keep(spark.range(5)).count() == 5
    assert set(folder.glob("*/*")) > paths_before


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    folder = Path(get_shared_folder(spark))
    outer_df = stage(spark.range(5))
    paths_before = set(folder.glob("*/*"))
    with scratch_scope(spark):
        assert materialize(stage(outer_df)).count() == 5
    assert set(folder.glob("*/*")) == paths_before
    assert outer_df.count() == 5


def test_spread_uses_shuffle_partitions_when_above_initial_core_count(spark, settings):
    settings("spark.sql.shuffle.partitions", "500")
    assert "RoundRobinPartitioning(500)" in get_executed_plan(spread(spark.range(9)))


@pytest.fixture
def stage_widths(spark, request):
    """Return a function that lists the task count of each stage run by the test, in stage order."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_task_counts():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = map(
            tracker.getStageInfo,
            sorted({stage_id for job in jobs for stage_id in job.stageIds}),
        )
        return [
            info.numCompletedTasks for info in stages if info and info.numCompletedTasks
        ]

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def needed_tasks(spark, tmp_path, monkeypatch):
    """Write enough invoice lines for three tasks per core and return the task count.

    Each file has ten days of data for its own stream, plus one line duplicated across all files.
    """
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    daily_lines = made_up.make_daily_lines("Aland", [1] * 10)
    monkeypatch.setattr("tallycast.placement.ROWS_PER_TASK", len(daily_lines) + 1)
    for index in range(num_tasks):
        stream_lines = [
            line | {"stream_id": f"s{index}", "times_viewed": index}
            for line in daily_lines
        ]
        made_up.add_file(
            tmp_path,
            "invoice_lines",
            [*stream_lines, daily_lines[0] | {"stream_id": None}],
        )
    return num_tasks


def test_profiling_task_count_scales_with_row_count(
    spark, tmp_path, needed_tasks, stage_widths
):
    (profile,) = preparation.profile_input_errors(spark, str(tmp_path)).collect()
    assert (profile.line_count, profile.repeated_lines) == (
        11 * needed_tasks,
        needed_tasks - 1,
    )
    # The first two stages only count the lines.
    assert set(stage_widths()[2:]) == {needed_tasks}


def test_aggregation_and_training_task_counts_scale_with_catalogue_size(
    spark, tmp_path, needed_tasks, stage_widths
):
    forecast_df = forecasts.forecast_stream_views_boosted(spark, str(tmp_path))
    # Apart from the row count, only the stage that aggregates the calendar's min and max dates uses fewer tasks.
    assert [
        num_tasks for num_tasks in stage_widths()[2:] if num_tasks != needed_tasks
    ] == [1]
    recent_views = {row.stream_id: row.recent_views for row in forecast_df.collect()}
    assert recent_views == {f"s{index}": 5 * index for index in range(needed_tasks)}


@pytest.mark.parametrize(
    "query", [features.build_series_cache, reports.daily_activity_metrics]
)
def test_distinct_count_parallelism_scales_with_input_size(
    spark, tmp_path, needed_tasks, stage_widths, query
):
    query(spark, str(tmp_path)).collect()
    # Each line expands to three rows. The two stages that aggregate them use 3x the tasks; day-level stages do not.
    assert stage_widths().count(3 * needed_tasks) == 2


def get_shuffle_bytes_written(plan):
    """Return the total shuffle bytes written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes_written(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes_written(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Return a function that measures the bytes an operator shuffles to compute its last checkpoint."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )

    def measure_shuffle_bytes(operator, df, **options):
        operator(df, **options)
        return get_shuffle_bytes_written(
            checkpointed_dfs[-1]._jdf.queryExecution().executedPlan()
        )

    return measure_shuffle_bytes


def test_ids_are_shuffled_without_measure_columns(spark, shuffled_bytes):
    sales = [
        made_up.line("Aland", 0, n / 100, invoice=str(n), times_viewed=n)
        for n in range(20_000)
    ]
    measures_df = made_up.make_df(spark, "invoice_lines", sales)
    nulls_df = made_up.make_df(
        spark,
        "invoice_lines",
        [sale | {"price": None, "times_viewed": None} for sale in sales],
    )
    actual_bytes, baseline_bytes = (
        shuffled_bytes(daily_activity, df, worldwide=True)
        for df in (measures_df, nulls_df)
    )
    assert actual_bytes < 1.05 * baseline_bytes


def test_profiling_shuffles_less_than_grouping_by_all_columns(spark, shuffled_bytes):
    def count_by_all_columns(df):
        with tasks_sized_for(df):
            return materialize(df.groupBy(*df.columns).count())

    numeric_exprs = (
        f"pmod(hash(id, '{name}'), 99) AS {name}"
        for name in ("customer_id", "price", "times_viewed")
    )
    string_exprs = (
        f"string(pmod(hash(id, '{name}'), 999)) AS {name}"
        for name in ("invoice", "stream_id")
    )
    literal_exprs = (
        "'Aland' AS country",
        "2023 AS year",
        "1 AS month",
        "10 AS day",
        "'2023-01.json' AS source_file",
    )
    lines_df = spark.range(50_000, numPartitions=2).selectExpr(
        *numeric_exprs, *string_exprs, *literal_exprs
    )
    assert shuffled_bytes(profile_errors, lines_df) < 0.9 * shuffled_bytes(
        count_by_all_columns, lines_df
    )


def test_forced_settings_are_thread_safe_and_restored(spark, settings):
    conf_key = "spark.sql.shuffle.partitions"
    second_entered = Event()
    first_exited = Event()
    settings(conf_key, "8")

    def override_in_second_thread():
        with forced_settings(spark, {conf_key: "2"}):
            second_entered.set()
            first_exited.wait(60)
            return spark.conf.get(conf_key)

    with ThreadPoolExecutor() as pool:
        with forced_settings(spark, {conf_key: "1"}):
            second_future = pool.submit(override_in_second_thread)
            second_entered.wait(1)
            first_value = spark.conf.get(conf_key)
        first_exited.set()
    assert (first_value, second_future.result(), spark.conf.get(conf_key)) == (
        "1",
        "2",
        "8",
    )


def test_task_sizing_restores_session_config_after_failure(spark, monkeypatch):
    monkeypatch.setattr("tallycast.placement.ROWS_PER_TASK", 10)
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError, match="stopped"), tasks_sized_for(
        spark.range(5001)
    ):
        assert "RoundRobinPartitioning(501)" in get_executed_plan(
            spread(spark.range(9))
        )
        raise RuntimeError("stopped")
    assert spark.conf.getAll == original_conf


def test_large_folder_is_fully_listed_in_bounded_batches(tmp_path):
    files = {f"{index}.json": " " * (index % 7) for index in range(4500)}
    folder = f"file:{made_up.write_folder(tmp_path, files)}"
    batches = list(
        storage._entries([pa.record_batch({"path": [folder]})], recursive=False)
    )
    assert max(map(len, batches)) <= 2000
    listed_files = [
        (entry["path"], entry["size"])
        for batch in batches
        for entry in batch.to_pylist()
    ]
    assert sorted(listed_files) == sorted(
        (f"{folder}/{name}", len(text)) for name, text in files.items()
    )


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch/"
    assert get_shared_folder(mock_spark) == "hdfs:///scratch"


def test_default_settings_respect_session_config_and_are_reverted(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "7"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(conf_key) for conf_key in defaults] == ["8", "7"]
    assert [spark.conf.get(conf_key) for conf_key in defaults] == ["8", "10000"]
