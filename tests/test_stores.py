import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallycast.jobs.forests import load_cached_series
from tallycast.jobs.ingest import ensure_daily_store, merge_monthly_loads
from tallycast.sources import folders
from tallycast.sources.daily_store import DailyStore
from tallycast.sources.model_store import NoModelError
from tests import made_up
from tests.made_up import batch, make_daily_lines, line


def never_called():
    raise AssertionError("the invoice lines were read although a stored result exists")


def make_invoice_lines_loader(spark, rows):
    return lambda: made_up.make_df(spark, "invoice_lines", rows)


def test_interrupted_write_preserves_previous_table(
    spark, workspace, stop_before_commit
):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with stop_before_commit():
        table.replace(spark.range(5))
    assert table.read().count() == 3
    table.replace(spark.range(7))
    assert table.read().count() == 7


def test_daily_store_is_pipe_quoted_csv(spark, workspace):
    ensure_daily_store(
        workspace,
        make_invoice_lines_loader(spark, [line("Ölm, Free | State", 0, 2.5)] * 2),
    )
    (file,) = Path(workspace.daily_store.path).glob("*/*.csv")
    assert (
        file.read_text("utf-8")
        == "date,country,price,times_viewed\n2023-01-10,|Ölm, Free || State|,5.00,2\n"
    )


def test_daily_store_round_trips_special_characters_in_country(spark, workspace):
    countries = [
        "",
        " ",
        "|",
        "||",
        "|a",
        "a|",
        ",",
        '"',
        '""',
        "\\",
        "\\|",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
        "#",
        "\0",
        "null",
    ]
    stored_df = ensure_daily_store(
        workspace,
        make_invoice_lines_loader(
            spark, [line(country, 0, 1) for country in countries]
        ),
    )
    assert sorted(row.country for row in stored_df.collect()) == sorted(countries)


def test_daily_store_is_built_only_when_absent_or_reset(
    spark, workspace, stop_before_commit
):
    with stop_before_commit():
        ensure_daily_store(
            workspace,
            make_invoice_lines_loader(spark, make_daily_lines("Half written", [1])),
        )
    assert (
        ensure_daily_store(
            workspace,
            make_invoice_lines_loader(spark, make_daily_lines("Aland", [1, 2])),
        ).count()
        == 2
    )
    assert ensure_daily_store(workspace, never_called).count() == 2
    load_lines = make_invoice_lines_loader(
        spark, make_daily_lines("Beland", [-1, 0, 9, 9.01])
    )
    stored_df = ensure_daily_store(
        workspace, load_lines, reset=True, price_bounds=(0, 9)
    )
    assert sorted((row.country, row.price) for row in stored_df.collect()) == [
        ("Beland", 0),
        ("Beland", 9),
    ]


def test_merge_counts_each_line_exactly_once(spark, workspace, stop_before_commit):
    line_numbers = [-65, -1, 0, 1, 63, 64, 127, 2**40]
    first_batch = [
        sale | {"line_no": line_no}
        for sale, line_no in zip(batch(7, 1, [line("Aland", 0, 1)] * 8), line_numbers)
    ]
    second_batch = batch(8, 40, [line("Aland", 0, 100)])
    store = workspace.daily_store
    ensure_daily_store(
        workspace, make_invoice_lines_loader(spark, [line("Aland", 0, 1000)])
    )

    store.merge(made_up.make_df(spark, "production_lines", first_batch[::2]))
    with stop_before_commit():
        store.merge(made_up.make_df(spark, "production_lines", first_batch))
    for _ in range(2):
        merge_monthly_loads(
            workspace,
            made_up.make_df(
                spark, "production_lines", first_batch + second_batch + first_batch
            ),
        )

    assert store.read().select("price", "times_viewed", "line_count").collect() == [
        (Decimal(1108), 10, 9)
    ]

    ensure_daily_store(workspace, make_invoice_lines_loader(spark, []), reset=True)
    store.merge(made_up.make_df(spark, "production_lines", second_batch))
    assert store.read().first().price == 100


def test_merge_reads_do_not_grow_with_commit_count(spark, workspace, monkeypatch):
    store = workspace.daily_store
    reader_class = type(spark.read)
    paths_per_merge = []
    exists = folders.exists
    parquet = reader_class.parquet
    monkeypatch.setattr(
        folders,
        "exists",
        lambda spark, path: paths_per_merge[-1].add(path) or exists(spark, path),
    )
    monkeypatch.setattr(
        reader_class,
        "parquet",
        lambda self, *paths: paths_per_merge[-1].update(paths) or parquet(self, *paths),
    )
    delivered_lines = []
    for batch_id in range(9):
        paths_per_merge.append(set())
        delivered_lines += batch(batch_id, 1, [line("Aland", 0, 1)])
        store.merge(made_up.make_df(spark, "production_lines", delivered_lines))
    assert max(map(len, paths_per_merge[4:])) <= max(map(len, paths_per_merge[:4])) == 5
    assert store.read().first().price == 9


def test_merge_retries_after_concurrent_commit(spark, workspace, monkeypatch):
    def make_batch_df(batch_id, price):
        return made_up.make_df(
            spark, "production_lines", batch(batch_id, 1, [line("Aland", 0, price)])
        )

    # Opening the same path as a file: URI gives the second store its own lock, simulating another application.
    store = workspace.daily_store
    concurrent_store = DailyStore(spark, f"file:{workspace.daily_store.path}")
    original_upsert = store.upsert
    concurrent_batches = [make_batch_df(2, 10)]

    def upsert_with_concurrent_merge(totals, folder):
        original_upsert(totals, folder)
        if concurrent_batches:
            concurrent_store.merge(concurrent_batches.pop())

    monkeypatch.setattr(store, "upsert", upsert_with_concurrent_merge)
    store.merge(make_batch_df(1, 1))
    assert store.read().first().price == 11


def test_series_cache_is_reused_and_refreshed(spark, workspace, stop_before_commit):
    def get_series_names(df):
        return {row.series for row in df.select("series").distinct().collect()}

    with stop_before_commit():
        load_cached_series(
            workspace,
            make_invoice_lines_loader(
                spark, make_daily_lines("Half written", [1] * 30)
            ),
        )
    initial_df = load_cached_series(
        workspace,
        make_invoice_lines_loader(
            spark,
            make_daily_lines("New Aland", [1] * 30) + make_daily_lines("", [2] * 30),
        ),
    )
    assert (
        get_series_names(initial_df)
        == get_series_names(load_cached_series(workspace, never_called))
        == {"all", "new_aland", ""}
    )

    series_df = workspace.series_cache.read("")
    assert get_series_names(series_df) == {""}
    assert re.search(
        r"PartitionFilters: \[[^]]*series_hash",
        series_df._jdf.queryExecution().executedPlan().toString(),
    )

    refreshed_df = load_cached_series(
        workspace,
        make_invoice_lines_loader(spark, make_daily_lines("Beland", [1] * 30)),
        refresh=True,
    )
    assert get_series_names(refreshed_df) == {"all", "beland"}


def test_model_store_upserts_by_key_and_preserves_other_versions(spark, workspace):
    def save_models(series_names, payload, version):
        models_df = spark.createDataFrame(
            [(name, payload) for name in series_names], "series string, payload int"
        )
        workspace.forests.save(models_df, prefix="sl", model_version=version)

    def load_payloads(version):
        return {
            row.series: row.payload
            for row in workspace.forests.load(model_version=version).collect()
        }

    with pytest.raises(NoModelError, match="no model store"):
        load_payloads("1")
    save_models(["a", "b"], 1, "1")
    save_models(["a"], 2, "2")
    save_models(["b"], 3, "1")
    assert load_payloads("1") == {"a": 1, "b": 3}
    assert load_payloads("2") == {"a": 2}
    with pytest.raises(NoModelError, match="holds no model"):
        load_payloads("3")


def test_run_logs_are_append_only_and_isolate_test_runs(spark, workspace):
    logs = workspace.logs
    entries_df = spark.range(3).select(
        F.lit("a, |b|").alias("country"), F.col("id").alias("runtime")
    )
    with pytest.raises(FileNotFoundError):
        logs.read_all()
    logs.append("train", entries_df)
    initial_entries = set(logs.read("train").collect())
    for _ in range(2):
        logs.append("train", entries_df, once="nightly7")
    logs.append("predict", entries_df, test=True)

    all_entries = logs.read("train").collect()
    assert initial_entries < set(all_entries)
    assert len({row.unique_id for row in all_entries}) == len(all_entries) == 6
    assert {row.country for row in all_entries} == {"a, |b|"}
    assert (
        all_entries[0]
        in logs.read("train", month=f"{all_entries[0].timestamp:%Y-%m}").collect()
    )
    assert logs.read("predict", test=True).count() == 3
    with pytest.raises(FileNotFoundError):
        logs.read("predict")
