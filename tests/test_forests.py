import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tallycast.jobs import forests
from tallycast.jobs.selection import evaluate_pooled_forest
from tallycast.models.forest import ForestSearch
from tallycast.models.forest_trees import grow_forest
from tallycast.models.pooled_forest import apply_pooled_forest, train_pooled_forest
from tallycast.operators.features import FEATURES, feature_table
from tallycast.placement import materialize
from tallycast.sources.model_store import NoModelError
from tallycast.workspace import Workspace
from tests import brute_force, made_up
from tests.brute_force import root_mean_square
from tests.made_up import make_daily_lines, day

LOSSES = {
    "mse": (brute_force.squared_loss, np.mean),
    "mae": (brute_force.absolute_loss, np.median),
}


@pytest.mark.parametrize("criterion", LOSSES)
@settings(deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.integers(-9, 9), st.integers(-30, 30)),
        min_size=1,
        max_size=30,
    )
)
def test_splits_are_optimal_and_trees_are_fully_grown(criterion, rows):
    features = np.array(rows, float)[:, :2]
    target = np.array(rows, float)[:, 2]
    forest, (loss, leaf_estimator) = (
        grow_forest(features, target, criterion, 3, seed=5),
        LOSSES[criterion],
    )

    def check_subtree(node, x, y):
        losses = [
            value
            for column in x.T
            for value in brute_force.split_losses(column, y, loss).values()
        ]
        if forest.left[node] < 0:
            assert not losses or np.ptp(y) == 0
            assert forest.value[node] == approx(leaf_estimator(y))
            return
        right_mask = x[:, forest.feature[node]] > forest.threshold[node]
        assert loss(y[right_mask]) + loss(y[~right_mask]) == approx(min(losses))
        check_subtree(forest.left[node], x[~right_mask], y[~right_mask])
        check_subtree(forest.left[node] + 1, x[right_mask], y[right_mask])

    bootstrap_indices = np.random.default_rng(5).integers(
        len(rows), size=(3, len(rows))
    )
    for root, sample in enumerate(np.argsort(target, kind="stable")[bootstrap_indices]):
        check_subtree(
            root, ((features - forest.centre) / forest.scale)[sample], target[sample]
        )


def make_features_df(spark, **series):
    rows = [
        (name, day(offset), *map(float, x), float(y))
        for name, (features, target) in series.items()
        for offset, (x, y) in enumerate(zip(features, target))
    ]
    columns = ", ".join(f"{name} double" for name in (*FEATURES, "target"))
    return spark.createDataFrame(rows[::-1], f"series string, date date, {columns}")


def make_regression_data(n_rows, seed):
    features = np.random.default_rng(seed).uniform(0, 10, (n_rows, len(FEATURES)))
    return features, 100 * (features[:, 0] > 5) + features[:, 3]


def test_cross_validation_scores_candidates_on_holdout_rows(spark):
    features, target = make_regression_data(33, 1)
    features_df = make_features_df(
        spark, varied=(features, target), flat=(features, [0.1] * 33)
    )
    scores = ForestSearch().cross_validate(features_df, ["series"]).collect()

    folds = np.array_split(np.arange(33), 5)
    mean_r2 = {}
    for row in (row for row in scores if row.series == "varied"):
        held_out = np.isin(np.arange(33), folds[row.fold - 1])
        forest = grow_forest(
            features[~held_out], target[~held_out], row.criterion, row.n_trees, seed=42
        )
        r2 = (
            1
            - np.mean((forest.predict(features[held_out]) - target[held_out]) ** 2)
            / target[held_out].var()
        )
        assert (row.fold_start, row.fold_rows, row.r2) == (
            day(int(held_out.argmax())),
            held_out.sum(),
            approx(r2),
        )
        mean_r2[row.criterion, row.n_trees] = (
            mean_r2.get((row.criterion, row.n_trees), 0) + r2 / 5
        )
    assert len(scores) == 80
    assert {
        row.series: (row.criterion, row.n_trees, row.mean_r2)
        for row in scores
        if row.is_best
    } == {
        "varied": (*max(mean_r2, key=mean_r2.get), approx(max(mean_r2.values()))),
        "flat": ("mse", 10, 1),
    }


def make_sine_series(n_days, amplitude):
    return amplitude * (2 + np.sin(np.arange(n_days) / 25))


SALES = (
    make_daily_lines("St. A-b/c", make_sine_series(330, 50))
    + make_daily_lines("Beland", make_sine_series(330, 9))
    + make_daily_lines("Brief", [1] * 30)
)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Return a workspace with forests trained on ``SALES`` and the training report keyed by series."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("forests")))
    report_df = forests.train_forests(
        workspace, lambda: made_up.make_df(spark, "invoice_lines", SALES)
    )
    return workspace, {row.series: row for row in report_df.collect()}


def test_training_reports_saves_and_logs_each_series(trained):
    workspace, report = trained
    train_pdf = (
        feature_table(workspace.series_cache.read(), "series")
        .where("is_training")
        .toPandas()
    )
    log = {row.country: row for row in workspace.logs.read("train").collect()}

    assert set(report) == set(log) == {"all", "st._a-b/c", "beland"}
    for name, row in report.items():
        series_pdf = train_pdf[train_pdf.series == name]
        assert (row.model_name, row.n_rows, row.test_rows) == (
            f"sl-{name}-0_1",
            len(series_pdf),
            np.ceil(len(series_pdf) / 4),
        )
        assert (row.first_date, row.last_date) == (
            series_pdf.date.min(),
            series_pdf.date.max(),
        )
        assert 4 * row.rmse < row.target_sd == approx(series_pdf.target.std(ddof=0))
        assert (log[name].first_date, log[name].entry_date, log[name].rmse) == (
            row.first_date,
            row.last_date,
            row.rmse,
        )
        assert (
            re.fullmatch(r"\d{3}:\d\d:\d\d", log[name].duration)
            and log[name].model_version == "0.1"
        )


def test_training_is_deterministic_regardless_of_row_order(spark, workspace, trained):
    report_df = forests.train_forests(
        workspace,
        lambda: made_up.make_df(spark, "invoice_lines", SALES[::-1]).repartition(5),
    )
    assert {row.series: row for row in report_df.collect()} == trained[1]


def test_training_in_test_mode_writes_no_production_models_or_logs(spark, workspace):
    report = forests.train_forests(
        workspace, lambda: made_up.make_df(spark, "invoice_lines", SALES), test=True
    ).collect()

    assert {row.model_name for row in report} == {"test-all-0_1", "test-st._a-b/c-0_1"}
    for row in report:
        assert (row.sample_rows, row.test_rows) == (
            round(row.n_rows * 3 / 10),
            np.ceil(row.sample_rows / 4),
        )
        assert row.rmse < row.target_sd
    assert (
        workspace.logs.read_all().select("kind", "is_test").collect()
        == [("train", True)] * 2
    )
    with pytest.raises(NoModelError):
        forests.score_all_dates(workspace)


def test_saved_forests_score_all_dates_and_requests_consistently(spark, trained):
    workspace, _ = trained
    scored_pdf = forests.score_all_dates(workspace).toPandas()
    for _, series_pdf in scored_pdf.groupby("series"):
        train_pdf = series_pdf[series_pdf.is_training]
        assert len(series_pdf) == len(train_pdf) + 30
        assert series_pdf.y_pred.between(
            train_pdf.target.min(), train_pdf.target.max()
        ).all()
        assert (
            root_mean_square(train_pdf.y_pred - train_pdf.target)
            < 0.1 * train_pdf.target.std()
        )

    request_params = [
        ("beland", "3", None),
        ("beland", "03", True),
        ("brief", "1", None),
        ("Beland", "3", True),
        ("all", "x", False),
    ]
    requests = [
        {
            "request_id": request_id,
            "country": series,
            "year": "2023",
            "month": month,
            "day": "20",
            "is_test": is_test,
        }
        for request_id, (series, month, is_test) in enumerate(request_params)
    ]
    responses_df = forests.score_requests(
        workspace, made_up.make_df(spark, "scoring_requests", requests)
    )

    y_pred = scored_pdf.set_index(["series", "date"]).y_pred["beland", day(69)]
    assert responses_df.orderBy("request_id").select(
        "status", "date", "y_pred"
    ).collect() == [
        ("ok", day(69), y_pred),
        ("ok", day(69), y_pred),
        ("no_model", day(10), None),
        ("unknown_series", None, None),
        ("bad_date", None, None),
    ]
    assert [
        row.status for row in responses_df.where("target IS NOT NULL").collect()
    ] == ["ok", "ok"]
    log_df = (
        workspace.logs.read_all()
        .where("kind = 'predict'")
        .select("is_test", "country", "entry_date", "forecast")
    )
    assert sorted(log_df.collect()) == [
        (is_test, "beland", day(69), y_pred) for is_test in (False, True)
    ]


def test_retraining_compares_versions_on_unseen_days(spark, workspace):
    forests.train_forests(
        workspace, lambda: made_up.make_df(spark, "invoice_lines", SALES)
    )
    new_sales = make_daily_lines(
        "Beland", [*make_sine_series(330, 9), *make_sine_series(120, 30)]
    ) + make_daily_lines("Ceeland", make_sine_series(200, 5))

    comparison_df = forests.retrain_forests(
        workspace,
        lambda: made_up.make_df(spark, "invoice_lines", new_sales),
        "0.1",
        "0.2",
    )

    rows = {row.series: row for row in comparison_df.collect()}
    expected_changes = {
        "all": "kept",
        "beland": "kept",
        "ceeland": "new",
        "st._a-b/c": "dropped",
    }
    assert {name: row.change for name, row in rows.items()} == expected_changes
    assert (
        rows["ceeland"].old_rows,
        rows["ceeland"].unseen_rows,
        rows["st._a-b/c"].new_rows,
    ) == (None, None, None)
    beland_row = rows["beland"]
    for version, rmse in (("0.1", beland_row.old_rmse), ("0.2", beland_row.new_rmse)):
        scored_df = forests.score_all_dates(workspace, version=version).where(
            "series = 'beland' AND is_training"
        )
        unseen_pdf = scored_df.toPandas().sort_values("date")[beland_row.old_rows :]
        assert (beland_row.unseen_rows, rmse) == (
            len(unseen_pdf),
            approx(root_mean_square(unseen_pdf.y_pred - unseen_pdf.target)),
        )
    assert beland_row.new_rmse < beland_row.old_rmse


def test_pooled_forest_learns_without_holdout_leakage(spark, workspace):
    features, target = make_regression_data(400, 2)
    corrupted_target = np.where(np.arange(400) < 300, target, 1e9)
    features_df = make_features_df(
        spark, a=(features, corrupted_target), b=make_regression_data(200, 3)
    )

    predictions_pdf = (
        evaluate_pooled_forest(workspace, features_df, "series")
        .orderBy("series", "date")
        .toPandas()
    )

    assert predictions_pdf.series.tolist() == ["a"] * 100 + ["b"] * 50
    assert (
        root_mean_square(predictions_pdf.y_pred[:100] - target[300:])
        < 0.3 * target.std()
    )
    train_df = features_df.where(
        f"date < '{day(150)}' OR (series = 'a' AND date < '{day(300)}')"
    )
    model = train_pooled_forest(train_df, "series")
    expected_df = apply_pooled_forest(features_df.subtract(train_df), model).orderBy(
        "series", "date"
    )
    assert predictions_pdf.y_pred.tolist() == approx(
        [row.y_pred for row in expected_df.collect()]
    )


@pytest.mark.parametrize(("count", "expected"), [(1, []), (2, [7.0]), (4, [7.0])])
def test_pooled_forest_handles_very_small_datasets(spark, workspace, count, expected):
    features_df = make_features_df(
        spark, a=(make_regression_data(count, 4)[0], [7] * count)
    )
    assert [
        row.y_pred
        for row in evaluate_pooled_forest(workspace, features_df, "series").collect()
    ] == expected


def test_pooled_forest_is_fully_grown_and_independent_of_partitioning(spark, settings):
    features, target = make_regression_data(500, 5)
    features_df = make_features_df(spark, a=(features, target))
    predictions = []
    for n_partitions in (2, 13):
        settings("spark.sql.shuffle.partitions", str(n_partitions))
        model = materialize(
            train_pooled_forest(
                features_df.repartition(n_partitions), "series", cell_rows=200
            )
        )
        predictions.append(
            [
                row.y_pred
                for row in apply_pooled_forest(features_df, model)
                .orderBy("date")
                .collect()
            ]
        )
    assert predictions[0] == predictions[1]
    assert root_mean_square(predictions[0] - target) < 0.15 * target.std()
    cells = model.collect()
    leaf_values = {
        value
        for row in cells
        for value, left in zip(row.forest.value, row.forest.left)
        if left < 0
    }
    assert len(cells) == 3 and leaf_values == set(target)
