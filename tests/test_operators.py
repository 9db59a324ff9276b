import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallycast.operators.activity import (
    COUNTS,
    daily_activity,
    top_series,
    zero_fill_months,
)
from tallycast.operators.features import feature_table
from tallycast.operators.lines import profile_errors
from tallycast.operators.ordering import (
    compute_cumulative_counts,
    forward_fill,
    with_global_row_number,
)
from tallycast.operators.sampling import with_sample_flag, with_train_test_splits
from tallycast.operators.series import DailySeries
from tallycast.operators.statistics import two_sample_ttest
from tests import made_up
from tests.made_up import make_daily_lines, day, line


@pytest.fixture
def many_ranges(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "13")


@pytest.fixture
def hot_rows():
    """Return (key, position, value) rows that are heavily skewed to one key and have mostly null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 20 + ["a", "z"]),
            position,
            position if rng.random() < 0.01 else None,
        )
        for position in rng.sample(range(10_000), 1000)
    ]


def test_global_row_numbers_are_consecutive_across_partitions(
    spark, many_ranges, hot_rows
):
    df = spark.createDataFrame(hot_rows, "key string, position int, value int")
    numbered_df = with_global_row_number(df, F.desc("position")).orderBy(
        F.desc("position")
    )
    assert [row.place for row in numbered_df.collect()] == list(range(1, 1001))


def test_cumulative_counts_span_partitions(spark, many_ranges, hot_rows):
    counts = Counter((key, position // 25) for key, position, _ in hot_rows)
    group_sizes = Counter(key for key, _, _ in hot_rows)
    running_counts = Counter()
    expected = []
    for (key, value), count in sorted(counts.items()):
        running_counts[key] += count
        expected.append((key, value, count, group_sizes[key], running_counts[key]))
    df = spark.createDataFrame(counts.elements(), "key string, value int")
    assert sorted(compute_cumulative_counts(df, ["key"], "value").collect()) == expected


def test_forward_fill_propagates_values_across_partitions(spark, many_ranges, hot_rows):
    df = spark.createDataFrame(hot_rows, "key string, position int, value int")
    last_non_null = {}
    expected = []
    for key, position, value in sorted(hot_rows):
        last_non_null[key] = last_non_null.get(key) if value is None else value
        expected.append((key, position, last_non_null[key]))
    assert (
        sorted(forward_fill(df, ["key"], ["position"], "value").collect()) == expected
    )


def create_country_date_df(spark, **days_by_country):
    rows = [
        (country, day(offset))
        for country, num_days in days_by_country.items()
        for offset in range(num_days)
    ]
    return spark.createDataFrame(rows, "country string, date date")


def test_samples_and_splits_have_exact_sizes(spark):
    splits_pdf = with_train_test_splits(
        with_sample_flag(
            create_country_date_df(spark, a=1, b=5, c=15, d=25, e=400), "country"
        ),
        "country",
    ).toPandas()
    flagged_pdf = splits_pdf.assign(
        by_time=splits_pdf.time_split == "test",
        at_random=splits_pdf.shuffled_split == "test",
    )
    sizes_pdf = flagged_pdf.groupby("country")[
        ["in_sample", "by_time", "at_random"]
    ].sum()
    assert sizes_pdf.values.tolist() == [
        [0, 1, 1],
        [2, 2, 2],
        [4, 4, 4],
        [8, 7, 7],
        [120, 100, 100],
    ]

    largest_group_pdf = flagged_pdf[flagged_pdf.country == "e"].sort_values("date")
    assert largest_group_pdf.by_time[300:].all()
    assert 40 <= largest_group_pdf.in_sample[:200].sum() <= 80
    assert 35 <= largest_group_pdf.at_random[:200].sum() <= 65
    assert 15 <= (largest_group_pdf.in_sample & largest_group_pdf.at_random).sum() <= 45


def test_samples_and_splits_depend_only_on_seed(spark):
    def collect_assignments(df, seed=42):
        flagged_df = with_train_test_splits(
            with_sample_flag(df, "country", seed=seed), "country", seed=seed
        )
        return sorted(flagged_df.where("country = 'a'").collect())

    baseline = collect_assignments(create_country_date_df(spark, a=50))
    assert (
        collect_assignments(
            create_country_date_df(spark, b=70, a=50)
            .orderBy(F.desc("date"))
            .repartition(3)
        )
        == baseline
    )
    assert collect_assignments(create_country_date_df(spark, a=50), seed=43) != baseline


def test_feature_table_for_constant_series(spark):
    constant_columns = dict.fromkeys(
        ["revenue", "unique_invoices", "total_views"], F.lit(1)
    )
    features_df = feature_table(
        create_country_date_df(spark, a=400).withColumns(constant_columns), "country"
    ).drop("country")
    assert sorted(features_df.collect()) == [
        (
            day(i),
            *(min(i, days) for days in (7, 14, 28, 70)),
            max(0, min(30, i - 335)),
            1,
            1,
            min(30, 400 - i),
            i < 370,
        )
        for i in range(1, 400)
    ]


def test_zero_fill_months_optionally_keeps_last_month(spark):
    activity_df = daily_activity(
        made_up.make_df(spark, "invoice_lines", make_daily_lines("Aland", [1] * 25))
    )
    assert [
        zero_fill_months(activity_df, "country", drop_last_month=drop).count()
        for drop in (True, False)
    ] == [31, 34]


@pytest.fixture
def odd_lines(spark):
    """Return synthetic invoice lines with duplicates, IDs shared across countries, nulls and an invalid date."""
    null_fields = {"invoice": None, "stream_id": None, "times_viewed": None}
    lines = [
        *[line("Aland", 0, 1, invoice="7")] * 2,
        line("Aland", 0, -1, invoice="C7", stream_id="7"),
        line("Beland", 0, 2, invoice="7"),
        line("all", 0, 4, invoice="07", stream_id="S1"),
        line(None, 0, 8, invoice="MANUAL", stream_id=""),
        line("Aland", 1, None, **null_fields),
        line("Aland", 1, 16, month=13),
        line("Aland", 30, 32),
    ]
    return made_up.make_df(spark, "invoice_lines", lines)


def test_daily_activity_handles_edge_cases(odd_lines):
    def collect_activity(lines_df=odd_lines, count_cols=COUNTS, **options):
        return sorted(
            daily_activity(lines_df, **options)
            .select("country", "date", *count_cols, "revenue")
            .collect()
        )

    country_rows = [
        ("Aland", day(0), 3, 1, 2, 3, 1),
        ("Aland", day(1), 1, 0, 0, 0, 0),
        ("Aland", day(30), 1, 1, 1, 1, 32),
        ("Beland", day(0), 1, 1, 1, 1, 2),
    ]
    worldwide_rows = [
        ("all", day(0), 6, 3, 4, 6, 15),
        ("all", day(1), 1, 0, 0, 0, 0),
        ("all", day(30), 1, 1, 1, 1, 32),
    ]
    assert collect_activity() == [*country_rows, ("all", day(0), 1, 1, 1, 1, 4)]
    assert collect_activity(worldwide=True) == country_rows + worldwide_rows
    without_streams = collect_activity(
        count_cols=("purchases", "unique_invoices", "total_views"),
        worldwide=True,
        count_streams=False,
    )
    assert without_streams == [
        row[:4] + row[5:] for row in country_rows + worldwide_rows
    ]
    assert collect_activity(odd_lines.limit(0), worldwide=True) == []


def test_top_series_handles_edge_cases(odd_lines):
    active_days_df = top_series(odd_lines).where("purchases > 0")
    assert sorted(
        active_days_df.select("series", "date", *COUNTS, "revenue").collect()
    ) == [
        ("aland", day(0), 3, 1, 2, 3, 1),
        ("aland", day(1), 1, 0, 0, 0, 0),
        ("all", day(0), 6, 3, 4, 6, 15),
        ("all", day(1), 1, 0, 0, 0, 0),
    ]
    assert top_series(odd_lines.limit(0)).isEmpty()


def test_profile_errors_handles_edge_cases(odd_lines):
    assert sorted(profile_errors(odd_lines).collect()) == [
        ("invoices-2023-01.json", 8, 1, 1, 1, 1, 1, 1, 0, 2, 0, 1),
        ("invoices-2023-02.json", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert profile_errors(odd_lines.limit(0)).isEmpty()


def test_duplicate_detection_requires_all_fields_to_match(spark):
    # Use strings that resemble delimiters, escapes and null markers, and numbers that are ambiguous when concatenated.
    texts = [None, "", " ", ",", "\\", "\\,", ",\\", "\\N", "N", "n", "1,"]
    numbers = [None, 1, 11]
    columns = ("country", "invoice", "stream_id", "customer_id", "times_viewed")
    lines = [
        line("", 0, 1) | dict(zip(columns, values))
        for values in product(texts, texts, texts, numbers, numbers)
    ]
    lines += [lines[0] | {name: None} for name in ("year", "month", "day", "price")]
    (profile,) = profile_errors(
        made_up.make_df(spark, "invoice_lines", lines + lines[:5] * 2).drop("date")
    ).collect()
    assert (profile.line_count, profile.repeated_lines) == (len(lines) + 10, 10)


def test_daily_series_supports_custom_key_and_sums_duplicate_dates(spark):
    totals_df = spark.createDataFrame(
        [(7, day(0), 1), (7, day(0), 2), (8, day(2), 5)],
        "shop int, date date, price int",
    )
    histories_df = DailySeries.of(totals_df, "shop", worldwide=False).histories()
    assert sorted(histories_df.collect()) == [
        (7, day(2), [3, 0, 0]),
        (8, day(2), [0, 0, 5]),
    ]


def test_recent_window_keeps_inactive_series(spark):
    series = made_up.series(spark, closed=[9], open=[1, 2, 3, 4])
    assert sorted(series.recent(2).histories().collect()) == [
        ("closed", day(3), [0, 0]),
        ("open", day(3), [3, 4]),
    ]
    assert series.recent(9).calendar == series.calendar


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (range(1, 6), range(3, 8), (5, 3, 5, approx(-2), 8, 0.08052)),
        ([1, 1, 1], [2, 2, 2], (3, 1, 2, None, 4, None)),
    ],
)
def test_ttest(spark, first, second, expected):
    assert (
        two_sample_ttest(
            spark.createDataFrame(zip(first, second), "x int, y int"), "x", "y"
        ).first()
        == expected
    )
