import csv
import datetime
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallycast.functions import dates, numbers, text


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_date_from_parts_accepts_only_valid_dates(spark):
    def date_or_none(year, month, day):
        try:
            return datetime.date(year, month, day)
        except (TypeError, ValueError):
            return None

    years = [None, -4, 0, 1, 1900, 2000, 2023, 2024, 9999, 10_000]
    parts = list(
        itertools.product(
            years, [None, 0, 1, 2, 4, 12, 13], [None, -1, 0, 1, 28, 29, 30, 31, 32]
        )
    )
    actual = evaluate(
        spark,
        lambda part: dates.date_from_parts(part[0], part[1], part[2]),
        parts,
        "array<int>",
    )
    assert actual == [date_or_none(*part) for part in parts]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            dates.parse_date,
            {"2024-02-29": datetime.date(2024, 2, 29), "0001-01-01": datetime.date.min},
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-29 ",
                "2024-02-29\n",
                "2024-02-29T10",
                "0000-01-01",
                "2024",
            ],
        ),
        (
            lambda value: dates.parse_date(value, padded=False),
            {"2024-2-9": datetime.date(2024, 2, 9)},
            ["24-2-9"],
        ),
        (
            dates.parse_clock_text,
            {
                "Mon Mar  3 09:05:07 2025": datetime.datetime(2025, 3, 3, 9, 5, 7),
                "Fri Dec 31 23:59:59 2024": datetime.datetime(2024, 12, 31, 23, 59, 59),
            },
            [
                "Mon Feb 30 09:05:07 2025",
                "Mon Mrz 3 09:05:07 2025",
                "Mon Mar 3 24:00:00 2025",
                "2025-03-03 09:05:07",
            ],
        ),
        (
            numbers.parse_whole,
            {
                "7": 7,
                "007": 7,
                " 7 ": 7,
                "101.0": 101,
                "-3.00": -3,
                "1e3": 1000,
                "9007199254740993.0": 2**53 + 1,
            },
            ["2.5", "many", "3,20", "٣", "1d", "9" * 19, "1e9999"],
        ),
        (
            lambda value: numbers.parse_whole(value, "int"),
            {"2147483647": 2**31 - 1},
            ["2147483648"],
        ),
        (
            numbers.parse_money,
            {
                "2.375": Decimal("2.38"),
                "-1.005": Decimal("-1.01"),
                " 03 ": Decimal(3),
                "1.5E2": Decimal(150),
            },
            ["n/a", "3,20", "NaN", "1e30"],
        ),
        (
            numbers.parse_finite,
            {"0.5": 0.5, ".5": 0.5, "-1e-3": -0.001},
            ["nan", "inf", "1e999", "1f", "0x1p3"],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(spark, function, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_week_end_returns_sunday_on_or_after_date(spark):
    days = [
        datetime.date(2024, 12, 29),
        datetime.date(2024, 12, 30),
        datetime.date(2025, 1, 4),
    ]
    assert evaluate(spark, dates.week_end, days, "date") == [
        days[0],
        *[datetime.date(2025, 1, 5)] * 2,
    ]


def test_date_spine_returns_null_for_reversed_range(spark):
    end_date = datetime.date(2024, 1, 31)
    start_dates = [datetime.date(2024, 1, 1), datetime.date(2024, 2, 1), None]
    spines = evaluate(
        spark,
        lambda start_date: dates.date_spine(start_date, F.lit(end_date), 30),
        start_dates,
        "date",
    )
    assert spines == [[start_dates[0], end_date], None, None]


def test_split_fields_matches_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product("a,|", repeat=length)
    ]
    lines.append("x,|" + "long, || " * 10_000)
    assert evaluate(spark, text.split_fields, lines) == [
        next(csv.reader([line], quotechar="|")) for line in lines
    ]


def test_text_normalization_and_label_formatting(spark):
    assert evaluate(
        spark, text.invoice_number, ["C500-01", "007", "MANUAL٣", None]
    ) == ["50001", "007", "", None]
    assert evaluate(
        spark, text.requested_series, ["ALL", "All Countries", "all\n"]
    ) == ["all", "all", "all\n"]
    assert evaluate(spark, text.duration_label, [0.9, 3725.2], "double") == [
        "000:00:00",
        "001:02:05",
    ]
    assert evaluate(
        spark, lambda series: text.model_name("sl", series, "0.1"), ["st._a-b"]
    ) == ["sl-st._a-b-0_1"]
    assert text.normalize_series_name(" Łower \t ÉND") == "_łower_énd"
