"""Builders for synthetic input tables. All names, sales, requests and log lines are fictitious test data."""

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.operators.lines import with_date
from tallycast.operators.series import DailySeries
from tallycast.sources.tables import SCHEMAS

START_DATE = datetime.date(2023, 1, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    return START_DATE + datetime.timedelta(offset)


def make_timestamp(offset, minute=0):
    return datetime.datetime.combine(
        day(offset), datetime.time(2)
    ) + datetime.timedelta(minutes=minute)


def line(country, offset, price, **fields):
    """Build an invoice line dated ``offset`` days after ``START_DATE``."""
    date = day(offset)
    return {
        "country": country,
        "invoice": str(500_000 + offset),
        "price": None if price is None else Decimal(f"{price:.2f}"),
        "stream_id": "s1",
        "times_viewed": 1,
        "year": date.year,
        "month": date.month,
        "day": date.day,
        "source_file": f"invoices-{date:%Y-%m}.json",
    } | fields


def make_daily_lines(country, prices):
    return [line(country, offset, price) for offset, price in enumerate(prices)]


def batch(batch_id, export_offset, lines):
    """Build a nightly batch of numbered ``lines``, exported ``export_offset`` days after ``START_DATE``."""
    return [
        sale
        | {
            "batch_id": batch_id,
            "line_no": line_no,
            "exported_at": make_timestamp(export_offset),
        }
        for line_no, sale in enumerate(lines, start=1)
    ]


def make_request(request_id, endpoint, country, entry_date=None, minute=None):
    return {
        "request_id": request_id,
        "received_at": make_timestamp(600, request_id if minute is None else minute),
        "endpoint": endpoint,
        "country": country,
        "entry_date": entry_date and str(entry_date),
    }


def make_log_lines(log_path, texts):
    return [
        {"log_path": log_path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]


def record(**fields):
    """Build a raw invoice export record, overriding the defaults with ``fields``."""
    sale = {
        "country": "Aland",
        "customer_id": 101,
        "invoice": "C500001",
        "price": 10.5,
        "stream_id": "s1",
    }
    return sale | {"times_viewed": 2, "year": 2024, "month": 5, "day": 30} | fields


def make_json_export(*records):
    return json.dumps(records)


def make_daily_export(country, prices):
    daily_prices = ((day(offset), price) for offset, price in enumerate(prices))
    return make_json_export(
        *(
            record(country=country, price=price, year=d.year, month=d.month, day=d.day)
            for d, price in daily_prices
        )
    )


def write_folder(folder, files):
    Path(folder).mkdir(exist_ok=True)
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content.encode())
    return str(folder)


def make_arrow_table(table_name, rows):
    fields = [field.split(" ") for field in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def make_df(spark, table_name, rows):
    """Build a DataFrame with the named table's schema, adding a ``date`` column to invoice and production lines."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows), SCHEMAS[table_name])
    return with_date(df) if table_name in ("invoice_lines", "production_lines") else df


def series(spark, worldwide=False, **prices_by_country):
    """Build one daily revenue series per ``country=prices`` keyword argument."""
    lines = [
        sale
        for country, prices in prices_by_country.items()
        for sale in make_daily_lines(country, prices)
    ]
    return DailySeries.from_lines(
        make_df(spark, "invoice_lines", lines), worldwide=worldwide
    )


def add_file(folder, table_name, rows):
    """Append a Parquet file to a table to simulate new data arriving at a streaming source."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


COUNTRIES = [
    "Aland",
    "all",
    "ALL",
    "all countries",
    "Upper Vale",
    "upper  vale",
    "Upper\u00a0Vale",
    " Aland ",
    "",
    "Ölm, Free | State",
    'Line\nbreak "and" \\ `tick`\r',
    "month_end",
    "a.b/c-d",
    "\U0001f30d",
    "Ａ",
    "Long" * 90,
    None,
]
BAD_DATES = [
    {"month": 2, "day": 30},
    {"month": 13},
    {"day": 0},
    {"year": None},
    {"year": 0},
    {"year": 10_000},
]
LOG_TIMESTAMPS = [
    "Mon Mar  3 09:05:07 2025",
    "Xyz Apr 14 23:59:59 2025",
    "Sun Feb 30 01:00:00 2025",
    "unset",
]


def _make_edge_case_sales(rng, count, min_offset, max_offset):
    sales = []
    for _ in range(count):
        sale = line(
            COUNTRIES[0] if rng.random() < 1 / 3 else rng.choice(COUNTRIES),
            rng.randint(min_offset, max_offset),
            (
                rng.choice([None, 0, -0.01, 2000, 2000.01, -35.5])
                if rng.random() < 0.1
                else rng.uniform(1, 40)
            ),
            invoice=rng.choice(
                [None, "", "MANUAL", "77", "C77", "077", "INV-78", " c 78", "٣", "79\n"]
            ),
            stream_id=rng.choice(
                [None, "", "s1", "S1", " s1", "\U0001f3ac", "ｓ", "x" * 2400]
            ),
            times_viewed=rng.choice([None, 0, 1, 2, 5, 300]),
        )
        if rng.random() < 0.05:
            sale |= rng.choice(BAD_DATES)
        if rng.random() < 0.05:
            sale["source_file"] = rng.choice(
                ["invoices-2024-01-2020-01.json", "undated.json"]
            )
        sales += [sale] * rng.choice([1, 1, 1, 2])
    return sales


def _make_edge_case_logs(rng):
    def make_entry(kind):
        unique_id = rng.choice(["", *(f"id-{i}" for i in range(150))])
        timestamp = rng.choice(LOG_TIMESTAMPS)
        country = rng.choice(
            ["Aland", "All Countries", "|Ölm, Free || State|", "Nowhere", "", "a|b"]
        )
        date = rng.choice(
            [
                str(day(rng.randint(-3, 520))),
                str(day(-1)),
                str(day(30)),
                "42",
                "2023-2-3",
            ]
        )
        value, runtime = (
            rng.choice(["0.5", "0.5", "1e1", "2.25", "-3", "nan", "inf", "", "1d"])
            for _ in range(2)
        )
        version = rng.choice(["1", "1.0", "", "unknown"])
        if kind == "train":
            fields = [
                country,
                date,
                *rng.choice([[], [value, "7"], ["1"]]),
                runtime,
                version,
            ]
        else:
            fields = [
                value,
                country,
                date,
                *rng.choice([[], ["3.5"], ["1", "2"]]),
                version,
                runtime,
            ]
        return ",".join([unique_id, timestamp, *fields]) + rng.choice(
            ["", "\r", "\r\r"]
        )

    lines = []
    for path in (
        "a/{}-2025-3.log",
        "b/{}-2025-3.log",
        "{}-2025-4.log",
        "a/{}-test.log",
        "{}-old/notes.log",
    ):
        for kind in ("train", "predict"):
            entries = [make_entry(kind) for _ in range(120)]
            lines += make_log_lines(
                path.format(kind), ["\r", "unique_id,b,c,d,e,f,g,h", "", *entries]
            )
    return [
        *lines,
        *make_log_lines("c/predict-blank.log", ["", "\r\r"]),
        *make_log_lines("c/predict-header.log", ["unique_id,timestamp"]),
        *make_log_lines("c/train-short.log", ["header", "one,two"]),
        *make_log_lines("c/train-open.log", ["header", "1,2,,|x|y,|never, closed"]),
    ]


def make_edge_case_tables():
    """Build tables with nulls, duplicates, country skew, name collisions, resent batches and malformed log lines."""
    rng = random.Random(7)
    history = _make_edge_case_sales(rng, 2500, 0, 459) + [
        line("Aland", 0, 1),
        line("Aland", 459, 2500),
        line("all", 458, 9),
    ]
    history += [line("Refunds", offset, -5) for offset in range(0, 200, 9)] + [
        line("Priceless", 3, None)
    ]
    history += [
        line(tied_country, 40, 3) for tied_country in ("Twin B", "Twin A")
    ] + make_daily_lines("Steady", [4.1] * 460)

    batches = []
    for batch_id, export_offset in zip(rng.sample(range(100), 12), range(461, 545, 7)):
        sales = _make_edge_case_sales(
            rng, 70, export_offset - 45, export_offset + 1
        ) + [line("Newcomer", export_offset - 35, 1)]
        batch_lines = batch(
            batch_id, export_offset, [*sales, line("Newcomer", export_offset - 36, 10)]
        )
        batches += batch_lines + batch_lines[: rng.choice([0, 5, 200])]

    dates = [
        None,
        "",
        day(-1),
        day(0),
        day(3),
        day(4),
        day(5),
        day(300),
        day(459),
        day(460),
        "2023-3-7",
        "2023-02-30",
    ]
    dates += ["2023-03-07 ", "2023-03-07\n", "0000-01-01", "2023-003-07", "٢٠٢٣-03-07"]
    forecast_requests = [
        make_request(
            request_id,
            rng.choice(["train", "predict", "predict", "Predict"]),
            country,
            date,
            rng.randint(0, 9),
        )
        for request_id, (country, date) in enumerate(
            (country, date)
            for country in [*COUNTRIES[:10], "All Countries", "aland", None] * 2
            for date in dates
        )
    ]
    scoring_requests = [
        {
            "request_id": request_id,
            "country": rng.choice(
                ["all", "aland", "aland", "Aland", "upper_vale", "", None]
            ),
            "year": rng.choice(
                ["2023"] * 6 + ["2024", "23", "02023", "9" * 40, "", None]
            ),
            "month": rng.choice(
                ["2", "03", "7", "11"] * 2 + ["003", "", "-1", "Mar", "3\n"]
            ),
            "day": rng.choice(["1", "09", "17", "30"] * 2 + ["", "٣", None]),
            "is_test": rng.choice([True, False, None]),
        }
        for request_id in range(400)
    ]
    return {
        "invoice_lines": history,
        "production_lines": batches,
        "forecast_requests": forecast_requests + forecast_requests[::7],
        "scoring_requests": scoring_requests,
        "run_log_lines": _make_edge_case_logs(rng),
    }
