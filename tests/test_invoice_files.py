"""Tests for loading raw exports. All file contents are synthetic, and many are intentionally malformed."""

import datetime
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.jobs import ingest
from tallycast.jobs.exploration import explore
from tallycast.sources import json_cuts
from tallycast.sources.invoice_files import (
    COLUMNS,
    RejectedFilesError,
    check_by_name,
    check_by_position,
    read_json_lines,
    parse_invoice_files,
)
from tallycast.sources.json_arrays import JsonFolder, parse_arrays
from tests.made_up import make_json_export, record, write_folder

MAY_30 = datetime.date(2024, 5, 30)


def with_aliased_fields(fields):
    aliases = {
        "price": "total_price",
        "stream_id": "StreamID",
        "times_viewed": "TimesViewed",
    }
    return {aliases.get(name, name): value for name, value in fields.items()}


def without_field(fields, name):
    return {key: value for key, value in fields.items() if key != name}


UNREADABLE_FILES = {
    "empty.json": "",
    "text.json": "Totals follow.",
    "object.json": json.dumps(record()),
    "cut.json": make_json_export(record(), record())[:-30],
    "unclosed.json": make_json_export(record())[:-1],
    "trailing.json": make_json_export(record()) + " x",
    "overclosed.json": make_json_export(record()) + "]",
    "twice.json": make_json_export(record()) + "," + make_json_export(record()),
    "null.json": make_json_export(record(), None),
    "number.json": make_json_export(record(), 5),
    "quotes.json": make_json_export(record()).replace('"', "'"),
    "nan.json": make_json_export(record(price=float("nan"))),
    "zeros.json": make_json_export(record(day=30)).replace("30", "030"),
}
BAD_COLUMN_FILES = {
    "missing.json": make_json_export(without_field(record(), "day")),
    "extra.json": make_json_export(record(), record(channel="web", Country="x")),
    "doubled.json": make_json_export(record(total_price=1)),
}


def test_audit_reports_status_and_column_issues_per_file(spark):
    files = (
        UNREADABLE_FILES
        | BAD_COLUMN_FILES
        | {
            "none.json": " [ ]\n",
            "a.json.bak": "[]",
            "ok.JSON": make_json_export(with_aliased_fields(record())),
        }
    )
    checked_df = check_by_name(
        parse_arrays(
            spark.createDataFrame(files.items(), "file_name string, content string")
        )
    )
    audit_rows = checked_df.select(
        "file_name", "status", "records", "aliases", "missing", "extra"
    ).collect()
    assert {name: tuple(findings) for name, *findings in audit_rows} == {
        **dict.fromkeys(UNREADABLE_FILES, ("unreadable", None, None, None, None)),
        "a.json.bak": ("ignored", None, None, None, None),
        "none.json": ("no_records", 0, "", ",".join(sorted(COLUMNS)), ""),
        "missing.json": ("bad_columns", 1, "", "day", ""),
        "extra.json": ("bad_columns", 2, "", "", "Country,channel"),
        "doubled.json": ("bad_columns", 1, "", "", "total_price"),
        "ok.JSON": ("ok", 1, "StreamID,TimesViewed,total_price", "", ""),
    }


def test_ingest_casts_values_and_quarantines_invalid_files(workspace, tmp_path):
    handwritten_json = r"""[
      {"country": " Ölm: 5, \"x\" \\", "customer_id": 101.0, "invoice": 12.50, "price": -1.005,
       "stream_id": 12E3, "times_viewed": 2.5, "year": " 2024", "month": "05", "day": 1, "day": 2},
      {}, {"invoice": "MANUAL", "stream_id": -0, "price": "3,20", "year": 2024, "month": 2, "day": 30}
    ]"""
    valid_files = {
        "a b+%20.json": make_json_export(record(), record()),
        "reordered.JSON": json.dumps(
            [dict(reversed(with_aliased_fields(record()).items()))], indent=2
        ),
        "by_hand.json": handwritten_json,
    }
    folder = write_folder(
        tmp_path / "in",
        valid_files
        | UNREADABLE_FILES
        | BAD_COLUMN_FILES
        | {"notes.txt": make_json_export(record())},
    )

    lines_df = ingest.ingest_invoices(workspace, folder)

    default_values = ("Aland", 101, "500001", Decimal("10.50"), "s1", 2, MAY_30)
    assert {row[:2]: row[2:] for row in lines_df.collect()} == {
        ("a b+%20.json", 1): default_values,
        ("a b+%20.json", 2): default_values,
        ("reordered.JSON", 1): default_values,
        ("by_hand.json", 1): (
            ' Ölm: 5, "x" \\',
            101,
            "1250",
            Decimal("-1.01"),
            "12E3",
            None,
            MAY_30.replace(day=2),
        ),
        ("by_hand.json", 2): (None,) * 7,
        ("by_hand.json", 3): (None, None, "", None, "-0", None, None),
    }
    rejected_files = workspace.table("rejected_files").read().collect()
    rejected_contents = workspace.table("rejected_contents").read().collect()
    assert sorted(row.file_name for row in rejected_files) == sorted(
        UNREADABLE_FILES | BAD_COLUMN_FILES
    )
    assert {
        row.file_name: row.data.decode() for row in rejected_contents
    } == UNREADABLE_FILES | BAD_COLUMN_FILES
    assert "bad_columns: missing [day], extra []" in {
        row.reason for row in rejected_files
    }


def test_files_with_hidden_or_special_names_are_loaded_or_quarantined(
    workspace, tmp_path
):
    file_names = [
        "a.json",
        "_late.json",
        ".x.json",
        ".json",
        "invoices-2023-03-01T10:00.json",
        "*?[{%.json",
        "a\nb.json",
    ]
    folder = write_folder(
        tmp_path / "in",
        dict.fromkeys(file_names, make_json_export(record()))
        | {"_cut.json": "[{", "a.json\n": ""},
    )
    assert sorted(
        row.file_name for row in ingest.load_invoices(workspace, folder).collect()
    ) == sorted(file_names)
    assert (
        ingest.load_invoices_by_position(workspace, folder).first().file_name
        == file_names[4]
    )
    with pytest.raises(RejectedFilesError, match=r"such as _cut\.json \(unreadable\)$"):
        ingest.load_invoices(workspace, folder, strict=True)


def test_ingested_table_is_sorted_by_date(workspace, tmp_path):
    files = {
        f"{start}.json": make_json_export(
            *(record(day=day) for day in range(start, 0, -3))
        )
        for start in (28, 29, 30)
    }
    ingest.ingest_invoices(workspace, write_folder(tmp_path / "in", files))
    part_files = sorted(Path(workspace.path("invoice_lines")).glob("*/*.parquet"))
    assert [
        date.day
        for path in part_files
        for date in pq.read_table(path)["date"].to_pylist()
    ] == list(range(1, 31))


def test_strict_load_fails_only_on_rejected_files(workspace, tmp_path):
    folder = write_folder(
        tmp_path / "in", {"good.json": make_json_export(record()), "notes.txt": "hello"}
    )
    assert ingest.load_invoices(workspace, folder, strict=True).count() == 1
    write_folder(folder, {"empty.json": ""})
    with pytest.raises(RejectedFilesError, match=r"empty\.json \(unreadable\)"):
        ingest.ingest_invoices(workspace, folder, strict=True)
    assert not workspace.table("invoice_lines").exists()


def test_load_raises_when_no_input_files_are_found(workspace, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest.load_invoices(workspace, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no file"):
        ingest.load_invoices(workspace, write_folder(tmp_path / "empty", {}))
    with pytest.raises(FileNotFoundError, match="no file"):
        ingest.load_invoices_by_position(
            workspace,
            write_folder(tmp_path / "other", {"fix.json": make_json_export(record())}),
        )


def test_loading_by_position_ignores_field_names(workspace, tmp_path):
    renamed_record = dict(zip("ihgfedcba", record().values()))
    files = {
        "invoices-1.json": make_json_export(record()),
        "invoices-2.JSON": make_json_export(
            dict(list(renamed_record.items())[:4]), renamed_record | {"b": 13}
        ),
        "invoices-wide.json": make_json_export(record(channel="web")),
        "Invoices-3.json": make_json_export(record()),
    }
    lines_df = ingest.load_invoices_by_position(
        workspace, write_folder(tmp_path / "in", files)
    )
    leading_values = ("Aland", 101, "C500001", Decimal("10.50"))
    assert {row[:2]: row[2:] for row in lines_df.collect()} == {
        ("invoices-1.json", 1): (*leading_values, "s1", 2, 2024, 5, 30),
        ("invoices-2.JSON", 1): (*leading_values, None, None, None, None, None),
        ("invoices-2.JSON", 2): (*leading_values, "s1", 2, 2024, 13, 30),
    }
    assert (
        workspace.table("rejected_files").read().first().reason
        == "bad_columns: 10 columns instead of 9"
    )


@pytest.mark.parametrize("check", [check_by_name, check_by_position])
@pytest.mark.parametrize("split_bytes", [150, 700])
def test_split_reads_match_whole_file_reads(spark, tmp_path, check, split_bytes):
    records = [record(customer_id=customer_id) for customer_id in range(12)]
    text = make_json_export(*records)
    files = {
        "plain é+.json": text,
        "indented.json": json.dumps(
            [without_field(record(), "price"), *records], indent=1
        )
        + "\n",
        "braces.json": make_json_export(
            *(fields | {"country": "a},{]}"} for fields in records)
        ),
        "nested.json": make_json_export(
            *(fields | {"day": [{"a": [1]}]} for fields in records)
        ),
        "late_extra.json": make_json_export(*records, record(channel="web")),
        "cut_at_record.json": text[:-1],
        "brace_after_end.json": text + "}",
        "no_opening.json": "," + text[1:],
        "no_commas.json": text.replace("}, {", "} {"),
        "comma_at_end.json": text[:-1] + ",]",
        "comma_first.json": "[" + " " * 800 + "," + text[1:],
        "corrupt_middle.json": text[:900] + '"}\0{"' + text[900:],
        "reopened.json": text.replace("}, {", "}[{"),
    }
    folder = write_folder(tmp_path / "in", files | UNREADABLE_FILES)
    split_df, unsplit_df = (
        JsonFolder(spark, folder, "*", size).read() for size in (split_bytes, 10**6)
    )
    split_counts = dict(split_df.groupBy("file_name").count().collect())
    assert (
        min(
            split_counts[name]
            for name in ("plain é+.json", "braces.json", "nested.json")
        )
        > 2
    )

    actual = parse_invoice_files(check(split_df))
    expected = parse_invoice_files(check(unsplit_df))
    assert sorted(actual.lines.collect()) == sorted(expected.lines.collect())
    assert sorted(actual.rejected.collect()) == sorted(expected.rejected.collect())
    assert actual.lines.count() == 49


@given(
    st.lists(st.text('\\",[]{}a', max_size=6), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_splits_align_with_record_boundaries(texts, block_bytes):
    records = [{text: [text, {"k": 1, "l": 2}]} for text in texts]
    data = json.dumps(records).encode()
    offsets = range(0, len(data), block_bytes)
    blocks = pa.array([data[offset : offset + block_bytes] for offset in offsets])
    scan_results = pa.concat_arrays(json_cuts._scan_blocks(iter([blocks])))
    block_metadata = {
        "path": ["a"] * len(offsets),
        "start": offsets,
        "end": [*offsets[1:], len(data)],
        "outcomes": scan_results,
    }
    splits = json_cuts._resolve_file_splits(pa.table(block_metadata)).to_pylist()
    assert [
        json.loads(data[max(split["start"], 1) : min(split["end"], len(data) - 1)])
        for split in splits
    ] == records


def test_json_lines_and_json_arrays_produce_same_rows(workspace, tmp_path):
    records = [record(), record(price="2.375", times_viewed="many")]
    folder = write_folder(
        tmp_path / "in", {"invoices.json": make_json_export(*records)}
    )
    (tmp_path / "lines.jsonl").write_text(
        "\n".join(json.dumps(with_aliased_fields(fields)) for fields in records)
    )
    array_df = (
        ingest.load_invoices_by_position(workspace, folder)
        .orderBy("record_no")
        .select(*COLUMNS)
    )
    assert (
        read_json_lines(workspace.spark, str(tmp_path / "lines.jsonl")).collect()
        == array_df.collect()
    )


def test_exploration_overwrites_all_reports(workspace, tmp_path):
    folder = write_folder(tmp_path / "in", {"may.json": make_json_export(record())})
    explore(workspace, folder)
    june_export = make_json_export(
        record(country=None, month=6, day=3, price=4),
        record(country="Beland", day=32, price=1),
    )
    write_folder(folder, {"june.json": june_export, "cut.json": "[{"})

    overview = {
        (row.report, row.label): float(row.revenue)
        for row in explore(workspace, folder).collect()
    }

    zero_revenue_days = {
        ("day", label): 0 for label in ("2024-05-31", "2024-06-01", "2024-06-02")
    }
    assert overview == zero_revenue_days | {
        ("country", "Aland"): 10.5,
        ("country", "Beland"): 1,
        ("day", "2024-05-30"): 10.5,
        ("day", "2024-06-03"): 4,
        ("week", "2024-06-02"): 10.5,
        ("week", "2024-06-09"): 4,
        ("month", "2024-05-31"): 10.5,
        ("month", "2024-06-30"): 4,
    }
    assert workspace.table("reports/highlights").read().count() == 6
    assert workspace.table("reports/ttest").read().first().months == 2
    assert workspace.table("rejected_files").read().first().file_name == "cut.json"
