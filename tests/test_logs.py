"""Tests for reading server logs. All log lines are synthetic, and some are intentionally malformed."""

import datetime
import gzip
from pathlib import Path

import pytest

from tallycast.jobs.ingest import ingest_logs
from tallycast.operators.logs import first_entries
from tallycast.sources.log_files import read_log_lines
from tests.made_up import write_folder

TIMESTAMP_TEXT = "Mon Mar  3 09:05:07 2025"
PARSED_TIMESTAMP = datetime.datetime(2025, 3, 3, 9, 5, 7)
DATE = datetime.date(2025, 2, 28)

LOGS = {
    "one/train-2025-3.log": [
        "unique_id,timestamp,country,entry_date,train_mae,val_mae,runtime,model_version\r\r",
        f"a,{TIMESTAMP_TEXT},|Ölm, Free State|,2025-02-28,1.5,2.5,0.25,1.0\r\r",
        "\r",
        f"b,{TIMESTAMP_TEXT}, Aland,42,nan,1.10",
        "worker stopped, waiting",
    ],
    "server 2+/train-test.log": ["header", ",clock not set,,2025-02-28,3,"],
    "one/predict-2025-3.log": [
        f"c,{TIMESTAMP_TEXT},10.5,Aland,2025-02-28,1.0,0.5",
        f"d,{TIMESTAMP_TEXT},Aland,0.99,100,1.25,1.1,2",
        f"e,{TIMESTAMP_TEXT},10.5,|Aland,2025-02-28,1.0,0.5",
    ],
}


@pytest.fixture
def log_folder(tmp_path):
    return write_folder(
        tmp_path / "server logs",
        {path: "\n".join(lines) for path, lines in LOGS.items()},
    )


def test_train_logs_are_parsed_by_field_count(workspace, log_folder):
    entries_df = ingest_logs(workspace, log_folder, "train").drop("log_month")
    assert sorted(entries_df.collect()) == [
        (
            "one/train-2025-3.log",
            2,
            "a",
            PARSED_TIMESTAMP,
            "Ölm, Free State",
            DATE,
            1.5,
            2.5,
            0.25,
            "1.0",
            False,
        ),
        (
            "one/train-2025-3.log",
            4,
            "b",
            PARSED_TIMESTAMP,
            " Aland",
            None,
            None,
            None,
            None,
            "1.10",
            False,
        ),
        (
            "server 2+/train-test.log",
            2,
            None,
            None,
            None,
            DATE,
            None,
            None,
            3.0,
            None,
            True,
        ),
    ]
    malformed_df = (
        workspace.table("malformed_train_lines")
        .read()
        .select("line_text", "field_count")
    )
    assert sorted(malformed_df.collect()) == [
        ("header", 1),
        ("worker stopped, waiting", 2),
    ]
    assert list(
        Path(workspace.path("train_entries")).glob(
            "*/is_test=false/log_month=2025-03/*.parquet"
        )
    )


def test_predict_logs_are_parsed_by_field_count(workspace, log_folder):
    entries_df = ingest_logs(workspace, log_folder, "predict").drop(
        "log_path", "log_month"
    )
    assert sorted(entries_df.collect()) == [
        (1, "c", PARSED_TIMESTAMP, 10.5, "Aland", DATE, None, "1.0", 0.5, False),
        (2, "d", PARSED_TIMESTAMP, None, "0.99", None, 1.25, "1.1", 2.0, False),
    ]
    assert workspace.table("malformed_predict_lines").read().first().line_no == 3


def test_log_discovery_handles_hidden_folders_and_special_characters(
    workspace, tmp_path
):
    paths = [
        "_old/train-2025-1.log",
        ".trash/a/train-2025-1.log",
        "10:00/train-10:00.log",
    ]
    logs = dict.fromkeys(paths, f"a,{TIMESTAMP_TEXT},Aland,2025-02-28,1,1.1\n")
    folder = write_folder(tmp_path / "logs", logs | {"train-": ""})
    assert sorted(
        row.log_path for row in ingest_logs(workspace, folder, "train").collect()
    ) == sorted(paths)


@pytest.mark.parametrize("block_bytes", [23, 2048])
def test_line_numbers_are_consecutive_across_blocks(spark, tmp_path, block_bytes):
    text = "".join(f"{line_no}\rstill the same line\r\n" for line_no in range(1, 1001))
    folder = write_folder(tmp_path / "logs", {"a.log": text, "b/a.log": text})
    Path(folder, "a.log.gz").write_bytes(gzip.compress(text.encode()))
    lines = read_log_lines(spark, folder, block_bytes=block_bytes).collect()
    assert len({(row.log_path, row.line_no) for row in lines}) == len(lines) == 3000
    assert all(
        row.line_text == f"{row.line_no}\rstill the same line\r" for row in lines
    )


def test_missing_log_error_includes_path(workspace, log_folder):
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        ingest_logs(workspace, f"{log_folder}/elsewhere", "train")
    lines_df = read_log_lines(workspace.spark, log_folder)
    assert first_entries(lines_df, ["server 2+/train-test.log"]).first().content == [
        "",
        "2025-02-28",
        "3",
        "",
    ]
    with pytest.raises(FileNotFoundError, match="two/train-test.log"):
        first_entries(lines_df, ["one/train-2025-3.log", "two/train-test.log"])
