"""Parsing server log lines into typed entries.

The input columns are ``log_path``, ``line_no`` and ``line_text``. The log schema changed over time, even within
a file, so each line's schema is inferred from its field count rather than from the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import parse_clock_text, parse_date
from tallycast.functions.numbers import parse_finite
from tallycast.functions.text import split_fields

# Fields for each log type in file order, and the optional fields that its short schema omits.
FIELDS = {
    "train": (
        "unique_id",
        "logged_at",
        "country",
        "entry_date",
        "train_mae",
        "val_mae",
        "runtime",
        "model_version",
    ),
    "predict": (
        "unique_id",
        "logged_at",
        "forecast",
        "country",
        "entry_date",
        "prediction_standard_error",
        "model_version",
        "runtime",
    ),
}
OPTIONAL_FIELDS = {
    "train": ("train_mae", "val_mae"),
    "predict": ("prediction_standard_error",),
}

_PARSERS = {
    "logged_at": parse_clock_text,
    "entry_date": parse_date,
    **dict.fromkeys(
        ("train_mae", "val_mae", "runtime", "forecast", "prediction_standard_error"),
        parse_finite,
    ),
}


def _file_name() -> Column:
    return F.substring_index("log_path", "/", -1)


def _trimmed_line_text() -> Column:
    return F.rtrim("line_text", F.lit("\r"))


def _required_fields(log_type: str) -> list[str]:
    return [name for name in FIELDS[log_type] if name not in OPTIONAL_FIELDS[log_type]]


def _split_lines(lines: DataFrame, log_type: str) -> DataFrame:
    """Split lines of one log type into ``fields``, setting ``fits`` if the field count matches a known schema."""
    # Exploding a single-element array prevents each downstream filter from re-evaluating the split.
    split_df = lines.filter(_file_name().startswith(f"{log_type}-")).withColumn(
        "fields", F.explode(F.array(split_fields(_trimmed_line_text())))
    )
    return split_df.withColumn(
        "fits",
        F.size("fields").isin(len(FIELDS[log_type]), len(_required_fields(log_type))),
    )


def parse_log_entries(lines: DataFrame, log_type: str) -> DataFrame:
    """Parse all ``train`` or ``predict`` log entries. Empty and unparseable values become null."""
    required_fields = _required_fields(log_type)

    def parse_field(name: str) -> Column:
        short_index = required_fields.index(name) if name in required_fields else None
        index = F.when(
            F.size("fields") == len(FIELDS[log_type]), FIELDS[log_type].index(name)
        ).otherwise(short_index)
        raw_value = F.get("fields", index)
        return (
            _PARSERS[name](raw_value)
            if name in _PARSERS
            else F.nullif(raw_value, F.lit(""))
        ).alias(name)

    return (
        _split_lines(lines, log_type)
        .filter(F.col("fits") & (F.get("fields", 0) != "unique_id"))
        .select(
            "log_path",
            "line_no",
            *map(parse_field, FIELDS[log_type]),
            (_file_name() == f"{log_type}-test.log").alias("is_test"),
        )
    )


def find_malformed_lines(lines: DataFrame, log_type: str) -> DataFrame:
    """Return non-blank lines that match no known schema, with their ``field_count``."""
    return (
        _split_lines(lines, log_type)
        .filter(~F.col("fits") & (_trimmed_line_text() != ""))
        .select(
            "log_path", "line_no", "line_text", F.size("fields").alias("field_count")
        )
    )


def filter_by_log_paths(df: DataFrame, log_paths: Sequence[str]) -> DataFrame:
    """Filter to ``log_paths``, or return all rows if it is empty. Raise ``FileNotFoundError`` if a path has no rows."""
    if log_paths:
        df = df.filter(F.col("log_path").isin(*log_paths))
        if missing_paths := set(log_paths) - {
            row.log_path for row in df.select("log_path").distinct().collect()
        }:
            raise FileNotFoundError(
                f"There is no log named {', '.join(sorted(missing_paths))}"
            )
    return df


def first_entries(lines: DataFrame, log_paths: Sequence[str] = ()) -> DataFrame:
    """Return the ``line_no`` and fields (excluding ID and timestamp) of each log's first entry after the header.

    Both are null for logs with no entries. ``log_paths`` selects specific logs; a missing path raises
    ``FileNotFoundError``.
    """
    # Spark pushes the rank limit down into each task, before the shuffle.
    line_window = Window.partitionBy("log_path").orderBy(
        _trimmed_line_text() == "", "line_no"
    )
    is_first_entry = (F.col("position") == 2) & (_trimmed_line_text() != "")
    fields = F.col("fields")
    return (
        filter_by_log_paths(lines, log_paths)
        .withColumn("position", F.dense_rank().over(line_window))
        .filter("position <= 2")
        .groupBy("log_path")
        .agg(
            F.max(F.when(is_first_entry, F.col("line_no"))).alias("line_no"),
            F.max(F.when(is_first_entry, _trimmed_line_text())).alias("text"),
        )
        .withColumn("fields", split_fields(F.col("text")))
        .select(
            "log_path",
            "line_no",
            F.slice(fields, 3, F.array_size(fields)).alias("content"),
        )
    )
