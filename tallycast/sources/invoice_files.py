"""Readers for raw invoice exports: JSON arrays of records with drifting column names and value formats.

Loading has three steps: read the files as parts (see ``json_arrays``), validate their keys by name or by
position, and parse the accepted files into typed lines. A file is accepted or rejected as a whole.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numbers import parse_money, parse_whole
from tallycast.placement import stage
from tallycast.sources.storage import BLOCK_BYTES, split_into_blocks, read_ranges

# Export columns in file order, and the aliases that some exports use for them.
COLUMNS = (
    "country",
    "customer_id",
    "invoice",
    "price",
    "stream_id",
    "times_viewed",
    "year",
    "month",
    "day",
)
ALIASES = {
    "price": "total_price",
    "stream_id": "StreamID",
    "times_viewed": "TimesViewed",
}

JSON_FILE_GLOB = "*.[jJ][sS][oO][nN]"
INVOICE_FILE_GLOB = f"invoices{JSON_FILE_GLOB}"


class RejectedFilesError(ValueError):
    """Raised when a strict load encounters invalid files."""


@dataclass(frozen=True)
class ParsedInvoiceFiles:
    """Typed ``lines`` of the accepted files, and the name, reason, path and size of each ``rejected`` file."""

    lines: DataFrame
    rejected: DataFrame

    def rejected_contents(self) -> DataFrame:
        """Read the raw contents of the rejected files as blocks with ``file_name``, ``start`` and ``data``."""
        return read_ranges(split_into_blocks(self.rejected, BLOCK_BYTES)).select(
            "file_name", "start", "data"
        )

    def raise_if_rejected(self) -> None:
        if (
            examples := self.rejected.select("file_name", "reason")
            .orderBy("file_name")
            .take(5)
        ):
            details = "; ".join(f"{row.file_name} ({row.reason})" for row in examples)
            raise RejectedFilesError(
                f"Some invoice files cannot be loaded, such as {details}"
            )


def check_by_name(parts: DataFrame) -> DataFrame:
    """Validate each file's schema, matching its keys to the invoice columns by name or alias.

    ``status`` is ``ignored`` (not a JSON file name), ``unreadable``, ``no_records``, ``bad_columns`` or
    ``ok``. ``aliases``, ``missing`` and ``extra`` list the affected keys. An alias counts as extra if its
    canonical column is also present.
    """
    is_json = F.col("file_name").rlike(r"(?i)\.json\z")
    keys = F.col("keys")
    source_keys = F.col("source_keys")

    def resolve_source_key(column: str) -> Column:
        alias = ALIASES.get(column, column)
        return F.when(
            F.array_contains(keys, alias) & ~F.array_contains(keys, column), alias
        ).otherwise(column)

    def format_difference(left: Column, right: Column) -> Column:
        return F.when(
            keys.isNotNull(),
            F.array_join(F.sort_array(F.array_except(left, right)), ","),
        )

    status = (
        F.when(~is_json, "ignored")
        .when(keys.isNull(), "unreadable")
        .when(F.col("records") == 0, "no_records")
        .when(F.sort_array(keys) != F.sort_array(source_keys), "bad_columns")
        .otherwise("ok")
    )
    return (
        parts.withColumns(
            {name: F.when(is_json, F.col(name)) for name in ("records", "keys")}
        )
        .withColumn("source_keys", F.array(*map(resolve_source_key, COLUMNS)))
        .withColumns(
            {
                "status": status,
                "aliases": format_difference(source_keys, F.lit(list(COLUMNS))),
                "missing": format_difference(source_keys, keys),
                "extra": format_difference(keys, source_keys),
            }
        )
        .withColumn(
            "problem", F.format_string("missing [%s], extra [%s]", "missing", "extra")
        )
    )


def audit(parts: DataFrame) -> DataFrame:
    """Return the validation results of ``check_by_name``, one row per file."""
    validated_parts = check_by_name(parts.filter("records_before = 0"))
    return validated_parts.select(
        "file_name", "status", "records", "aliases", "missing", "extra"
    )


def check_by_position(parts: DataFrame) -> DataFrame:
    """Validate each file's column count and map its keys to the invoice columns in order of first appearance."""
    status = (
        F.when(F.col("keys").isNull(), "unreadable")
        .when(F.col("records") == 0, "no_records")
        .when(F.size("keys") != len(COLUMNS), "bad_columns")
        .otherwise("ok")
    )
    error_message = F.format_string(
        f"%d columns instead of {len(COLUMNS)}", F.size("keys")
    )
    return parts.withColumns(
        {"source_keys": F.col("keys"), "status": status, "problem": error_message}
    )


def parse_invoice_files(validated_parts: DataFrame) -> ParsedInvoiceFiles:
    """Parse validated parts into typed lines, numbered by ``record_no``. Values that cannot be cast become null.

    Each file is parsed once, regardless of how often the two resulting DataFrames are used.
    """
    status = F.col("status")
    is_rejected = (status != "ok") & (F.col("records_before") == 0)
    reason = F.concat_ws(
        ": ", status, F.when(status == "bad_columns", F.col("problem"))
    )
    records = (
        validated_parts.select(
            "file_name",
            "source_keys",
            "records_before",
            F.when(is_rejected, reason).alias("reason"),
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in ("path", "size")
            ),
            F.when(status == "ok", F.col("parsed")).alias("parsed"),
        )
        .select("*", F.posexplode_outer("parsed").alias("position", "record"))
        .withColumns(
            {
                "names": F.reverse(F.map_keys("record")),
                "texts": F.reverse(F.map_values("record")),
            }
        )
    )
    # Search the keys in reverse so that the last value is used when a record has duplicate keys.
    raw_values = {
        column: F.get(
            "texts",
            (F.array_position("names", F.get("source_keys", index)) - 1).cast("int"),
        )
        for index, column in enumerate(COLUMNS)
    }
    record_no = (F.col("records_before") + F.col("position") + 1).alias("record_no")
    rejection_columns = ("reason", "path", "size")
    staged = stage(
        _cast_columns(records.withColumns(raw_values)).select(
            "file_name", record_no, *COLUMNS, *rejection_columns
        )
    )
    return ParsedInvoiceFiles(
        lines=staged.filter(F.col("record_no").isNotNull()).drop(*rejection_columns),
        rejected=staged.filter(F.col("reason").isNotNull()).select(
            "file_name", *rejection_columns
        ),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read typed invoice lines from JSON Lines files, matching columns by name or alias.

    Uses a single scan and does not validate each file's schema. Malformed JSON fails the job.
    """
    schema = ", ".join(f"{name} string" for name in (*COLUMNS, *ALIASES.values()))
    records = spark.read.json(path, schema, mode="FAILFAST")
    resolved_columns = {
        column: F.coalesce(column, alias) for column, alias in ALIASES.items()
    }
    return _cast_columns(records.withColumns(resolved_columns)).select(*COLUMNS)


def _cast_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "price": parse_money(F.col("price")),
            **{
                column: parse_whole(F.col(column))
                for column in ("customer_id", "times_viewed")
            },
            **{
                column: parse_whole(F.col(column), "int")
                for column in ("year", "month", "day")
            },
        }
    )
