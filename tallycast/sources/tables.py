"""Schemas and readers for the Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

INVOICE_SCHEMA = (
    "country string, customer_id bigint, invoice string, price decimal(18,2), stream_id string, "
    "times_viewed bigint, year int, month int, day int"
)

SCHEMAS = {
    "invoice_lines": f"{INVOICE_SCHEMA}, source_file string",
    "production_lines": f"batch_id bigint, line_no bigint, exported_at timestamp_ntz, {INVOICE_SCHEMA}",
    "invoice_files": "file_name string, modified_at timestamp_ntz, content string",
    "forecast_requests": (
        "request_id bigint, received_at timestamp_ntz, endpoint string, country string, entry_date string"
    ),
    "scoring_requests": "request_id bigint, country string, year string, month string, day string, is_test boolean",
    "run_log_lines": "log_path string, line_no bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing new files oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming path must be a directory; a glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
