"""Shared input readers and result formatting for the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallycast.operators.lines import (
    MODELLING_FIELDS,
    with_date,
    union_history_and_batches,
)
from tallycast.operators.series import DailySeries
from tallycast.sources.tables import read_table, stream_table


def read_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical invoice lines and add a ``date`` column."""
    return with_date(read_table(spark, data_dir, "invoice_lines"))


def read_production_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nightly batch lines, including redelivered duplicates, and add a ``date`` column."""
    return with_date(read_table(spark, data_dir, "production_lines"))


def read_production_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same data as ``read_production_batches`` as a streaming DataFrame."""
    return with_date(stream_table(spark, data_dir, "production_lines"))


def read_all_sales(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Union the history and nightly batches, selecting the four modelling fields and any ``extra_cols``."""
    fields = (*MODELLING_FIELDS, *extra_cols)
    return union_history_and_batches(
        read_history_lines(spark, data_dir),
        read_production_batches(spark, data_dir),
        *fields
    )


def load_country_series(
    spark: SparkSession, data_dir: str, *measures: str
) -> DailySeries:
    """Load historical daily revenue and any additional ``measures``, per country and worldwide."""
    return DailySeries.from_lines(read_history_lines(spark, data_dir), *measures)


def result(df: DataFrame, *exprs: str) -> DataFrame:
    """Select the SQL expressions ``exprs`` and cast decimal columns (used for monetary sums) to double."""
    df = df.selectExpr(*exprs)
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
