"""Cleaning, combining and profiling invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import date_from_parts, year_month
from tallycast.functions.numbers import total
from tallycast.functions.text import escape_field, invoice_number, join_fields
from tallycast.placement import materialize, tasks_sized_for

# A price outside these bounds is a refund or a data entry error rather than a sale.
LOWEST_PRICE = 0
MAX_PRICE = 2000

MODELLING_FIELDS = ("date", "country", "price", "times_viewed")


def with_date(lines: DataFrame) -> DataFrame:
    """Add the sale ``date``, null unless ``year``, ``month`` and ``day`` form a valid date."""
    return lines.withColumn(
        "date", date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def is_price_outlier(
    min_price: float = LOWEST_PRICE, max_price: float = MAX_PRICE
) -> Column:
    """Return a predicate matching prices outside the bounds. Null prices are not outliers."""
    return F.col("price").isNotNull() & ~F.col("price").between(min_price, max_price)


def drop_price_outliers(
    lines: DataFrame, min_price: float = LOWEST_PRICE, max_price: float = MAX_PRICE
) -> DataFrame:
    """Keep lines whose price is null or within the inclusive bounds."""
    return lines.filter(~is_price_outlier(min_price, max_price))


def deduplicate_lines(batches: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines from redelivered batches, returning ``batch_id``, ``line_no`` and ``columns``.

    Duplicates are identical, so whole rows are compared, which lets Spark use hash aggregation instead of a sort.
    """
    return batches.select("batch_id", "line_no", *columns).distinct()


def union_history_and_batches(
    history: DataFrame, batches: DataFrame, *columns: str
) -> DataFrame:
    """Union all ``history`` lines with the deduplicated lines of the numbered ``batches``, selecting ``columns``."""
    return history.select(*columns).unionByName(
        deduplicate_lines(batches, *columns).select(*columns)
    )


def _line_fields() -> dict[str, Column]:
    """Return a line's fields for ``join_fields``, with low-cardinality fields first for better compression."""
    names = (
        "year",
        "month",
        "day",
        "country",
        "invoice",
        "customer_id",
        "stream_id",
        "times_viewed",
        "price",
    )
    string_cols = ("country", "invoice", "stream_id")
    return {
        name: escape_field(F.col(name)) if name in string_cols else F.col(name)
        for name in names
    }


def profile_errors(lines: DataFrame) -> DataFrame:
    """Count data quality errors by type per ``source_file``. A line may have several error types.

    Duplicate detection needs one group per distinct line, so the result is materialized eagerly with bounded
    task sizes.
    """
    price = F.col("price")
    file_month = F.regexp_extract("source_file", r"\d{4}-\d\d", 0)
    checks = {
        "no_country": F.col("country").isNull(),
        "no_price": price.isNull(),
        "no_stream": F.col("stream_id").isNull(),
        "no_views": F.col("times_viewed").isNull(),
        "bad_date": F.col("date").isNull(),
        "negative_price": price < LOWEST_PRICE,
        "high_price": price > MAX_PRICE,
        "lettered_invoice": F.col("invoice").rlike("[^0-9]"),
    }
    # Nearly every line is shuffled, so serialize its nine columns into one string to reduce shuffle size.
    # The names of its failed checks are carried in a separate column.
    fields = _line_fields()
    other_cols = [name for name in lines.columns if name not in fields]
    error_names = F.concat_ws(
        ",", *(F.when(check, name) for name, check in checks.items())
    ).alias("error_names")
    # Use a sentinel month for undated lines, as null grouping keys cost each task an extra memory page.
    sale_month = F.coalesce(
        F.trunc("date", "month"), F.lit("1970-01-01").cast("date")
    ).alias("sale_month")
    n_rows = F.col("copies")
    failed = {name: F.find_in_set(F.lit(name), "error_names") > 0 for name in checks}
    monthly_df = (
        with_date(lines)
        .groupBy(*other_cols, sale_month, error_names, join_fields(*fields.values()))
        .agg(F.count("*").alias("copies"))
        .groupBy("source_file", "sale_month", "error_names")
        .agg(F.sum(n_rows).alias("copies"), F.sum(n_rows - 1).alias("repeats"))
    )
    profile_df = monthly_df.groupBy("source_file").agg(
        F.sum(n_rows).alias("line_count"),
        *(total(F.when(failed[name], n_rows)).alias(name) for name in checks),
        total(
            F.when(
                ~failed["bad_date"] & (year_month(F.col("sale_month")) < file_month),
                n_rows,
            )
        ).alias("late_lines"),
        F.sum("repeats").alias("repeated_lines"),
    )
    with tasks_sized_for(lines):
        return materialize(profile_df)


def aggregate_by_invoice_number(lines: DataFrame) -> DataFrame:
    """Aggregate by the numeric part of the invoice ID, combining invoices with their credit notes and ID variants."""
    variants_df = (
        filter_not_null(lines, "invoice")
        .groupBy("invoice")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("price").alias("net_revenue"),
            F.sum(F.when(F.col("price") < 0, F.col("price"))).alias("credited"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        variants_df.filter(F.col("invoice").rlike("[0-9]"))
        .groupBy(invoice_number(F.col("invoice")).alias("invoice_number"))
        .agg(
            F.count("*").alias("spellings"),
            *(
                total(name).alias(name)
                for name in ("line_count", "net_revenue", "credited")
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
