"""Aggregations based on mergeable sketches, for when shuffling every distinct value is too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import year_month
from tallycast.functions.text import WORLDWIDE, invoice_number
from tallycast.operators.lines import filter_not_null
from tallycast.operators.series import add_worldwide_rows
from tallycast.placement import broadcast_if_small, materialize

# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _hll_sketch(column: Column) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_daily_activity(lines: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct invoices and streams per day, for each country and worldwide."""
    sketches = (
        filter_not_null(lines, "date")
        .withColumn("invoice", invoice_number(F.col("invoice")))
        .groupBy("country", "date")
        .agg(
            F.count("*").alias("purchases"),
            _hll_sketch(F.col("invoice")).alias("invoices"),
            _hll_sketch(F.col("stream_id")).alias("streams"),
        )
    )
    return (
        add_worldwide_rows(sketches)
        .groupBy("country", "date")
        .agg(
            F.sum("purchases").alias("purchases"),
            _estimate_distinct_count("invoices").alias("unique_invoices"),
            _estimate_distinct_count("streams").alias("unique_streams"),
        )
    )


def build_monthly_stream_sketches(lines: DataFrame) -> DataFrame:
    """Build one sketch of the streams sold per country and month."""
    return (
        filter_not_null(lines, "country", "stream_id", "date")
        .groupBy("country", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            _hll_sketch(F.col("stream_id")).alias("sketch"),
        )
        .select(
            "country",
            year_month(F.col("month")).alias("year_month"),
            "line_count",
            "sketch",
        )
    )


def estimate_stream_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``streams`` over a cube of country and month, from ``build_monthly_stream_sketches``."""
    grains = F.lit(["country_month", "country", "month", "total"])
    return (
        sketches.cube("country", "year_month")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count("sketch").alias("streams"),
        )
        .fillna(WORLDWIDE, ["country", "year_month"])
        .select("grain", "country", "year_month", "line_count", "streams")
    )


def find_heavy_hitter_streams(
    lines: DataFrame, min_percent: float = 1, buckets: int = 1024
) -> DataFrame:
    """Find streams with at least ``min_percent`` of their country's views, with exact ``views`` and ``country_views``.

    The first pass sums views into a fixed number of hash buckets per country (Fang et al. 1998). A heavy hitter's
    bucket must also meet the threshold, and few buckets can, so the second pass aggregates only their streams.
    """
    bucketed_lines = (
        filter_not_null(lines, "country", "stream_id")
        .filter("times_viewed > 0")
        .withColumn("bucket", F.pmod(F.xxhash64("stream_id"), F.lit(buckets)))
    )
    views = F.sum("times_viewed").alias("views")
    meets_threshold = F.col("views") * 100 >= F.col("country_views") * min_percent
    candidate_buckets = materialize(
        bucketed_lines.groupBy("country", "bucket")
        .agg(views)
        .withColumn("country_views", F.sum("views").over(Window.partitionBy("country")))
        .filter(meets_threshold)
    )
    return (
        bucketed_lines.join(
            broadcast_if_small(candidate_buckets.drop("views")), ["country", "bucket"]
        )
        .groupBy("country", "stream_id")
        .agg(views, F.max("country_views").alias("country_views"))
        .filter(meets_threshold)
    )
