"""Rankings, calendar roll-ups, statistics and activity counts of the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.jobs.exploration import monthly_ttest
from tallycast.operators import reports, sketches
from tallycast.operators.activity import COUNTS, daily_activity
from tallycast.operators.statistics import (
    compute_correlation_and_slope,
    compute_price_quantiles,
)
from tallycast.plans.inputs import load_country_series, read_history_lines, result
from tallycast.workspace import Workspace


def totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by revenue, including their total views and date coverage."""
    ranked_df = reports.aggregate_country_totals(read_history_lines(spark, data_dir))
    total_cols = ("line_count", "revenue", "times_viewed")
    return result(
        ranked_df,
        "country",
        "int(place) AS place",
        *total_cols,
        "first_date",
        "last_date",
        "active_days"
    )


def country_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top and bottom five countries by revenue and compare the top country with the rest combined."""
    summary_df = reports.summarize_country_ranking(
        reports.aggregate_country_totals(read_history_lines(spark, data_dir))
    )
    return result(
        summary_df,
        "section",
        "int(place) AS place",
        "country",
        "revenue",
        "times_viewed",
        "share",
    )


def views_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all streams by total views."""
    return reports.rank_by_total(
        read_history_lines(spark, data_dir), "stream_id", "times_viewed"
    )


def revenue_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all streams by total revenue."""
    ranked_df = reports.rank_by_total(
        read_history_lines(spark, data_dir), "stream_id", "price"
    )
    return result(ranked_df, "stream_id", "price AS revenue", "place")


def streams_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the number of distinct streams purchased."""
    return result(
        reports.count_distinct_streams(read_history_lines(spark, data_dir)),
        "country",
        "streams",
        "int(place) AS place",
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate worldwide revenue and views by calendar month."""
    monthly_df = reports.aggregate_period_totals(
        read_history_lines(spark, data_dir), "month"
    )
    return result(monthly_df, "period_end AS month_end", "revenue", "times_viewed")


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate worldwide revenue and views by week (Monday to Sunday)."""
    weekly_df = reports.aggregate_period_totals(
        read_history_lines(spark, data_dir), "week"
    )
    return result(weekly_df, "period_end AS week_end", "revenue", "times_viewed")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate worldwide revenue and views by day."""
    daily_df = reports.aggregate_period_totals(
        read_history_lines(spark, data_dir), "day"
    )
    return result(daily_df, "period_end AS date", "revenue", "times_viewed")


def monthly_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-by-country revenue pivot table and return it unpivoted."""
    matrix_df = reports.monthly_matrix(read_history_lines(spark, data_dir))
    stored_df = (
        Workspace.scratch(spark).table("reports/monthly_matrix").replace(matrix_df)
    )
    return result(reports.unpivot_matrix(stored_df), "*")


def revenue_views_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample t-test for equal means of worldwide monthly revenue and monthly views."""
    return monthly_ttest(
        reports.aggregate_period_totals(read_history_lines(spark, data_dir), "month")
    )


def views_revenue_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of daily revenue against daily views per series."""
    daily_df = load_country_series(spark, data_dir, "times_viewed").dense()
    return compute_correlation_and_slope(
        daily_df, "country", cause="times_viewed", effect="price"
    )


def daily_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily purchases, distinct invoices and streams, views and revenue, per country and worldwide."""
    activity_df = daily_activity(read_history_lines(spark, data_dir), worldwide=True)
    return result(activity_df, "country", "date", *COUNTS, "revenue")


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts in ``daily_activity_metrics`` without shuffling the IDs."""
    return sketches.estimate_daily_activity(read_history_lines(spark, data_dir))


def approx_stream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store stream sketches per country and month, then merge them to estimate distinct streams at every grain."""
    sketches_df = sketches.build_monthly_stream_sketches(
        read_history_lines(spark, data_dir)
    )
    return sketches.estimate_stream_reach(
        Workspace.scratch(spark).table("stream_sketches").replace(sketches_df)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per country, including the extreme tails, for validating the outlier bounds."""
    return result(
        compute_price_quantiles(read_history_lines(spark, data_dir)),
        "country",
        "per_mille",
        "line_count",
        "price",
    )


def approx_top_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streams that account for at least 1% of a country's views."""
    return sketches.find_heavy_hitter_streams(read_history_lines(spark, data_dir))
