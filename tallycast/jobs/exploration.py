"""Exploratory analysis reports for invoice data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.jobs.ingest import load_invoices
from tallycast.operators import reports
from tallycast.operators.statistics import two_sample_ttest
from tallycast.workspace import Workspace


def monthly_ttest(monthly_totals: DataFrame) -> DataFrame:
    """Run a two-sample t-test of mean revenue against mean views on monthly ``aggregate_period_totals`` output."""
    renames = {
        "size": "months",
        "first_mean": "mean_revenue",
        "second_mean": "mean_views",
    }
    return two_sample_ttest(
        monthly_totals, "revenue", "times_viewed"
    ).withColumnsRenamed(renames)


def explore(workspace: Workspace, invoice_folder: str) -> DataFrame:
    """Load a folder of raw invoice files and publish all reports; see ``publish_reports``."""
    return publish_reports(workspace, load_invoices(workspace, invoice_folder))


def publish_reports(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Overwrite the tables under ``reports/``: one per period, plus ``country``, ``highlights`` and ``ttest``.

    Returns revenue and views by ``report`` and ``label``, where the label is a country or a period end date.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        return workspace.table(f"reports/{name}").replace(df)

    def to_overview(name: str, df: DataFrame, label_col: str) -> DataFrame:
        key_cols = {"report": F.lit(name), "label": F.col(label_col).cast("string")}
        return df.withColumns(key_cols).select(*key_cols, "revenue", "times_viewed")

    country_totals = publish("country", reports.aggregate_country_totals(lines))
    periods = {"day": publish("day", reports.aggregate_period_totals(lines, "day"))}
    daily = periods["day"].withColumnsRenamed(
        {"period_end": "date", "revenue": "price"}
    )
    periods |= {
        period: publish(period, reports.aggregate_period_totals(daily, period))
        for period in ("week", "month")
    }
    publish("highlights", reports.summarize_country_ranking(country_totals))
    publish("ttest", monthly_ttest(periods["month"]))

    overview = to_overview("country", country_totals, "country")
    for period, totals in periods.items():
        overview = overview.unionByName(to_overview(period, totals, "period_end"))
    return overview
