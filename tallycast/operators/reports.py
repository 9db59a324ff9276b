"""Rankings and calendar roll-ups. Revenue is always the sum of ``price``, never price times views."""

import re
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import date_spine, week_end
from tallycast.functions.numbers import total
from tallycast.operators.lines import filter_not_null
from tallycast.operators.ordering import with_global_row_number
from tallycast.operators.series import left_join_zero_fill
from tallycast.placement import materialize

Period = Literal["day", "week", "month"]

OTHER_COUNTRIES = "other countries"

_PERIOD_ENDS = {"day": lambda date: date, "week": week_end, "month": F.last_day}


def _revenue_and_views_aggs() -> list[Column]:
    return [
        total("price").alias("revenue"),
        total("times_viewed").alias("times_viewed"),
    ]


def rank_by_total(lines: DataFrame, key: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` per key and add its descending rank as ``place``. Ties are broken by key."""
    totals_df = (
        filter_not_null(lines, key).groupBy(key).agg(total(value_col).alias(value_col))
    )
    return with_global_row_number(totals_df, F.desc(value_col), key)


def count_distinct_streams(lines: DataFrame, key: str = "country") -> DataFrame:
    """Compute the exact distinct count of ``streams`` per key and add its descending rank as ``place``."""
    counts_df = (
        filter_not_null(lines, key)
        .groupBy(key)
        .agg(F.count_distinct("stream_id").alias("streams"))
    )
    return with_global_row_number(counts_df, F.desc("streams"), key)


def aggregate_country_totals(lines: DataFrame) -> DataFrame:
    """Compute each country's totals, revenue rank (``place``) and active date range. Totals include undated lines."""
    daily_df = (
        filter_not_null(lines, "country")
        .groupBy("country", "date")
        .agg(
            F.count("*").alias("lines"),
            F.sum("price").alias("price"),
            F.sum("times_viewed").alias("times_viewed"),
        )
    )
    totals_df = daily_df.groupBy("country").agg(
        F.sum("lines").alias("line_count"),
        *_revenue_and_views_aggs(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").cast("int").alias("active_days"),
    )
    return with_global_row_number(totals_df, F.desc("revenue"), "country")


def summarize_country_ranking(
    country_totals: DataFrame, section_size: int = 5
) -> DataFrame:
    """Summarize ``aggregate_country_totals`` output into ``top``, ``bottom`` and ``split`` sections.

    ``split`` compares the top-ranked country with all other countries combined.
    """
    rank = F.col("place")
    measures = ("revenue", "times_viewed")
    n_countries, total_revenue = country_totals.agg(
        F.count("*"), total("revenue")
    ).first()
    sections = {
        "top": rank <= section_size,
        "bottom": rank > n_countries - section_size,
        "split": rank == 1,
    }
    section = F.explode(
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in sections.items()))
        )
    )
    other_countries_df = (
        country_totals.groupBy(F.lit("split").alias("section"))
        .agg(*(total(F.when(rank > 1, F.col(name))).alias(name) for name in measures))
        .withColumns({"place": F.lit(2), "country": F.lit(OTHER_COUNTRIES)})
    )
    return (
        country_totals.select(section.alias("section"), "place", "country", *measures)
        .unionByName(other_countries_df)
        .withColumn(
            "share",
            F.try_divide(F.col("revenue").cast("double"), F.lit(float(total_revenue))),
        )
    )


def aggregate_period_totals(lines: DataFrame, period: Period) -> DataFrame:
    """Aggregate worldwide revenue and views by ``period_end``, zero-filling periods with no lines."""
    get_period_end = _PERIOD_ENDS[period]
    totals_df = materialize(
        filter_not_null(lines, "date")
        .groupBy(get_period_end(F.col("date")).alias("period_end"))
        .agg(*_revenue_and_views_aggs())
    )
    spine_df = (
        totals_df.agg(
            date_spine(F.min("period_end"), F.max("period_end")).alias("days")
        )
        .select(F.explode("days").alias("period_end"))
        .filter(F.col("period_end") == get_period_end(F.col("period_end")))
    )
    return left_join_zero_fill(spine_df, totals_df, ["period_end"])


def monthly_matrix(lines: DataFrame) -> DataFrame:
    """Pivot revenue to one row per ``month_end`` and one column per country, null where there are no lines.

    Country names may be empty or differ only in case, so columns are named like ``c007_New_Zealand`` and
    store the original name in their metadata. ``spark.sql.pivotMaxValues`` limits the number of columns.
    """
    monthly_df = materialize(
        filter_not_null(lines, "country", "date")
        .groupBy(
            F.last_day("date").alias("month_end"),
            F.concat(F.lit("="), "country").alias("heading"),
        )
        .agg(total("price").alias("revenue"))
    )
    pivoted_df = monthly_df.groupBy("month_end").pivot("heading").agg(F.max("revenue"))
    country_map = {
        f"c{index:03d}_{re.sub('[^0-9A-Za-z]+', '_', pivot_col[1:])}": pivot_col[1:]
        for index, pivot_col in enumerate(pivoted_df.columns[1:], start=1)
    }
    return pivoted_df.toDF("month_end", *country_map).select(
        "month_end",
        *(
            F.col(name).alias(name, metadata={"country": country})
            for name, country in country_map.items()
        ),
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot ``monthly_matrix`` output to one row per month and country, including null values."""
    columns = [
        F.col(field.name).alias(field.metadata["country"])
        for field in matrix.schema[1:]
    ]
    if not columns:
        return matrix.selectExpr(
            "month_end", "string(NULL) AS country", "decimal(NULL) AS revenue"
        )
    return matrix.unpivot("month_end", columns, "country", "revenue")
