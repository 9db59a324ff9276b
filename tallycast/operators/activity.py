"""Daily activity metrics per series: purchases, distinct invoices and streams, views and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import date_spine, year_month
from tallycast.functions.numbers import total
from tallycast.functions.text import WORLDWIDE, invoice_number, normalize_series_name
from tallycast.operators.lines import filter_not_null
from tallycast.operators.series import add_worldwide_rows, left_join_zero_fill
from tallycast.placement import materialize, parallelism, tasks_sized_for

TOP_COUNTRIES = 10
COUNTS = ("purchases", "unique_invoices", "unique_streams", "total_views")


def daily_activity(
    lines: DataFrame,
    key: str = "country",
    *,
    worldwide: bool = False,
    count_streams: bool = True
) -> DataFrame:
    """Aggregate invoice lines by key and date in a single scan. An invoice and its credit note count as one invoice.

    With ``worldwide``, an ``all`` series covers every line, including those with a null key. ``unique_streams``
    is more expensive than all other metrics combined; set ``count_streams=False`` when it is not needed.

    Distinct counts need one group per ID and day, so the result is materialized eagerly with bounded task sizes.
    """
    dated_df = (
        filter_not_null(lines, "date")
        if worldwide
        else filter_not_null(lines, key, "date")
    )
    measures = {
        "purchases": F.lit(1),
        "total_views": F.col("times_viewed"),
        "revenue": F.col("price"),
    }
    id_cols = {"unique_invoices": invoice_number(F.col("invoice"))}
    if count_streams:
        id_cols["unique_streams"] = F.col("stream_id")
    # Explode each line into one row for its additive measures (kind 0) and one row per ID. The measures are
    # pre-aggregated by day on the map side, so the high-cardinality ID rows carry no sums through the shuffle.
    id_exprs = [F.lit(None), *id_cols.values()]
    kind = F.col("kind")
    has_id = F.col("id").isNotNull()
    partial_df = (
        dated_df.select(
            key,
            "date",
            "times_viewed",
            "price",
            F.posexplode(F.array(*id_exprs)).alias("kind", "id"),
        )
        .groupBy(key, "date", "kind", "id")
        .agg(
            *(
                F.sum(F.when(kind == 0, measure)).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: (has_id & (kind == index)).cast("bigint")
                for index, name in enumerate(id_cols, start=1)
            }
        )
    )
    if worldwide:
        # Distinct counts are not additive, so ``all`` stays grouped by ID to deduplicate across keys.
        # Other keys can simply sum their counts.
        is_worldwide = F.col(key) == WORLDWIDE
        partial_df = (
            add_worldwide_rows(partial_df, key)
            .groupBy(key, "date", F.when(is_worldwide, F.col("id")))
            .agg(*(F.sum(name).alias(name) for name in (*measures, *id_cols)))
            .withColumns(
                {
                    name: F.when(is_worldwide, F.least(name, F.lit(1))).otherwise(
                        F.col(name)
                    )
                    for name in id_cols
                }
            )
        )
    agg_exprs = (total(name).alias(name) for name in (*measures, *id_cols))
    activity_df = (
        partial_df.groupBy(key, "date")
        .agg(*agg_exprs)
        .coalesce(parallelism(lines.sparkSession))
    )
    with tasks_sized_for(lines, groups_per_row=len(id_exprs)):
        return materialize(activity_df)


def zero_fill_months(
    activity: DataFrame, key: str, *, drop_last_month: bool = True
) -> DataFrame:
    """Zero-fill missing dates in materialized ``daily_activity`` output, from the start of each series' first month.

    With ``drop_last_month``, each series' last month is assumed incomplete and dropped. Otherwise the series
    ends on its last active day.
    """
    end_date = (
        F.date_sub(F.trunc(F.max("date"), "month"), 1)
        if drop_last_month
        else F.max("date")
    )
    spine_df = activity.groupBy(key).agg(
        date_spine(F.trunc(F.min("date"), "month"), end_date).alias("days")
    )
    return left_join_zero_fill(
        spine_df.select(key, F.explode("days").alias("date")), activity, [key, "date"]
    )


def top_countries(lines: DataFrame, top_n: int = TOP_COUNTRIES) -> list[str]:
    """Return the top countries by descending revenue, ignoring undated lines. Ties are broken by name."""
    revenue_df = (
        filter_not_null(lines, "country", "date")
        .groupBy("country")
        .agg(total("price").alias("revenue"))
    )
    return [
        row.country
        for row in revenue_df.orderBy(F.desc("revenue"), "country").take(top_n)
    ]


def top_series(
    lines: DataFrame, top_n: int = TOP_COUNTRIES, *, count_streams: bool = True
) -> DataFrame:
    """Return ``zero_fill_months`` activity for the worldwide series (``place`` 0) and the top countries.

    If two normalize to the same ``series`` name, the higher-ranked one keeps it.
    """
    ranks, series_name = {WORLDWIDE: 0}, F.lit(None)
    for rank, country in enumerate(top_countries(lines, top_n), start=1):
        if ranks.setdefault(normalize_series_name(country), rank) == rank:
            series_name = F.when(
                F.col("country") == country, normalize_series_name(country)
            ).otherwise(series_name)
    labeled_df = lines.withColumn("series", series_name.cast("string"))
    activity_df = daily_activity(
        labeled_df, "series", worldwide=True, count_streams=count_streams
    )
    rank_map = F.create_map(
        *(F.lit(value) for entry in ranks.items() for value in entry)
    )
    return zero_fill_months(activity_df, "series").withColumns(
        {"place": rank_map[F.col("series")], "year_month": year_month(F.col("date"))}
    )
