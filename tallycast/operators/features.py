"""Feature engineering for gap-free daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.models.base import HORIZON
from tallycast.placement import materialize, spread

# Window sizes in days for the rolling revenue sums and the invoice and view averages.
LOOK_BACKS = (7, 14, 28, 70)
RECENT_DAYS = 30
YEAR_DAYS = 365

REVENUE_FEATURES = (*(f"previous_{days}" for days in LOOK_BACKS), "previous_year")
FEATURES = (*REVENUE_FEATURES, "recent_invoices", "recent_views")


def feature_table(activity_df: DataFrame, key: str) -> DataFrame:
    """Compute the seven rolling ``FEATURES`` and the ``target``, total revenue for the current and next 29 days.

    ``activity_df`` must have a row for every day of each series. Rows whose features do not sum to more than
    0 are dropped. The last 30 remaining rows per series have ``is_training`` set to false, as their target
    window may be incomplete.
    """
    date_window = Window.partitionBy(key).orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each rolling sum is the difference of two exact cumulative sums, so cost is independent of window size.
    cumulative_df = spread(activity_df, key).select(
        key,
        "date",
        F.least(F.row_number().over(date_window) - 1, F.lit(RECENT_DAYS)).alias(
            "recent_days"
        ),
        F.sum("revenue").over(full_window).cast("decimal(32,2)").alias("all_revenue"),
        F.coalesce(
            F.sum("revenue").over(preceding_window).cast("decimal(32,2)"), F.lit(0)
        ).alias("revenue"),
        *(
            F.coalesce(F.sum(c).over(preceding_window), F.lit(0)).alias(c)
            for c in ("unique_invoices", "total_views")
        ),
    )

    def lagged(col_name: str, offset: int) -> Column:
        return F.lag(col_name, offset, 0).over(date_window)

    rolling_sums_df = cumulative_df.select(
        key,
        "date",
        "recent_days",
        *(
            (F.col("revenue") - lagged("revenue", days)).alias(f"previous_{days}")
            for days in LOOK_BACKS
        ),
        (lagged("revenue", YEAR_DAYS - HORIZON) - lagged("revenue", YEAR_DAYS)).alias(
            "previous_year"
        ),
        (F.col("unique_invoices") - lagged("unique_invoices", RECENT_DAYS)).alias(
            "recent_invoices"
        ),
        (F.col("total_views") - lagged("total_views", RECENT_DAYS)).alias(
            "recent_views"
        ),
        (
            F.coalesce(F.lead("revenue", HORIZON).over(date_window), "all_revenue")
            - F.col("revenue")
        ).alias("target"),
    )
    revenue_sum = sum(F.col(c) for c in REVENUE_FEATURES)
    days = F.greatest("recent_days", F.lit(1))
    return rolling_sums_df.filter(
        revenue_sum * days + F.col("recent_invoices") + F.col("recent_views") > 0
    ).select(
        key,
        "date",
        *(F.col(c).cast("double") for c in REVENUE_FEATURES),
        *((F.col(c) / days).alias(c) for c in ("recent_invoices", "recent_views")),
        F.col("target").cast("double"),
        F.lead("date", HORIZON).over(date_window).isNotNull().alias("is_training"),
    )


def standardize(
    df: DataFrame, key: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Standardize ``columns`` using the mean and population standard deviation of each series' training rows.

    Constant columns are centred but not scaled. Series without training rows are dropped.
    """

    def compute_scaling_stats(col_name: str) -> Column:
        is_constant = F.min(col_name) == F.max(col_name)
        centre = F.when(is_constant, F.min(col_name)).otherwise(F.avg(col_name))
        scale = F.when(is_constant, 1.0).otherwise(F.stddev_pop(col_name))
        return F.struct(centre.alias("centre"), scale.alias("scale")).alias(
            f"_{col_name}"
        )

    df = materialize(df)
    stats_df = (
        df.filter("is_training").groupBy(key).agg(*map(compute_scaling_stats, columns))
    )
    scaled_cols = {
        c: (F.col(c) - F.col(f"_{c}.centre")) / F.col(f"_{c}.scale") for c in columns
    }
    return df.join(stats_df, key).withColumns(scaled_cols).select(*df.columns)


def lag_rows(
    daily_df: DataFrame, key: str, label: str, n_steps: int = 5, **inputs: Sequence[str]
) -> DataFrame:
    """Pair each day's ``label`` with lag features from the previous ``n_steps`` days of a gap-free series.

    Each keyword argument maps an output array column to its source columns. Array values are grouped by day,
    oldest first.
    """
    date_window = Window.partitionBy(key).orderBy("date")

    def build_lag_array(columns: Sequence[str]) -> Column:
        return F.array(
            *(
                F.lag(c, offset).over(date_window)
                for offset in range(n_steps, 0, -1)
                for c in columns
            )
        )

    required_cols = dict.fromkeys(
        [label, *(c for columns in inputs.values() for c in columns)]
    )
    return (
        spread(
            daily_df.select(
                key, "date", *(F.col(c).cast("double") for c in required_cols)
            ),
            key,
        )
        .select(
            key,
            "date",
            *(
                build_lag_array(columns).alias(output_col)
                for output_col, columns in inputs.items()
            ),
            F.col(label).alias("label"),
            F.row_number().over(date_window).alias("day_no"),
        )
        .filter(F.col("day_no") > n_steps)
        .drop("day_no")
    )
