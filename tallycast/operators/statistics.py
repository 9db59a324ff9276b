"""Price and view distributions, drift detection, and the relationship between revenue and views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import year_month
from tallycast.functions.numbers import has_multiple_values
from tallycast.operators.lines import filter_not_null
from tallycast.operators.ordering import compute_cumulative_counts, quantile
from tallycast.operators.series import add_worldwide_rows
from tallycast.placement import materialize

QUANTILES_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)


def compute_price_quantiles(
    lines: DataFrame, per_milles: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute ``price`` quantiles for each country and worldwide, from counts per price.

    The counts can be merged in parallel. A quantile sketch accurate enough for the tails would be large, and
    a single task would have to merge all of a country's partial sketches.
    """
    price_counts = add_worldwide_rows(
        filter_not_null(lines, "country", "price").groupBy("country", "price").count()
    )
    quantiles = (
        F.struct(F.lit(q).alias("per_mille"), quantile("price", q).alias("price"))
        for q in per_milles
    )
    return (
        compute_cumulative_counts(price_counts, ["country"], "price", "count")
        .groupBy("country")
        .agg(F.sum("n_rows").alias("line_count"), F.array(*quantiles).alias("marks"))
        .select("country", "line_count", F.inline("marks"))
    )


def _value_counts(lines: DataFrame, measures: Sequence[str], *keys: str) -> DataFrame:
    """Count occurrences of each ``measure`` and ``value`` in the dated lines, per country and worldwide."""
    dated_lines = filter_not_null(lines, "country", "date")
    decimal_lines = dated_lines.withColumns(
        {name: F.col(name).cast("decimal(22,2)") for name in measures}
    )
    values = filter_not_null(
        decimal_lines.unpivot(["country", *keys], list(measures), "measure", "value"),
        "value",
    )
    return materialize(add_worldwide_rows(values.groupBy(*values.columns).count()))


def compute_input_drift(
    history: DataFrame,
    new_lines: DataFrame,
    measures: Sequence[str] = ("price", "times_viewed"),
) -> DataFrame:
    """Measure the drift of ``new_lines`` from ``history`` per country, measure and month of ``exported_at``.

    Returns both samples' counts and means, and their exact Kolmogorov-Smirnov ``distance``, which is null without
    history. The largest difference between the empirical CDFs lies at or just below a new value, so the historical
    CDF is looked up only at those values, and no group is ever sorted in a single task.
    """
    group_keys = ["country", "measure"]
    month_keys = ["country", "measure", "year_month"]
    history_counts = _value_counts(history, measures)
    new_counts = _value_counts(
        new_lines.withColumn("year_month", year_month(F.col("exported_at"))),
        measures,
        "year_month",
    )

    def compute_ecdf(counts: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        at_or_below = F.col("at_or_below")
        group_size = F.col("group_size")
        below = at_or_below - F.col("n_rows")
        cdf_columns = {
            f"{prefix}_at": F.try_divide(at_or_below, group_size),
            f"{prefix}_below": F.try_divide(below, group_size),
        }
        return (
            compute_cumulative_counts(counts, keys, "value", "count")
            .withColumns(cdf_columns)
            .select(*keys, "value", *cdf_columns)
        )

    def summarize(counts: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        mean = F.sum(F.col("value") * F.col("count")).cast("double") / F.sum("count")
        return counts.groupBy(*keys).agg(
            F.sum("count").alias(f"{prefix}_count"), mean.alias(f"{prefix}_mean")
        )

    padded_history_counts = history_counts.unionByName(
        new_counts.drop("year_month").withColumn("count", F.lit(0))
    )
    cdf_diff = F.greatest(
        *(
            F.abs(F.col(f"new_{side}") - F.col(f"history_{side}"))
            for side in ("at", "below")
        )
    )
    return (
        compute_ecdf(new_counts, month_keys, "new")
        .join(
            compute_ecdf(padded_history_counts, group_keys, "history"),
            [*group_keys, "value"],
        )
        .groupBy(*month_keys)
        .agg(F.max(cdf_diff).alias("distance"))
        .join(summarize(new_counts, month_keys, "new"), month_keys)
        .join(summarize(history_counts, group_keys, "history"), group_keys, "left")
        .fillna({"history_count": 0})
    )


def two_sample_ttest(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Run Student's t-test with pooled variance for equal means of two non-null columns.

    Returns one row: ``size``, both means, ``t`` for first minus second, ``degrees_of_freedom`` and the two-sided
    ``p_value`` to five decimals. ``t`` and ``p_value`` are null if both columns are constant.
    """
    x = F.col(first_col).cast("double")
    y = F.col(second_col).cast("double")
    sample_size = F.count("*")
    standard_error = F.sqrt(F.try_divide(F.var_samp(x) + F.var_samp(y), sample_size))
    stats = df.agg(
        sample_size.cast("int").alias("size"),
        F.avg(x).alias("first_mean"),
        F.avg(y).alias("second_mean"),
        F.when(
            has_multiple_values(first_col) | has_multiple_values(second_col),
            F.try_divide(F.avg(x) - F.avg(y), standard_error),
        ).alias("t"),
        F.when(sample_size > 0, 2 * sample_size - 2)
        .cast("int")
        .alias("degrees_of_freedom"),
    )
    # Spark SQL has no t-distribution, so use the regularized incomplete beta function from its bundled Commons Math.
    t, dof = F.col("t"), F.col("degrees_of_freedom")
    beta_method = F.lit("org.apache.commons.math3.special.Beta"), F.lit(
        "regularizedBeta"
    )
    p_value = F.java_method(
        *beta_method, dof / (dof + t * t), dof / 2, F.lit(0.5)
    ).cast("double")
    return stats.withColumn("p_value", F.when(t.isNotNull(), F.round(p_value, 5)))


def compute_correlation_and_slope(
    df: DataFrame, key: str, cause: str, effect: str
) -> DataFrame:
    """Compute the number of ``days``, Pearson ``correlation`` and least-squares ``slope`` per key."""
    x = F.col(cause).cast("double")
    y = F.col(effect).cast("double")
    covariance = F.when(has_multiple_values(effect), F.covar_pop(x, y)).otherwise(0.0)
    return df.groupBy(key).agg(
        F.count("*").cast("int").alias("days"),
        F.when(
            has_multiple_values(cause) & has_multiple_values(effect),
            F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y)),
        ).alias("correlation"),
        F.when(
            has_multiple_values(cause), F.try_divide(covariance, F.var_pop(x))
        ).alias("slope"),
    )
