"""Distributed ranks, quantiles and as-of lookups that avoid moving a whole table or group into a single partition.

Each operator range-partitions the rows into similarly sized partitions, computes partition-local results, and
combines them using a summary with one row per partition and group. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.placement import materialize


def _range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID (``_range``) and a row ID (``_id``).

    ``_id`` increases in sort order and is consecutive within a partition. The result is materialized because
    partition boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )


def with_global_row_number(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``place``, a unique, consecutive, 1-based row number ordered by ``sort_cols``."""
    sorted_df = _range_partition_and_sort(df, sort_cols)
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, n_rows, max_id in sorted(partition_stats):
        cumulative_count += n_rows
        offsets[partition_id] = cumulative_count - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        "place", F.expr(f"_id + array({offsets_sql})[_range]")
    ).drop("_range", "_id")


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute the count (``n_rows``), cumulative count (``at_or_below``) and ``group_size`` per group and value.

    Values are aggregated before sorting, which keeps low-cardinality columns such as prices cheap.
    Each row counts once unless ``weight_col`` provides a frequency weight.
    """
    n_rows = F.sum(weight_col) if weight_col else F.count("*")
    sorted_df = _range_partition_and_sort(
        df.groupBy(*keys, value_col).agg(n_rows.alias("n_rows")), [*keys, value_col]
    )
    partition_counts_df = sorted_df.groupBy(*keys, "_range").agg(
        F.sum("n_rows").alias("n_rows")
    )
    offsets_df = partition_counts_df.select(
        *keys,
        "_range",
        F.coalesce(
            F.sum("n_rows").over(_preceding_partitions_window(keys)), F.lit(0)
        ).alias("_carried"),
        F.sum("n_rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    return (
        sorted_df.join(offsets_df, [*keys, "_range"])
        .withColumn(
            "at_or_below",
            F.col("_carried") + F.sum("n_rows").over(_running_partition_window(keys)),
        )
        .drop("_range", "_id", "_carried")
    )


def quantile(value_col: str, per_mille: int) -> Column:
    """Return an aggregate expression for an exact quantile over ``compute_cumulative_counts`` output.

    The result is the smallest value with at least ``per_mille / 1000`` of the group's rows at or below it.
    """
    return F.min(
        F.when(
            F.col("at_or_below") * 1000 >= F.col("group_size") * per_mille,
            F.col(value_col),
        )
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the group's last preceding non-null value, ordered by ``sort_cols``."""
    sorted_df = _range_partition_and_sort(df, [*keys, *sort_cols])
    prior_values_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(
            F.max_by(
                value_col, F.when(F.col(value_col).isNotNull(), F.col("_id"))
            ).alias("_carried")
        )
        .withColumn(
            "_carried",
            F.last("_carried", ignorenulls=True).over(
                _preceding_partitions_window(keys)
            ),
        )
    )
    return (
        sorted_df.join(prior_values_df, [*keys, "_range"])
        .withColumn(
            value_col,
            F.coalesce(
                F.last(value_col, ignorenulls=True).over(
                    _running_partition_window(keys)
                ),
                "_carried",
            ),
        )
        .drop("_range", "_id", "_carried")
    )


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_partition_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_range")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
