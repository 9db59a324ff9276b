"""Exact-size samples, splits and folds per series. Each series must have one row per ``date``.

Random selection orders the rows by a hash of seed, series and date, so results do not depend on row order,
partitioning, task retries or other series.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
SAMPLE_FRACTION = 0.3
TEST_FRACTION = 0.25


def random_sort_key(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a deterministic pseudorandom sort key for a series' rows. Different salts give independent orderings."""
    return F.xxhash64(F.lit(seed), F.lit(salt), key, "date")


def _row_number(key: str, sort_key: Column) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy(sort_key, "date"))


def _size(key: str) -> Column:
    return F.count("*").over(Window.partitionBy(key)).cast("int")


def _fractional_row_count(row_count: Column, fraction: float) -> Column:
    """Multiply ``row_count`` by ``fraction`` in decimal arithmetic, so that 30% of 15 is exactly 4.5."""
    return row_count * F.lit(Decimal(str(fraction)))


def with_sample_flag(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag ``sample_rows`` rows per series as ``in_sample``: ``n_rows * fraction``, rounded half to even."""
    return df.withColumns(
        {
            "n_rows": _size(key),
            "sample_rows": F.bround(_fractional_row_count(_size(key), fraction)).cast(
                "int"
            ),
        }
    ).withColumn(
        "in_sample",
        _row_number(key, random_sort_key(key, "sample", seed)) <= F.col("sample_rows"),
    )


def with_train_test_splits(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Label ``test_rows`` rows per series (the test fraction, rounded up) as ``test`` and the rest as ``train``.

    ``time_split`` holds out the latest rows and ``shuffled_split`` a random sample. The latter gives optimistic
    scores due to leakage: the target windows of neighbouring days overlap.
    """

    def assign_split(sort_key: Column) -> Column:
        return F.when(
            _row_number(key, sort_key) <= F.col("test_rows"), "test"
        ).otherwise("train")

    return df.withColumn(
        "test_rows",
        F.ceil(_fractional_row_count(_size(key), test_fraction)).cast("int"),
    ).withColumns(
        {
            "time_split": assign_split(F.desc("date")),
            "shuffled_split": assign_split(random_sort_key(key, "split", seed)),
        }
    )
