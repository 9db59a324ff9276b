"""Helpers for checkpointing, staging, repartitioning and broadcasting DataFrames."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.session import (
    SMALL_FILE_SETTINGS,
    default_settings,
    forced_settings,
    new_work_folder,
    get_shared_folder,
)
from tallycast.sources.folders import remove_scratch_folder

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_TASK = 1_000_000

# Upstream shuffle files are never read again after materialization, so they can be cleaned up immediately.
_MATERIALIZE_SETTINGS = {
    **SMALL_FILE_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files ``materialize`` and ``stage`` wrote in the block. Their results must not outlive it."""
    token = _scoped_paths.set(scratch_paths := [])
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in scratch_paths:
            remove_scratch_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        checkpointed = rows.checkpoint()
    _scoped_paths.get([]).append(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Like ``materialize``, for input-sized data. Writes Parquet to allow column pruning and predicate pushdown.

    A scan decodes thousands of rows per batch, so limit ``rows_per_file`` if individual rows are very large.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark)
    _scoped_paths.get([]).append(folder)
    with default_settings(spark, _MATERIALIZE_SETTINGS):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster. The core count alone is too low while executors scale up."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce thousands of model fits into one task.
    """
    return rows.repartition(parallelism(rows.sparkSession), *keys)


@contextmanager
def tasks_sized_for(rows: DataFrame, groups_per_row: int = 1) -> Iterator[None]:
    """Target ``ROWS_PER_TASK / groups_per_row`` rows per scan and shuffle task. ``rows`` should be cheap to count.

    Intended for jobs with nearly as many groups as rows, or more. A task's in-memory aggregation state is many times
    larger than the compressed bytes Spark uses to size partitions. Only jobs that run within the block are affected.
    """
    spark = rows.sparkSession
    num_partitions = str(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows.count() * groups_per_row / ROWS_PER_TASK),
        )
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with forced_settings(spark, settings):
        yield


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Broadcast a lookup table if its estimated size is at most ``max_bytes``. It should be cheap to compute.

    Broadcasting avoids shuffling the large side of the join, so skewed join keys are harmless. Above the
    threshold the join shuffles, and AQE splits the skewed partitions.
    """
    row_bytes = 8 * (len(lookup.columns) + 1) + F.octet_length(
        F.struct("*").cast("string")
    )
    estimated_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup) if estimated_bytes <= max_bytes else lookup
