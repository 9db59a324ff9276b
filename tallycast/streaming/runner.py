"""Shared runner for ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallycast.placement import parallelism, scratch_scope
from tallycast.session import SMALL_FILE_SETTINGS, default_settings
from tallycast.workspace import Workspace

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def follow(
    workspace: Workspace,
    checkpoint_name: str,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``on_batch`` on each micro-batch. It must be idempotent, as the last batch may be replayed on restart.

    Unless the session configures a state store provider, RocksDB is used so state need not fit in memory.
    Intermediate results are released after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            on_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", workspace.path(f"checkpoints/{checkpoint_name}"))
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    # Cap listing parallelism: a file stream would otherwise list each micro-batch's files with one task per file.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    with default_settings(
        spark, _ROCKSDB_STATE_SETTINGS | SMALL_FILE_SETTINGS | listing_settings
    ):
        query = writer.start()
        if not every:
            query.awaitTermination()
    return query
