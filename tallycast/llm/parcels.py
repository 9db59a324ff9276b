"""Compact shuffle of one entry per word of a corpus, using a few bytes per entry.

As a Spark row, an entry of three integers would be five times the size of its word. Instead, tasks serialize the
entries for each bucket into one compressed row, a *block*, and Spark shuffles the blocks. A table of entries is an
``int64`` array with one row per field, and its first field is the bucketing key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, map_batches, to_batches
from tallycast.llm.ragged import mix64, run_offsets
from tallycast.placement import parallelism

Tables = Iterator[
    tuple[int, np.ndarray]
]  # (kind, table) pairs. Each bucket receives them in ascending kind order.

PARCELS = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.int8(),
        "fields": pa.int8(),
        "entries": pa.int32(),
        "packed": pa.binary(),
    }
)
TABLE_ENTRIES = 500_000

# With more buckets than this, blocks would be too small, so the shuffle runs in multiple stages over bucket groups.
FAN_OUT = 1024


def _bucket_group_sizes(buckets: int) -> list[int]:
    """Return the number of buckets per block at each shuffle stage. The last stage always has one."""
    widths = [1]
    while widths[0] * FAN_OUT < buckets:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _coalesce_tables(tables: Iterable[tuple[int, np.ndarray]]) -> Tables:
    """Concatenate consecutive small tables of the same kind."""
    buffer, num_entries, buffer_kind = [], 0, None
    for kind, table in tables:
        if buffer and (kind != buffer_kind or num_entries >= TABLE_ENTRIES):
            yield buffer_kind, np.hstack(buffer)
            buffer, num_entries = [], 0
        buffer.append(table)
        num_entries = num_entries + table.shape[1]
        buffer_kind = kind
    if buffer:
        yield buffer_kind, np.hstack(buffer)


def _serialize_blocks(tables: Tables, buckets: int, width: int) -> Iterator[tuple]:
    codec = pa.Codec("zstd", 1)
    # A group has one address per bucket. Salting by map task picks one, so every stage is equally well distributed.
    salt = TaskContext.get().partitionId() % width
    for kind, table in _coalesce_tables(tables):
        groups = mix64(table[0]) % buckets // width
        order = np.argsort(groups.astype(np.min_scalar_type(buckets)), kind="stable")
        groups = groups[order]
        table = table.take(order, axis=1)
        for start, end in pairwise(run_offsets(groups).tolist()):
            block = table[:, start:end].copy()
            block[0, 1:] -= table[0, start : end - 1]
            # Group bytes of equal significance (byte stream split) for better compression.
            byte_planes = block.view(np.uint8).reshape(-1, 8).T.tobytes()
            yield int(groups[start]) * width + salt, kind, *block.shape, codec.compress(
                byte_planes, asbytes=True
            )


def _deserialize_blocks(blocks: Iterable[dict]) -> Tables:
    codec = pa.Codec("zstd")
    for block in blocks:
        byte_planes = codec.decompress(
            block["packed"], 8 * block["fields"] * block["entries"]
        )
        table = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .reshape(block["fields"], -1)
        )
        np.cumsum(table[0], out=table[0])
        yield block["kind"], table


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _repack(batches: Batches, buckets: int, width: int) -> Batches:
    return to_batches(
        _serialize_blocks(_deserialize_blocks(_rows(batches)), buckets, width), PARCELS
    )


def pack(tables: Tables, buckets: int) -> Batches:
    """Serialize tables into blocks with the ``PARCELS`` schema. Must run inside a Spark task.

    Tables compress best when sorted by their first field.
    """
    return to_batches(
        _serialize_blocks(tables, buckets, _bucket_group_sizes(buckets)[0]), PARCELS
    )


def shuffle_blocks(blocks_df: DataFrame, buckets: int) -> DataFrame:
    """Shuffle blocks so that each bucket's blocks are contiguous and sorted by kind."""

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        # Addresses are already balanced. Hash partitioning would give some tasks several and others none.
        num_partitions = parallelism(df.sparkSession)
        partitioned_df = df.repartitionById(
            num_partitions, (F.col("address") % num_partitions).cast("int")
        )
        return partitioned_df.sortWithinPartitions("address", "kind")

    for width in _bucket_group_sizes(buckets)[1:]:
        blocks_df = map_batches(
            repartition_and_sort(blocks_df),
            partial(_repack, buckets=buckets, width=width),
            PARCELS,
        )
    return repartition_and_sort(blocks_df)


def unpack(batches: Batches) -> Iterator[Tables]:
    """Deserialize shuffled blocks inside a Spark task, yielding the tables of one bucket at a time."""
    for _, blocks in groupby(_rows(batches), itemgetter("address")):
        yield _coalesce_tables(_deserialize_blocks(blocks))
