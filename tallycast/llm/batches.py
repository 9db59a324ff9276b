"""Passing rows between Spark and NumPy code in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast.llm.documents import sanitize_text

Batches = Iterator[pa.RecordBatch]

CHUNK_MAX_BYTES = 1 << 20
CHUNK_MAX_ROWS = 512


def chunk_slices(
    sizes: pa.Array, max_size: int = CHUNK_MAX_BYTES, max_rows: int = CHUNK_MAX_ROWS
) -> Iterator[slice]:
    """Cut rows into stretches of at most ``max_size``. A row that is larger gets a stretch of its own."""
    totals = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(totals, totals[start] + max_size, side="right")) - 1
        )
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def chunk_text_batches(batches: Batches, max_bytes: int = CHUNK_MAX_BYTES) -> Batches:
    """Cut batches by the size of their ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(
            pc.binary_length(batch["text"]), max_bytes, len(batch)
        ):
            yield batch[rows]


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Gather rows into batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(
            len(value) if isinstance(value, bytes | str) else 32 for value in row
        )
        if size >= 4 * CHUNK_MAX_BYTES:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)


def _release_memory() -> None:
    """Hand freed pages back to the system. A Python worker lives on, and would keep its largest task's for good."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """``mapInArrow`` for a result whose schema is given in Arrow's terms."""

    def mapped(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    mapped.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(mapped, from_arrow_schema(schema))


def map_text(function: Callable[[pa.Array], Sequence], fields: pa.Schema) -> Column:
    """A struct of ``fields``, which ``function`` computes as one array each from about a megabyte of texts."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(pc.binary_length(texts)):
                yield pa.record_batch(
                    list(function(texts[rows])), schema=fields
                ).to_struct_array()
        _release_memory()

    # Declared nondeterministic only so that Catalyst never evaluates it twice, for a filter and for a projection.
    return F.arrow_udf(evaluate, from_arrow_schema(fields)).asNondeterministic()(
        sanitize_text()
    )


def annotate(
    docs: DataFrame, function: Callable[[pa.Array], Sequence], fields: pa.Schema
) -> DataFrame:
    """Add the ``fields`` of ``from_text`` as columns. Only the text leaves the JVM."""
    holder = fields.names[0]
    computed = docs.withColumn(holder, map_text(function, fields))
    return computed.withColumns({name: F.col(holder)[name] for name in fields.names})
