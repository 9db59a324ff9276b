"""Reader for the forecasting servers' text logs."""

import gzip
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast.placement import broadcast_if_small, materialize, stage
from tallycast.sources.storage import (
    BLOCK_BYTES,
    split_into_blocks,
    repartition_ranges,
    list_files,
    resolve_filesystem,
)

_BATCH_LINES = 50_000
_LINES_SCHEMA = pa.schema(
    {
        "log_path": pa.string(),
        "block": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.binary(),
    }
)


def _read_block_lines(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield the lines that start in a block. Gzip files are not splittable, so their first block yields all lines."""
    is_gzipped = file.read_at(2, 0) == b"\x1f\x8b"
    file.seek(max(start - 1, 0))
    reader = io.BufferedReader(file, 1 << 20)
    if is_gzipped:
        yield from () if start else gzip.open(reader)
        return
    position = start - 1 + len(reader.readline()) if start else 0
    while position < end and (line := reader.readline()):
        position += len(line)
        yield line


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_filesystem(block["path"])
        with fs.open_input_file(path) as file:
            lines, lines_read = _read_block_lines(file, block["start"], block["end"]), 0
            while chunk := [
                line.removesuffix(b"\n") for line in islice(lines, _BATCH_LINES)
            ]:
                block_columns = (
                    pa.repeat(block[name], len(chunk))
                    for name in ("file_name", "start")
                )
                yield pa.record_batch(
                    [
                        *block_columns,
                        range(lines_read + 1, lines_read + len(chunk) + 1),
                        chunk,
                    ],
                    schema=_LINES_SCHEMA,
                )
                lines_read += len(chunk)


def read_log_lines(
    spark: SparkSession, folder: str, pattern: str = "*", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Recursively read the matching files under a folder as ``log_path``, ``line_no`` and ``line_text`` rows.

    Large logs are split into blocks and read in parallel. A line's number is its position within its block plus
    the number of lines in the preceding blocks.
    """
    blocks = repartition_ranges(
        split_into_blocks(
            list_files(spark, folder, pattern, recursive=True), block_bytes
        )
    )
    lines = stage(blocks.mapInArrow(_read_blocks, from_arrow_schema(_LINES_SCHEMA)))
    line_offset = F.sum("lines").over(
        Window.partitionBy("log_path").orderBy("block")
    ) - F.col("lines")
    line_counts = (
        lines.groupBy("log_path", "block")
        .agg(F.count("*").alias("lines"))
        .withColumn("before", line_offset)
    )
    return lines.join(
        broadcast_if_small(materialize(line_counts)), ["log_path", "block"]
    ).select(
        "log_path",
        (F.col("before") + F.col("line_no")).alias("line_no"),
        F.col("line_text").cast("string"),
    )
