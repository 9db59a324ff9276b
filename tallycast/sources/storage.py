"""Distributed file listing and reading on executors.

Spark's file index skips names that start with ``_`` or ``.``, fails on colons and omits empty files. These
functions include every file and keep the listing in a DataFrame. They use Arrow filesystems, which support local and
mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

import fnmatch
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tallycast.placement import materialize, parallelism, spread
from tallycast.sources.folders import require_folder

BLOCK_BYTES = 16 << 20
TASK_BYTES = 64 << 20

_BATCH_BYTES = 8 << 20
_BATCH_ENTRIES = 2000
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us", "UTC")}
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (with scheme, unescaped) to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


def _entries(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """List the entries of each directory. Subdirectories have a null size."""
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolve_filesystem(folder)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(fs_path, recursive=recursive)
        )
        for start in range(0, len(file_infos), _BATCH_ENTRIES):
            chunk = file_infos[start : start + _BATCH_ENTRIES]
            paths = [folder + entry.path.removeprefix(fs_path) for entry in chunk]
            sizes = [entry.size if entry.is_file else None for entry in chunk]
            yield pa.record_batch(
                [paths, sizes, [entry.mtime for entry in chunk]], schema=_LISTING_SCHEMA
            )


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Return ``path``, ``size``, ``modified_at`` and relative ``file_name`` for files whose name matches a glob.

    Raises ``FileNotFoundError`` if ``folder`` does not exist. Subdirectories are listed in parallel.
    """
    root = require_folder(spark, folder)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    root_df = spark.range(0, 1, 1, 1).select(F.lit(root).alias("path"))
    entries = materialize(
        root_df.mapInArrow(partial(_entries, recursive=False), schema)
    )
    if recursive and not (subdirs := entries.where("size IS NULL")).isEmpty():
        nested_entries = spread(subdirs, "path").mapInArrow(
            partial(_entries, recursive=True), schema
        )
        entries = materialize(entries.union(nested_entries))
    matches_pattern = F.substring_index("path", "/", -1).rlike(
        rf"\A{fnmatch.translate(pattern)}\z"
    )
    files = entries.where(F.col("size").isNotNull() & matches_pattern)
    return files.withColumn("file_name", F.substr("path", F.lit(len(root) + 2)))


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_dir = filesystem = fs_path = None
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_number, (path, start, end) in enumerate(
            zip(*batch.select(["path", "start", "end"]).to_pydict().values()), 1
        ):
            parent, _, name = path.rpartition("/")
            if parent != current_dir:
                current_dir, (filesystem, fs_path) = parent, resolve_filesystem(parent)
            with filesystem.open_input_file(f"{fs_path}/{name}") as file:
                buffer.append(file.read_at(end - start, start))
            buffered_bytes += end - start
            if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                yield batch[row_number - len(buffer) : row_number].append_column(
                    "data", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per file block, with byte range ``[start, end)``. An empty file has one empty block."""
    offsets = F.sequence(
        F.lit(0).cast("bigint"),
        F.greatest(F.col("size") - 1, F.lit(0)),
        F.lit(block_bytes),
    )
    return files.withColumn("start", F.explode(offsets)).withColumn(
        "end", F.least(F.col("start") + block_bytes, "size")
    )


def repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition ``path``, ``start``, ``end`` rows by total size. They are evaluated twice, so should be cheap."""
    total_bytes = ranges.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    return ranges.repartition(
        max(parallelism(ranges.sparkSession), total_bytes // TASK_BYTES)
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add a ``data`` column with the bytes of ``path`` in the range ``[start, end)``."""
    return repartition_ranges(ranges).mapInArrow(
        _read_range_batches,
        StructType([*ranges.schema, StructField("data", BinaryType())]),
    )
