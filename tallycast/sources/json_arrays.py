"""Schema-agnostic reader for files that each contain one JSON array of records.

The result has one row per file part, with ``file_name``, the part's records as string maps (``parsed``) and
its record offset (``records_before``). Each row also has the file-level record count (``records``) and ``keys``
in order of first appearance, both null unless the file is an array of objects. A file has about one part per
block, so large files are read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.placement import broadcast_if_small, materialize, stage
from tallycast.sources.folders import require_folder
from tallycast.sources.json_cuts import split_at_record_boundaries
from tallycast.sources.storage import (
    BLOCK_BYTES,
    split_into_blocks,
    list_files,
    read_ranges,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Skips strings and punctuation to match the next unquoted number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])'


def parse_arrays(files: DataFrame) -> DataFrame:
    """Parse the JSON array in each row's ``content`` into a single part."""
    # Quote numbers to preserve their original text: the JSON reader would turn the ID 12E3 into 12000.0.
    quoted = F.regexp_replace("content", _NEXT_NUMBER_PATTERN, '$1"$2"')
    # The reader stops after the first value, so append a sentinel value to detect trailing content.
    wrapped = F.concat(F.lit("["), quoted, F.lit(",[]]"))
    first_document = F.get("documents", 0)
    is_valid = (F.size("documents") == 2) & F.forall(
        first_document, lambda record: record.isNotNull()
    )
    return (
        files.withColumn(
            "documents",
            F.from_json(
                wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
            ),
        )
        .select(*files.columns, F.when(is_valid, first_document).alias("parsed"))
        .withColumns(
            {
                "records_before": F.lit(0).cast("bigint"),
                "records": F.array_size("parsed").cast("bigint"),
                "keys": F.array_distinct(
                    F.flatten(F.transform("parsed", lambda record: F.map_keys(record)))
                ),
            }
        )
    )


class JsonFolder:
    """Reader for the files in a folder whose names match a glob ``pattern``. Fails if the folder is missing.

    Parsing needs many times the input size in memory. ``split_bytes`` bounds that usage without affecting results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pattern: str,
        split_bytes: int = BLOCK_BYTES,
    ):
        require_folder(spark, path)
        self._spark = spark
        self._path = path
        self._pattern = pattern
        self._split_bytes = split_bytes

    def files(self) -> DataFrame:
        """List the files that currently match; see ``list_files``."""
        return list_files(self._spark, self._path, self._pattern)

    def read(self) -> DataFrame:
        """Read all matching files as parts. Raises ``FileNotFoundError`` if there are none."""
        files = self.files()
        if files.isEmpty():
            raise FileNotFoundError(
                f"The folder {self._path} holds no file that matches {self._pattern}"
            )
        return self.parts_of(files)

    def parts_of(self, files: DataFrame) -> DataFrame:
        """Read the given ``files`` as parts, each with its file's ``path`` and ``size``."""
        files = files.select("file_name", "path", "size")
        blocks = split_into_blocks(files, self._split_bytes)
        is_whole_file = F.col("end") - F.col("start") == F.col("size")
        whole_file_parts = _parse_ranges(blocks.filter(is_whole_file))
        if blocks.filter(~is_whole_file).isEmpty():
            return whole_file_parts
        ranges = materialize(
            split_at_record_boundaries(blocks.filter(~is_whole_file)).join(
                files, "path"
            )
        )
        return whole_file_parts.unionByName(
            _with_file_record_counts(stage(_parse_ranges(ranges), rows_per_file=4))
        )


def _parse_ranges(ranges: DataFrame) -> DataFrame:
    """Parse each byte range as a standalone JSON array, adding the brackets missing after the split."""
    prefix = F.when(F.col("start") > 0, "[").otherwise("")
    suffix = F.when(F.col("end") < F.col("size"), "]").otherwise("")
    contents = read_ranges(ranges).withColumn(
        "content", F.concat(prefix, F.col("data").cast("string"), suffix)
    )
    return parse_arrays(contents).drop("data", "content")


def _with_file_record_counts(parts: DataFrame) -> DataFrame:
    """Add each part's record offset and its file's record count and keys.

    A file is valid only if it was split successfully and all of its parts contain records.
    """
    layouts = parts.groupBy("path", "keys").agg(
        F.struct(F.min("start"), "keys").alias("layout")
    )
    keys = F.array_distinct(F.flatten(F.sort_array(F.collect_list("layout"))["keys"]))
    file_window = Window.partitionBy("path")
    is_valid = F.min(F.col("well_cut") & (F.coalesce("records", F.lit(0)) > 0)).over(
        file_window
    )
    # Count at least one record per part so that only the first part has offset 0, even in an invalid file.
    record_count = F.greatest("records", F.lit(1))
    summaries = (
        parts.drop("keys")
        .join(layouts.groupBy("path").agg(keys.alias("keys")), "path")
        .select(
            "path",
            "start",
            (
                F.sum(record_count).over(file_window.orderBy("start")) - record_count
            ).alias("records_before"),
            F.when(is_valid, F.sum("records").over(file_window)).alias("records"),
            F.when(is_valid, F.col("keys")).alias("keys"),
        )
    )
    part_data = parts.drop("records_before", "records", "keys", "well_cut")
    return part_data.join(broadcast_if_small(materialize(summaries)), ["path", "start"])
