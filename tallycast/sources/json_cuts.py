"""Split a JSON array at the commas between its records so that it can be parsed in parallel.

A task cannot determine its nesting depth, or whether it starts inside a string, from its block alone. It therefore
scans the block once per possible start state. Chaining these small scan results in file order resolves the actual
states and split offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallycast.sources.storage import read_ranges

# A record must be parsed in one piece. A file with a larger gap between split points is treated as unreadable.
MAX_RECORD_BYTES = 128 << 20

_IN_TEXT, _ESCAPED = 1, 2
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"\\,[]{}'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)

_SCAN_RESULTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["state", "depth", "comma", "comma_depth"], pa.int64()))
)
_PARTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "well_cut": pa.bool_(),
    }
)


def _scan_block(
    data: np.ndarray, offsets: np.ndarray, state: int
) -> tuple[int, int, int | None, int | None]:
    """Scan a block from the given start ``state``.

    Returns the end state, the net depth change, and the offset and relative depth of the first outermost comma.
    """
    tokens = data[offsets]
    backslashes = np.concatenate(
        [np.full(state // _ESCAPED, -1), offsets[tokens == ord("\\")]]
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-3) > 1, backslashes, -1)
    )
    escaped_offsets = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    is_quote = (tokens == ord('"')) & ~np.isin(offsets, escaped_offsets)
    outside_string = np.logical_xor.accumulate(is_quote) == bool(state & _IN_TEXT)
    depths = np.cumsum(_DEPTH_DELTA[tokens] * outside_string, dtype=np.int32)
    end_state = (state + np.count_nonzero(is_quote)) % 2 * _IN_TEXT + (
        len(data) in escaped_offsets[-1:]
    ) * _ESCAPED
    comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
    outermost = (
        comma_indices[depths[comma_indices].argmin()] if len(comma_indices) else None
    )
    split_candidate = (
        (None, None)
        if outermost is None
        else (int(offsets[outermost]), int(depths[outermost]))
    )
    return int(end_state), int(depths[-1:].sum()), *split_candidate


def _scan_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for block in (block for batch in batches for block in batch):
        data = np.frombuffer(block.as_buffer(), np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
        yield pa.array(
            [[_scan_block(data, offsets, state) for state in range(4)]],
            _SCAN_RESULTS_TYPE,
        )


def _resolve_file_splits(blocks: pa.Table) -> pa.Table:
    """Compute the byte ranges of one file's parts from its per-block scan results."""
    blocks = blocks.sort_by("start")
    state, depth, split_offsets = 0, 0, []
    for block in blocks.to_pylist():
        scan_result = block["outcomes"][state]
        if block["start"] and scan_result["comma_depth"] == 1 - depth:
            split_offsets.append(block["start"] + scan_result["comma"])
        state = scan_result["state"]
        depth = depth + scan_result["depth"]
    starts = np.array([-1, *split_offsets]) + 1
    ends = np.array([*split_offsets, blocks["end"][-1].as_py()])
    if state or depth or (ends - starts).max() > MAX_RECORD_BYTES:
        return pa.table([blocks["path"][:1], [0], [0], [False]], schema=_PARTS_SCHEMA)
    return pa.table(
        [blocks["path"][: len(starts)], starts, ends, [True] * len(starts)],
        schema=_PARTS_SCHEMA,
    )


def split_at_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Align block boundaries to the commas between records and return each part's ``path``, ``start`` and ``end``.

    A file with unbalanced quotes or brackets yields one empty part with ``well_cut`` set to false.
    """
    scan_results = F.arrow_udf(_scan_blocks, from_arrow_type(_SCAN_RESULTS_TYPE))(
        "data"
    ).alias("outcomes")
    scanned_blocks = read_ranges(blocks.select("path", "start", "end")).select(
        "path", "start", "end", scan_results
    )
    return scanned_blocks.groupBy("path").applyInArrow(
        _resolve_file_splits, from_arrow_schema(_PARTS_SCHEMA)
    )
