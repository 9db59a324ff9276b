"""Near-duplicate detection using SimHash (Charikar 2002) and an exact Hamming-distance search.

Two fingerprints that differ in at most ``radius`` bits match on at least one of ``radius + 1`` bit blocks, so they
share a bucket for that block. Each bucket is sorted by popcount and split into tiles. Tile pairs whose popcount ranges
are more than ``radius`` apart cannot contain a match and are pruned; the rest are compared using XOR.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, annotate, map_batches
from tallycast.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tallycast.llm.documents import (
    join_salted,
    filter_kept_documents,
    select_texts_with_id,
)
from tallycast.llm.ragged import Ragged
from tallycast.llm.texts import byte_strings
from tallycast.placement import broadcast_if_small, materialize, stage

SEED = 42
TILE_SIZE = 256

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes_per_text = [
        _shingle_hashes(text, shingle_words) for text in byte_strings(texts)
    ]
    hashes = Ragged.of_sizes(
        np.concatenate(hashes_per_text),
        [len(text_hashes) for text_hashes in hashes_per_text],
    )
    bin_offsets = hashes.owners() * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > hashes.sizes()[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``simhash`` column with the bits that are set in more than half of the text's XXH64 shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    return annotate(
        docs,
        partial(_fingerprints, shingle_words=shingle_words),
        pa.schema({"simhash": pa.int64()}),
    )


def _iter_tiles(bits: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each tile's indices with its minimum and maximum popcount."""
    popcounts = np.bitwise_count(bits)
    order = np.argsort(popcounts, kind="stable")
    for start in range(0, len(order), TILE_SIZE):
        tile = order[start : start + TILE_SIZE]
        yield tile, int(popcounts[tile[0]]), int(popcounts[tile[-1]])


def tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tile pairs from two unsigned fingerprint arrays whose popcount ranges are at most ``radius`` apart."""
    for (rows, left_min, left_max), (columns, right_min, right_max) in product(
        _iter_tiles(left), _iter_tiles(right)
    ):
        if left_min - right_max <= radius and right_min - left_max <= radius:
            yield rows, columns


def _unpack_shard(shard: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return (
        shard.values.field("simhash").to_numpy().view(np.uint64),
        shard.values.field("node").to_numpy(),
    )


def _compare_shards(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for (left, left_ids), (right, right_ids) in zip(
            map(_unpack_shard, batch["left"]), map(_unpack_shard, batch["right"])
        ):
            edges = [np.empty((2, 0), np.int64)]
            for rows, columns in tile_pairs(left, right, radius):
                matches = np.flatnonzero(
                    np.bitwise_count(left[rows, None] ^ right[columns]) <= radius
                )
                edges.append(
                    np.stack(
                        [
                            left_ids[rows[matches // len(columns)]],
                            right_ids[columns[matches % len(columns)]],
                        ]
                    )
                )
            yield contract_edges(*np.hstack(edges))


def _build_shards(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Bucket fingerprints by bit block, splitting skewed buckets into shards of up to about ``2 * bucket_size``."""
    num_buckets = max(1, math.ceil(fingerprints.count() / bucket_size))
    masks = [
        np.sum(np.int64(1) << bits).item()
        for bits in np.array_split(np.arange(64), radius + 1)
    ]
    bucket_ids = [
        F.pmod(F.xxhash64(F.col("simhash").bitwiseAND(mask)), F.lit(num_buckets))
        for mask in masks
    ]
    bucketed = fingerprints.select(
        "simhash", "node", F.posexplode(F.array(*bucket_ids)).alias("block", "bucket")
    )
    shard_counts = bucketed.groupBy("block", "bucket").agg(
        F.ceil(F.count("*") / (2 * bucket_size)).alias("shards")
    )
    skewed_buckets = broadcast_if_small(materialize(shard_counts.filter("shards > 1")))
    return (
        bucketed.join(skewed_buckets, ["block", "bucket"], "left")
        .fillna({"shards": 1})
        .groupBy(
            "block",
            "bucket",
            "shards",
            F.pmod(F.xxhash64("node"), "shards").alias("shard"),
        )
        .agg(F.collect_list(F.struct("simhash", "node")).alias("members"))
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Return edges that connect all ``node`` ids whose distinct ``simhash`` values are within ``radius`` bits.

    Skewed buckets are sharded, and each shard pair becomes a row so that comparisons can be spread across tasks.
    Tasks emit a spanning forest of their matches rather than every matching pair.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}")
    shards = _build_shards(fingerprints, radius, bucket_size)
    shard = F.col("shard")
    last_shard = F.col("shards") - 1
    left = shards.withColumns({"row": shard, "left": F.col("members")})
    left = left.select(
        "block",
        "bucket",
        "row",
        "left",
        F.explode(F.sequence(shard, last_shard)).alias("column"),
    )
    right = shards.withColumns({"column": shard, "right": F.col("members")})
    right = right.select(
        "block",
        "bucket",
        "column",
        "right",
        F.explode(F.sequence(F.lit(0), shard)).alias("row"),
    )
    shard_pairs = left.join(right, ["block", "bucket", "row", "column"]).select(
        "left", "right"
    )
    return map_batches(
        shard_pairs, partial(_compare_shards, radius=radius), EDGE_SCHEMA
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id``, the smallest id in the document's connected component.

    Fingerprints are deduplicated before the search. Null, empty and whitespace-only texts have fingerprint 0 and
    are matched like any other text. Duplicate rows get the same result.
    """
    fingerprints = stage(
        with_simhash(select_texts_with_id(docs), shingle_words).select(
            "doc_id", "simhash"
        )
    )
    nodes = stage(fingerprints.groupBy("simhash").agg(F.min("doc_id").alias("node")))
    roots = connected_components(link_fingerprints(nodes, radius, bucket_size))
    components = nodes.join(roots, "node", "left").select(
        "simhash", F.coalesce("parent", "node").alias("component_id")
    )
    return join_salted(fingerprints, components, ["simhash"], "doc_id").select(
        "doc_id", "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Duplicate rows are kept once."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    return filter_kept_documents(
        docs, groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
