"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens."""

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.batches import CHUNK_MAX_BYTES, annotate, chunk_slices
from tallycast.llm.documents import sanitize_text
from tallycast.llm.pretokenize import split_pieces
from tallycast.llm.ragged import Ragged
from tallycast.llm.texts import to_binary

CACHED_PIECES = 500_000
CACHED_PIECE_BYTES = 40


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to merge ranks. A token's rank is also its id, and lower ranks merge first."""

    version: str
    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                f"The vocabulary {self.version} lacks a token for some single bytes"
            )

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k", folder: str | None = None
    ) -> "Vocabulary":
        """Load ``<name>.tiktoken`` from ``folder`` (default ``$TOKENIZER_DIR``), versioned by its content hash."""
        content = Path(
            folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"
        ).read_bytes()
        lines = (line.rpartition(b" ") for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return cls(f"{name}@{hashlib.sha256(content).hexdigest()[:8]}", ranks)

    def tokens(self) -> Ragged:
        """Return the token bytes indexed by id. Unassigned ids have empty entries."""
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        return Ragged.of_sizes(
            np.frombuffer(b"".join(by_id), np.uint8), [len(token) for token in by_id]
        )


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece by merging adjacent pairs, lowest rank first, then leftmost. A heap keeps long pieces fast."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(
        range(1, size + 1)
    )  # End offset of the token starting at each byte, or 0 once merged into another.
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    texts: pa.Array, ranks: Mapping[bytes, int], cache: dict[bytes, bytes]
) -> Ragged:
    """Encode texts as token ids. Each distinct piece is looked up once per batch and merged only on a cache miss."""

    def encode_piece(piece: bytes) -> bytes:
        ids = array("i", merge_pairs(piece, ranks)).tobytes()
        if len(cache) >= CACHED_PIECES:
            cache.clear()
        if len(piece) <= CACHED_PIECE_BYTES:
            cache[piece] = ids
        return ids

    pieces, text_offsets = split_pieces(texts)
    dict_array = to_binary(pieces).dictionary_encode()
    packed = [
        cache.get(piece) or encode_piece(piece)
        for piece in dict_array.dictionary.to_numpy(zero_copy_only=False)
    ]
    lookup = Ragged.of_sizes(
        np.frombuffer(b"".join(packed), np.int32),
        np.fromiter(map(len, packed), np.int64) // 4,
    )
    ids = lookup.take(dict_array.indices.to_numpy())
    return Ragged(ids.values, ids.offsets[text_offsets])


def _broadcast_ranks_and_cache(
    spark: SparkSession, vocabulary: Vocabulary
) -> Broadcast:
    """Broadcast the ranks and an empty cache. Python workers reuse broadcasts across tasks, keeping the cache warm."""
    return spark.sparkContext.broadcast((dict(vocabulary.ranks), {}))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the UTF-8 text.

    No special tokens are used, and null or empty text yields no tokens. No shuffle is required. ``round_trip`` also
    adds a ``decoded`` column in the same Python worker, whereas ``decode`` would start a second worker per task.
    """
    broadcast_state = _broadcast_ranks_and_cache(docs.sparkSession, vocabulary)
    tokens = vocabulary.tokens()

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, *broadcast_state.value)
        starts = np.concatenate([[0], np.cumsum(tokens.sizes()[ids.values])])
        offsets = starts[:-1] - np.repeat(starts[ids.offsets[:-1]], ids.sizes())
        columns = [
            ids.to_arrow(),
            Ragged(offsets.astype(np.int32), ids.offsets).to_arrow(),
        ]
        return [*columns, decode_ids(columns[0], tokens)] if round_trip else columns

    fields = dict.fromkeys(["token_ids", "token_offsets"], pa.list_(pa.int32()))
    return annotate(
        docs,
        tokenize,
        pa.schema(fields | ({"decoded": pa.binary()} if round_trip else {})),
    )


def with_token_count(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens ``encode`` would produce, without returning the ids to Spark."""
    broadcast_state = _broadcast_ranks_and_cache(docs.sparkSession, vocabulary)
    schema = pa.schema({"n_tokens": pa.int64()})
    return annotate(
        docs,
        lambda texts: [encode_texts(texts, *broadcast_state.value).sizes()],
        schema,
    )


def decode_ids(id_lists: pa.ListArray, tokens: Ragged) -> pa.Array:
    """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
    ids = Ragged.of_sizes(
        id_lists.flatten().fill_null(-1).to_numpy(),
        id_lists.value_lengths().fill_null(0).to_numpy(),
    )
    clipped = np.clip(ids.values, 0, len(tokens) - 1)
    decoded = tokens.take(clipped)
    is_unknown = (clipped != ids.values) | (decoded.sizes() == 0)
    is_invalid = (ids.count(is_unknown) > 0) | id_lists.is_null().to_numpy(
        zero_copy_only=False
    )
    concatenated = to_binary(Ragged(decoded.values, decoded.offsets[ids.offsets])).cast(
        pa.binary()
    )
    return concatenated.take(pa.array(np.arange(len(ids)), mask=is_invalid))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array column of token ids to bytes. Return null if the array is null or contains an unknown id."""
    tokens = vocabulary.tokens()

    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in chunk_slices(
                id_lists.value_lengths(), CHUNK_MAX_BYTES // 4
            ):
                yield decode_ids(id_lists[row_slice], tokens)

    return F.arrow_udf(detokenize, "binary")(token_ids)


def decode_span(start: Column, end: Column) -> Column:
    """Return the bytes of tokens ``start`` to ``end - 1`` by slicing an encoded row's text at its ``token_offsets``."""
    text_bytes = sanitize_text().cast("binary")
    start_byte, end_byte = (
        F.coalesce(F.get("token_offsets", index), F.length(text_bytes))
        for index in (start, end)
    )
    return F.substring(text_bytes, start_byte + 1, end_byte - start_byte)
