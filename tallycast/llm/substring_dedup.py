"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

When a document is split into blocks of half a window, every window contains a complete block. This allows three steps:

1. **Anchor.** Index only those blocks, and probe the index with every block-length n-gram. A hit marks both the probe
   and the indexed block. Text with no hits, which is most of a corpus, is excluded from further matching.
2. **Pair.** A block may occur in millions of documents, so an all-pairs comparison is infeasible. Instead, expand each
   hit to the windows that contain it, group them by hash, and use an earlier document in the group as the source.
3. **Extend.** Join each document to the source words around its hits, and extend each match in both directions up to
   the first mismatch. Hashes only generate candidates; nothing is removed unless the words match exactly.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm import parcels
from tallycast.llm.batches import Batches, map_batches, chunk_text_batches, to_batches
from tallycast.llm.documents import join_salted, select_texts_with_id
from tallycast.llm.parcels import PARCELS, Tables
from tallycast.llm.ragged import Ragged, ngram_hashes, concat_ranges, run_offsets
from tallycast.llm.texts import Words, byte_strings
from tallycast.placement import broadcast_if_small, parallelism, stage
from tallycast.session import default_settings

CHUNK_BYTES = 1 << 20
PAGE_WORDS = 64
CROWD = 4  # Hot-key threshold: an n-gram with more occurrences in a chunk counts as a hit without an index lookup.

_BLOCKS, _PROBES, _FOUND = range(3)
_EQUAL_WORDS = re.compile(b"\x01+")

_ANCHORED = pa.schema(
    {"doc_id": pa.int64(), "first": pa.list_(pa.int64()), "last": pa.list_(pa.int64())}
)
_PAIRED = pa.schema(
    dict.fromkeys(["doc_id", "source_id", "page"], pa.int64())
    | {"shifts": pa.list_(pa.int64())}
)
_PAGES = pa.schema({"source_id": pa.int64(), "page": pa.int64(), "words": pa.binary()})
_REPEAT = pa.struct(
    dict.fromkeys(["start", "length", "source_id", "source_start"], pa.int64())
)
_RESULT = pa.schema(
    dict.fromkeys(["doc_id", "n_words", "n_removed"], pa.int64())
    | {"kept_text": pa.string(), "repeats": pa.list_(_REPEAT)}
)


def _sort_by_hash(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (hash, doc id, position) entries by hash and return them with the offsets of each run of equal hashes."""
    table = table.take(np.argsort(table[0], kind="stable"), axis=1)
    return table, run_offsets(table[0])


def _emit_blocks_and_probes(batches: Batches, block: int, hash_bits: int) -> Tables:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        ngrams = ngram_hashes(Words.between_blanks(chunk["text"]).hashes(), block)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), ngrams.sizes())
        table, runs = _sort_by_hash(
            np.stack([ngrams.values >> (64 - hash_bits), doc_ids, ngrams.positions()])
        )
        is_hot_key = np.repeat(np.diff(runs) > CROWD, np.diff(runs))
        # For a hot key, other chunks only need the earliest block and the latest probe.
        block_indices = np.flatnonzero(table[2] % block == 0)
        index_mask = ~is_hot_key[block_indices]
        probe_mask = ~is_hot_key
        index_mask[run_offsets(table[0, block_indices])[:-1]] = True
        probe_mask[runs[1:] - 1] = True
        yield _BLOCKS, table.take(block_indices[index_mask], axis=1)
        yield _PROBES, table.compress(probe_mask, axis=1)
        yield _FOUND, table[1:].compress(is_hot_key, axis=1)


def _probe_blocks(tables: Tables) -> Tables:
    """Index a bucket's blocks and stream its probes against the index. Yield (doc id, position) for both hit sides."""
    blocks, runs = _sort_by_hash(np.empty((3, 0), np.int64))
    hashes = min_doc_ids = max_doc_ids = blocks[0]
    for kind, group in groupby(tables, itemgetter(0)):
        if kind == _BLOCKS:
            blocks, runs = _sort_by_hash(np.hstack([table for _, table in group]))
            hashes = blocks[0, runs[:-1]]
            min_doc_ids = np.minimum.reduceat(blocks[1], runs[:-1])
            max_doc_ids = min_doc_ids.copy()
        elif kind == _FOUND:
            yield from group
        elif len(hashes):
            for _, probes in group:
                slots = np.minimum(np.searchsorted(hashes, probes[0]), len(hashes) - 1)
                is_hit = (hashes[slots] == probes[0]) & (min_doc_ids[slots] < probes[1])
                np.maximum.at(max_doc_ids, slots[is_hit], probes[1, is_hit])
                yield _FOUND, probes[1:, is_hit]
    yield _FOUND, blocks[1:, blocks[1] < np.repeat(max_doc_ids, np.diff(runs))]


def _merge_hit_ranges(batches: Batches, reach: int) -> Batches:
    """Merge each document's hits into ranges of start positions for the windows that contain a hit."""
    for tables in parcels.unpack(batches):
        hits = np.hstack([table for _, table in tables])
        doc_ids, positions = hits.take(np.lexsort(hits[::-1]), axis=1)
        runs = run_offsets(
            doc_ids, np.cumsum(np.diff(positions, prepend=0) > reach + 1)
        )
        first, last = (
            np.maximum(positions[runs[:-1]] - reach, 0),
            positions[runs[1:] - 1],
        )
        doc_ids = doc_ids[runs[:-1]]
        doc_offsets = run_offsets(doc_ids)
        range_cols = [
            Ragged(bounds, doc_offsets).to_arrow() for bounds in (first, last)
        ]
        yield pa.record_batch(
            [doc_ids[doc_offsets[:-1]], *range_cols], schema=_ANCHORED
        )


def _choose_sources(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows from each hash's earliest document, and the remaining windows paired with that source."""
    windows, runs = _sort_by_hash(windows)
    _, doc_ids, positions = windows

    def min_per_hash(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, runs[:-1]), np.diff(runs))

    source_ids = min_per_hash(doc_ids)
    is_duplicate = doc_ids > source_ids
    source_starts = min_per_hash(
        np.where(is_duplicate, np.iinfo(np.int64).max, positions)
    )
    pairs = np.stack([doc_ids, source_ids, positions - source_starts, source_starts])
    return windows.compress(~is_duplicate, axis=1), pairs.compress(is_duplicate, axis=1)


def _distinct(table: np.ndarray) -> np.ndarray:
    table = table.take(np.lexsort(table[::-1]), axis=1)
    return table.take(run_offsets(*table)[:-1], axis=1)


def _find_required_pages(pairs: np.ndarray, window: int) -> np.ndarray:
    """Return distinct (doc id, source id, page, shift) entries for each source page that a paired window overlaps."""
    first = pairs[3] // PAGE_WORDS
    last = (pairs[3] + window - 1) // PAGE_WORDS
    doc_ids, source_ids, shifts = np.repeat(pairs[:3], last - first + 1, axis=1)
    return _distinct(
        np.stack([doc_ids, source_ids, concat_ranges(first, last - first + 1), shifts])
    )


def _hash_candidate_windows(batches: Batches, window: int) -> Tables:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        windows = ngram_hashes(Words.between_blanks(chunk["text"]).hashes(), window)
        first = Ragged.from_arrow(chunk["first"])
        last = Ragged.from_arrow(chunk["last"])
        sizes = np.maximum(
            np.minimum(last.values + 1, windows.sizes()[first.owners()]) - first.values,
            0,
        )
        row_indices = np.repeat(first.owners(), sizes)
        positions = concat_ranges(first.values, sizes)
        hashes = windows.values[windows.offsets[row_indices] + positions]
        sources, pairs = _choose_sources(
            np.stack([hashes, chunk["doc_id"].to_numpy()[row_indices], positions])
        )
        yield _PROBES, sources
        yield _FOUND, _find_required_pages(pairs, window)


def _resolve_sources(tables: Tables, window: int) -> Tables:
    for kind, group in groupby(tables, itemgetter(0)):
        if kind == _FOUND:
            yield from group
        else:
            yield _FOUND, _find_required_pages(
                _choose_sources(np.hstack([table for _, table in group]))[1], window
            )


def _group_page_requests(batches: Batches) -> Batches:
    """Request each page once per document, since a text that repeats one word needs the same page at every shift."""
    for tables in parcels.unpack(batches):
        requests = _distinct(np.hstack([table for _, table in tables]))
        runs = run_offsets(*requests[:3])
        yield pa.record_batch(
            [
                *requests[:3].take(runs[:-1], axis=1),
                Ragged(requests[3], runs).to_arrow(),
            ],
            schema=_PAIRED,
        )


def _shuffle_and_match(
    rows: DataFrame,
    entries: Callable[[Batches], Tables],
    match_fn: Callable[[Tables], Tables],
    hash_buckets: int,
    document_buckets: int,
) -> DataFrame:
    """Shuffle the output of ``entries`` by hash, run ``match_fn`` per bucket, and shuffle the matches by document."""

    def emit_entries(batches: Batches) -> Batches:
        return parcels.pack(entries(batches), hash_buckets)

    def emit_matches(batches: Batches) -> Batches:
        matches = (
            result for tables in parcels.unpack(batches) for result in match_fn(tables)
        )
        return parcels.pack(matches, document_buckets)

    # Chunk processing requires ascending ids. Sorting also makes chunk boundaries deterministic across task retries.
    shuffled = parcels.shuffle_blocks(
        map_batches(rows.sortWithinPartitions("doc_id"), emit_entries, PARCELS),
        hash_buckets,
    )
    return parcels.shuffle_blocks(
        map_batches(shuffled, emit_matches, PARCELS), document_buckets
    )


def _num_buckets(rows: DataFrame, entries: float, bucket_entries: int) -> int:
    return max(parallelism(rows.sparkSession), math.ceil(entries / bucket_entries))


def _find_candidate_ranges(
    texts: DataFrame, window: int, bucket_entries: int
) -> DataFrame:
    """Return the ``first`` and ``last`` window position of each candidate range, for every document with hits."""
    block = (window + 1) // 2
    est_words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 5
    # False positives only cost time, so truncate hashes to just enough bits that few documents have a collision.
    entries = partial(
        _emit_blocks_and_probes,
        block=block,
        hash_bits=min(64, (est_words // block).bit_length() + 14),
    )
    bucket_counts = _num_buckets(
        texts, est_words / block, bucket_entries
    ), _num_buckets(texts, est_words, bucket_entries)
    hits = _shuffle_and_match(texts, entries, _probe_blocks, *bucket_counts)
    return stage(
        map_batches(hits, partial(_merge_hit_ranges, reach=window - block), _ANCHORED)
    )


def _pair_with_source_pages(
    texts: DataFrame, ranges: DataFrame, window: int, bucket_entries: int
) -> DataFrame:
    """Return the source pages to compare with each document, and the word offsets (``shifts``) that align them."""
    counts = F.aggregate(
        F.zip_with("first", "last", lambda a, b: b - a + 1),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    num_buckets = _num_buckets(
        texts, ranges.agg(F.sum(counts)).first()[0] or 0, bucket_entries
    )
    candidates = texts.join(broadcast_if_small(ranges), "doc_id")
    entries = partial(_hash_candidate_windows, window=window)
    match_fn = partial(_resolve_sources, window=window)
    return stage(
        map_batches(
            _shuffle_and_match(candidates, entries, match_fn, num_buckets, num_buckets),
            _group_page_requests,
            _PAIRED,
        )
    )


def _extract_pages(batches: Batches) -> Iterator[tuple]:
    """Yield the requested pages, tokenizing each source document only once."""
    for chunk in chunk_text_batches(batches):
        source_ids = chunk["source_id"].to_pylist()
        page_lists = chunk["pages"].to_pylist()
        for source_id, pages, words in zip(
            source_ids, page_lists, map(bytes.split, byte_strings(chunk["text"]))
        ):
            for page in pages:
                yield source_id, page, b" ".join(
                    words[page * PAGE_WORDS : (page + 1) * PAGE_WORDS]
                )


def _fetch_source_pages(texts: DataFrame, page_requests: DataFrame) -> DataFrame:
    """Collect each document's requested source pages, including their words, into a ``pages`` column."""
    pages_by_source = stage(
        page_requests.groupBy("source_id").agg(F.collect_set("page").alias("pages"))
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        broadcast_if_small(pages_by_source), "source_id"
    )
    pages = map_batches(
        sources, lambda batches: to_batches(_extract_pages(batches), _PAGES), _PAGES
    )
    page_struct = F.struct("source_id", "page", "shifts", "words")
    joined = join_salted(page_requests, pages, ["source_id", "page"], "doc_id")
    return joined.groupBy("doc_id").agg(F.collect_list(page_struct).alias("pages"))


def _extend(
    words: list[bytes], pages: Iterator[tuple], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, length, source id, source start) for each maximal exact match of at least ``window`` words."""
    alignments = sorted(
        (source, shift, page, text)
        for source, page, shifts, text in pages
        for shift in shifts.tolist()
    )
    for (source_id, shift), group in groupby(alignments, itemgetter(0, 1)):
        runs: list[list[int]] = []
        for *_, page, text in group:
            page_start = page * PAGE_WORDS + shift
            offset = max(page_start, 0)
            match_mask = bytes(
                map(
                    eq,
                    words[offset : offset + PAGE_WORDS],
                    text.split()[offset - page_start :],
                )
            )
            for run in _EQUAL_WORDS.finditer(match_mask):
                if runs and runs[-1][1] == offset + run.start():
                    runs[-1][1] = offset + run.end()
                else:
                    runs.append([offset + run.start(), offset + run.end()])
        yield from (
            (start, end - start, source_id, start - shift)
            for start, end in runs
            if end - start >= window
        )


def _cut(batches: Batches, window: int) -> Iterator[tuple]:
    for chunk in chunk_text_batches(batches):
        pages = zip(
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in chunk["pages"].flatten().flatten()
            )
        )
        page_counts = chunk["pages"].value_lengths().fill_null(0).to_pylist()
        for doc_id, text, page_count in zip(
            chunk["doc_id"].to_pylist(), byte_strings(chunk["text"]), page_counts
        ):
            words = text.split()
            retained_words = []
            cursor = 0
            repeats = sorted(_extend(words, islice(pages, page_count), window))
            for start, length, *_ in repeats:
                retained_words += words[cursor:start]
                cursor = max(cursor, start + length)
            retained_words += words[cursor:]
            yield doc_id, len(words), len(words) - len(retained_words), b" ".join(
                retained_words
            ), repeats


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_entries: int = 1_000_000
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and
    ``repeats``, each with its start and length in words and the location of one earlier occurrence. Words are split
    on ASCII whitespace and compared verbatim against the original input, not the deduplicated output. Repeats within
    a document, or between rows that share an id, are preserved. No words are removed from null, empty or short texts.
    Each task holds about ``bucket_entries`` hashes in memory at a time.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    texts = select_texts_with_id(docs)
    with default_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ):
        page_requests = _pair_with_source_pages(
            texts,
            _find_candidate_ranges(texts, window, bucket_entries),
            window,
            bucket_entries,
        )
    texts_with_pages = texts.join(
        _fetch_source_pages(texts, page_requests), "doc_id", "left"
    )
    return map_batches(
        texts_with_pages,
        lambda batches: to_batches(_cut(batches, window), _RESULT),
        _RESULT,
    )
