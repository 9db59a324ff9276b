"""Exact full-text deduplication with Patricia tries. Hashes are only used for partitioning; equality is byte-wise.

1. Each map task deduplicates locally and emits each text once, under its smallest local id (``delegate``). The other
   copies become small rows that reference that id, so even a text that makes up a third of the corpus causes no skew.
2. Texts are partitioned by length and content hash, and inserted into one trie per partition. Its terminal nodes
   hold the smallest id (``owner``) and the number of copies.
3. A trie that exceeds its memory budget spills whole subtrees, and all later texts that belong to them, to shared
   storage. Another pass with more partitions resolves the spilled records.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, map_batches, chunk_text_batches, to_batches
from tallycast.llm.documents import filter_kept_documents, select_texts_with_id
from tallycast.llm.patricia import PatriciaTrie
from tallycast.llm.texts import byte_strings
from tallycast.placement import stage

TRIE_BYTES = 64 << 20


class _DedupRecord(NamedTuple):
    """Intermediate record for a document. Holds its ``text``, a ``delegate`` reference, or its resolved group."""

    doc_id: int
    length: int
    content_hash: int
    copies: int = 1
    text: bytes | None = None
    delegate: int | None = None
    keep_id: int | None = None
    group_size: int | None = None
    text_sha256: str | None = None


_CLAIMS = pa.schema(
    dict.fromkeys(_DedupRecord._fields, pa.int64())
    | {"text": pa.binary(), "text_sha256": pa.string()}
)


def squeeze_blanks(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to a single space, including leading and trailing runs."""
    return b" ".join((b"<" + text + b">").split())[1:-1]


def _address(text: bytes) -> tuple[int, int]:
    return len(text), xxhash.xxh3_64_intdigest(text) >> 1


def _emit_local_records(trie: PatriciaTrie) -> Iterator[_DedupRecord]:
    for text, terminal in trie:
        partition_key = _address(text)
        yield _DedupRecord(terminal.owner, *partition_key, terminal.copies, text)
        for doc_id, _ in sorted(terminal.claims)[1:]:
            yield _DedupRecord(doc_id, *partition_key, delegate=terminal.owner)


def _deduplicate_locally(
    batches: Batches, normalize: Callable[[bytes], bytes], trie_bytes: int
) -> Batches:
    trie = PatriciaTrie()
    for chunk in chunk_text_batches(batches):
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), byte_strings(chunk["text"])
        ):
            trie.insert(normalize(text), doc_id)
        if trie.size > trie_bytes:
            yield from to_batches(_emit_local_records(trie), _CLAIMS)
            trie = PatriciaTrie()
    yield from to_batches(_emit_local_records(trie), _CLAIMS)


def _resolve_records(
    records: Iterable[_DedupRecord], trie_bytes: int
) -> Iterator[_DedupRecord]:
    trie = PatriciaTrie()
    for record in records:
        if record.text is None or not trie.insert(
            record.text, record.doc_id, record.copies
        ):
            yield record
        elif trie.size > trie_bytes:
            for text, terminal in trie.spill(trie_bytes // 2):
                yield from (
                    _DedupRecord(doc_id, *_address(text), copies, text)
                    for doc_id, copies in terminal.claims
                )
    for text, terminal in trie:
        partition_key = _address(text)
        digest = hashlib.sha256(text).hexdigest()
        for doc_id, copies in terminal.claims:
            yield _DedupRecord(
                doc_id,
                *partition_key,
                copies,
                None,
                None,
                terminal.owner,
                terminal.copies,
                digest
            )


def _resolve_partition(batches: Batches, trie_bytes: int) -> Batches:
    records = (
        _DedupRecord(**row)
        for chunk in chunk_text_batches(batches)
        for row in chunk.to_pylist()
    )
    return to_batches(_resolve_records(records, trie_bytes), _CLAIMS)


def find_duplicate_groups(
    docs: DataFrame,
    normalize: Callable[[bytes], bytes] = squeeze_blanks,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` per document.

    Among texts that are equal after ``normalize``, the smallest id is kept. Null and empty texts form one group. A
    duplicate row counts as a copy and gets the same result. Each trie uses about ``trie_bytes`` of memory, or the
    size of a single text if that is larger.
    """
    # Sort so that a retried task picks the same delegates.
    texts_df = select_texts_with_id(docs).sortWithinPartitions("doc_id")
    records_df = map_batches(
        texts_df,
        partial(_deduplicate_locally, normalize=normalize, trie_bytes=trie_bytes),
        _CLAIMS,
    )
    records_df = records_df.repartition(
        "length", "content_hash", F.when(F.col("text").isNull(), F.col("doc_id"))
    )
    pass_dfs = []
    while True:
        pass_dfs.append(
            stage(
                map_batches(
                    records_df,
                    partial(_resolve_partition, trie_bytes=trie_bytes),
                    _CLAIMS,
                )
            )
        )
        spilled_df = pass_dfs[-1].filter("keep_id IS NULL AND delegate IS NULL")
        spilled_bytes = spilled_df.agg(F.sum(F.col("length") + 1000)).first()[0]
        if not spilled_bytes:
            break
        records_df = spilled_df.repartition(
            math.ceil(2 * spilled_bytes / trie_bytes), "length", "content_hash"
        )

    combined_df = reduce(DataFrame.unionByName, pass_dfs)
    join_keys = ["delegate", "length", "content_hash"]
    result_cols = ["keep_id", "group_size", "text_sha256"]
    resolved_df = combined_df.filter("keep_id IS NOT NULL")
    delegates_df = (
        resolved_df.filter("copies > 1")
        .withColumn("delegate", F.col("doc_id"))
        .select(*join_keys, *result_cols)
        .distinct()
    )
    duplicates_df = (
        combined_df.filter("delegate IS NOT NULL")
        .select("doc_id", *join_keys)
        .join(delegates_df, join_keys)
    )
    result_df = resolved_df.select("doc_id", *result_cols).unionByName(
        duplicates_df.select("doc_id", *result_cols)
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[bytes], bytes] = squeeze_blanks
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Duplicate rows are kept once."""
    return filter_kept_documents(docs, find_duplicate_groups(docs, normalize))
