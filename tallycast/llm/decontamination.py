"""Detection of benchmark items in training documents, including edited or partly paraphrased copies.

Shared n-grams that are rare in the corpus act as seeds that join document passages to items. Only these candidate
passages are then aligned with their item, using word-level Smith-Waterman (1981) local alignment. Case and
punctuation are ignored throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.batches import (
    Batches,
    annotate,
    map_batches,
    chunk_text_batches,
    to_batches,
)
from tallycast.llm.documents import select_texts_with_id, exclude_ids
from tallycast.llm.ragged import Ragged, ngram_hashes
from tallycast.llm.texts import Words
from tallycast.placement import broadcast_if_small, materialize, stage

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_FILTER_BITS = 1 << 28

_HIT_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "position", "gram"], pa.int64()))
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item", "score", "start", "end"], pa.int64())
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for selecting candidate passages and flagging leaks.

    An n-gram of ``seed_words`` words is rare if it occurs in the corpus at most ``rare_count`` times, or at most once
    per ``rare_documents`` documents. A passage becomes a candidate with one rare n-gram, or with ``common_seeds``
    common ones, which are rare in combination. The latter catches items leaked so often that none of their n-grams
    is rare. Common n-grams shared by more than ``template_items`` items are treated as template text and ignored.
    If all of an item's n-grams occur in the corpus, the least frequent one always counts as rare, so a complete
    verbatim copy is never missed.

    A passage is a leak if it scores at least as high as a verbatim copy of ``min_share`` of the item. The length of
    that copy is floored at ``min_words``, since shorter matches occur by chance, and capped at ``enough_words``.
    """

    seed_words: int = 3
    rare_count: int = 5
    rare_documents: int = 10_000
    common_seeds: int = 3
    template_items: int = 20
    min_share: float = 0.5
    min_words: int = 7
    enough_words: int = 50


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and (exclusive) end word offsets in the passage."""
    # Each cell packs score * width + start, so taking the maximum also propagates the alignment's start offset.
    width = len(passage) + 1
    initial_row = np.arange(width)
    gap_penalties = GAP * width * initial_row
    row, best = initial_row.copy(), initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + GAP * width), initial_row[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best // width).argmax())
    score, start = divmod(int(best[end]), width)
    return score, start, end


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items, returning each one's ``item`` key, smallest ``item_id``, hashed ``words`` and ``grams``."""

    def hash_words_and_ngrams(texts: pa.Array) -> list[pa.Array]:
        words = Words.plain(texts).hashes()
        return [words.to_arrow(), ngram_hashes(words, seed_words).to_arrow()]

    items = annotate(
        benchmark,
        hash_words_and_ngrams,
        pa.schema(dict.fromkeys(["words", "grams"], pa.list_(pa.int64()))),
    )
    return items.groupBy("words", "grams").agg(
        F.min("item_id").alias("item_id"), F.xxhash64("words").alias("item")
    )


def _build_ngram_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark n-grams, at most 32 MB and with few false positives."""
    num_blocks = min(MAX_FILTER_BITS, 2048 << ngrams.count().bit_length()) // 64
    block = F.shiftright("gram", 6).bitwiseAND(num_blocks - 1)
    masks = (
        ngrams.groupBy(block.alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(gram & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(num_blocks, np.int64)
    bits[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return bits


def _find_hits(batches: Batches, bits: np.ndarray, seed_words: int) -> Batches:
    for chunk in chunk_text_batches(batches):
        ngrams = ngram_hashes(Words.plain(chunk["text"]).hashes(), seed_words)
        hits = np.flatnonzero(
            bits[ngrams.values >> 6 & (len(bits) - 1)] >> (ngrams.values & 63) & 1
        )
        doc_indices = np.searchsorted(ngrams.offsets, hits, side="right") - 1
        columns = [
            chunk["doc_id"].to_numpy()[doc_indices],
            hits - ngrams.offsets[doc_indices],
            ngrams.values[hits],
        ]
        yield pa.record_batch(columns, schema=_HIT_SCHEMA)


def _select_seed_ngrams(
    ngrams: DataFrame, hits: DataFrame, num_docs: int, config: ContaminationConfig
) -> DataFrame:
    """Select the item n-grams usable as seeds, flagging those ``rare`` enough to seed a passage on their own."""
    corpus_counts = hits.groupBy("gram").agg(F.count("*").alias("uses"))
    template_flags = ngrams.groupBy("gram").agg(
        (F.count("*") > config.template_items).alias("template")
    )
    item_window = Window.partitionBy("item")
    all_matched = F.count("*").over(item_window) == F.col("different_grams")
    is_rarest = F.row_number().over(item_window.orderBy("uses", "gram")) == 1
    is_rare = F.col("uses") <= max(config.rare_count, num_docs / config.rare_documents)
    matched = ngrams.join(
        corpus_counts.join(template_flags, "gram"), "gram"
    ).withColumn("rare", is_rare | (all_matched & is_rarest))
    return matched.filter("rare OR NOT template").select(
        "gram", "item", "length", "offset", "rare"
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``doc_id``, ``item``, ``start`` and ``end`` of each candidate passage for alignment."""
    size_cols = {
        "length": F.size("words"),
        "different_grams": F.size(F.array_distinct("grams")),
    }
    eligible_items = items.withColumns(size_cols).filter(
        F.col("length") >= min(config.min_words, config.enough_words)
    )
    ngrams = eligible_items.select(
        "item", *size_cols, F.posexplode("grams").alias("offset", "gram")
    )
    ngrams = materialize(
        ngrams.groupBy("gram", "item", *size_cols).agg(F.min("offset").alias("offset"))
    )
    hits = stage(
        map_batches(
            texts,
            partial(
                _find_hits,
                bits=_build_ngram_filter(ngrams),
                seed_words=config.seed_words,
            ),
            _HIT_SCHEMA,
        )
    )
    seeds = materialize(_select_seed_ngrams(ngrams, hits, texts.count(), config))

    # Seeds from one copy imply the same item start, apart from shifts due to edits, so group them in overlapping bands.
    seed_hits = hits.join(broadcast_if_small(seeds), "gram").withColumn(
        "begin", F.col("position") - F.col("offset")
    )
    band = F.floor(F.col("begin") / F.col("length"))
    grouped = seed_hits.withColumn("band", F.explode(F.array(band, band + 1))).groupBy(
        "doc_id", "item", "length", "band"
    )
    passages = grouped.agg(
        (F.max("rare") | (F.size(F.collect_set("gram")) >= config.common_seeds)).alias(
            "seeded"
        ),
        F.greatest(F.min("begin") - F.col("length"), F.lit(0)).alias("start"),
        (F.max("begin") + 2 * F.col("length")).alias("end"),
    )
    return passages.filter("seeded").select("doc_id", "item", "start", "end").distinct()


def _align_passages(batches: Batches) -> Iterator[tuple]:
    for chunk in chunk_text_batches(batches):
        words = Words.plain(chunk["text"]).hashes()
        doc_ids = chunk["doc_id"].to_pylist()
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["passages"].value_lengths().to_numpy()
        )
        items, starts, ends, item_words = chunk["passages"].flatten().flatten()
        item_words = Ragged.from_arrow(item_words)
        passages = zip(
            doc_indices, items.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
        for i, (doc_index, item, start, end) in enumerate(passages):
            score, match_start, match_end = smith_waterman(
                item_words[i], words[doc_index][start:end]
            )
            yield doc_ids[
                doc_index
            ], item, score, start + match_start, start + match_end


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find ``benchmark`` items (``item_id``, ``text``) in documents, with one row per matching document-item pair.

    Returns ``doc_id``, ``item_id``, and the best alignment's ``similarity`` (1 for a complete verbatim copy) and
    ``start`` and ``end`` word offsets. Items with identical words are deduplicated, keeping the smallest id.
    Null, empty and very short texts on either side never match. The benchmark can be any size: document n-grams are
    prefiltered with a bounded-size Bloom filter before the join.
    """
    texts = select_texts_with_id(docs)
    items = materialize(_prepare_benchmark_items(benchmark, config.seed_words))
    passages = _find_candidate_passages(texts, items, config).join(
        broadcast_if_small(items.select("item", "words")), "item"
    )
    passage = F.struct("item", "start", "end", "words")
    passages_by_doc = stage(
        passages.groupBy("doc_id").agg(F.collect_list(passage).alias("passages"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(passages_by_doc.select("doc_id")), "doc_id", "left_semi"
    )
    candidates = candidate_docs.join(passages_by_doc, "doc_id")
    alignments = map_batches(
        candidates,
        lambda batches: to_batches(_align_passages(batches), _ALIGNMENT_SCHEMA),
        _ALIGNMENT_SCHEMA,
    )

    best = alignments.groupBy("doc_id", "item").agg(
        F.max(F.struct("score", "start", "end")).alias("best")
    )
    matches = best.join(
        broadcast_if_small(
            items.select("item", "item_id", F.size("words").alias("length"))
        ),
        "item",
    )
    score_in_words = F.col("best.score") / MATCH
    threshold = F.least(
        F.greatest(config.min_share * F.col("length"), F.lit(config.min_words)),
        F.lit(config.enough_words),
    )
    similarity = (score_in_words / F.col("length")).alias("similarity")
    return matches.filter(score_in_words >= threshold).select(
        "doc_id", "item_id", similarity, "best.start", "best.end"
    )


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``similarity`` for each ``doc_id``.

    Clean documents have a null ``item_id`` and a similarity of 0. Ties are broken by the smallest ``item_id``.
    """
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    all_docs = (
        select_texts_with_id(docs)
        .select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return all_docs.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows that share an id are kept or dropped together."""
    return exclude_ids(
        docs,
        materialize(find_leaks(docs, benchmark, config).select("doc_id").distinct()),
    )
