"""Line-level quality scoring with a conditional random field (CRF).

Each line is labeled good or bad using language-independent features of the line and its two neighbours. A document's
quality is the expected fraction of its characters that are in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.batches import annotate
from tallycast.llm.crf import LinearChainCRF, fit_crf
from tallycast.llm.documents import binary_labels, deterministic_rand, sample_labelled
from tallycast.llm.ragged import Ragged, mix64, run_offsets, span_hashes
from tallycast.llm.texts import (
    CHARACTER_FLAGS,
    LETTER,
    MARK,
    NUMBER,
    SPACE,
    UPPER,
    Words,
    code_points,
)

SENTENCE_TERMINATORS = '.?!"”。'
SEGMENT_LINES = 64
SEGMENTS_PER_CHAIN = 4


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose hash already appeared earlier in the same group."""
    keys = hashes + mix64(groups)
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, run_offsets(keys[order])[:-1])] = False
    return is_duplicate


def line_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return a feature vector for each non-blank line, grouped by text, and the line lengths in characters."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    doc_indices = np.repeat(
        np.arange(len(texts)), raw_lines.value_lengths().to_numpy()
    )[is_non_blank]
    lines = code_points(trimmed.filter(is_non_blank))
    flags = CHARACTER_FLAGS.take(lines.values)
    lengths = lines.sizes()
    is_non_whitespace = flags & SPACE == 0
    word_spans = Words.find(lines, is_non_whitespace, is_non_whitespace)
    words = word_spans.hashes()
    prev_words = np.where(words.positions() > 0, np.roll(words.values, 1), 0)
    line_indices = words.owners()

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return lines.count(mask) / lengths

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return words.count(mask) / words.sizes()

    features_by_name = {
        "capitals": char_fraction(flags & UPPER > 0),
        "digits": char_fraction(flags & NUMBER > 0),
        "symbols": char_fraction(flags & (LETTER | MARK | NUMBER | SPACE) == 0),
        "spaces": char_fraction(~is_non_whitespace),
        "short words": word_fraction(word_spans.ends - word_spans.starts <= 3),
        "words that start with no letter": word_fraction(
            flags[word_spans.starts] & LETTER == 0
        ),
        "words that end with no letter": word_fraction(
            flags[word_spans.ends - 1] & LETTER == 0
        ),
        "doubled words": word_fraction(words.values == prev_words),
        "words seen in the line": word_fraction(
            _is_duplicate_in_group(words.values, line_indices)
        ),
        "word pairs seen in the text": word_fraction(
            _is_duplicate_in_group(
                mix64(prev_words) + words.values, doc_indices[line_indices]
            )
        ),
        "line seen in the text": _is_duplicate_in_group(
            span_hashes(words.values, words.offsets[:-1], words.offsets[1:]),
            doc_indices,
        ),
        "starts with a capital": flags[lines.offsets[:-1]] & UPPER > 0,
        "ends a sentence": np.isin(
            lines.values[lines.offsets[1:] - 1],
            [ord(char) for char in SENTENCE_TERMINATORS],
        ),
    }
    # Fractions are more reliable on lines with more words, so also include each feature weighted by word count.
    log_word_counts = np.log1p(words.sizes())[:, None] / 4
    base_features = np.stack(list(features_by_name.values()), axis=1, dtype=float)
    features = np.hstack(
        [log_word_counts, base_features, base_features * np.minimum(log_word_counts, 1)]
    )
    return (
        Ragged(features, np.searchsorted(doc_indices, np.arange(len(texts) + 1))),
        lengths,
    )


def _with_neighbour_features(lines: Ragged) -> Ragged:
    """Append the previous and next lines' features to each line, reusing its own at sequence boundaries."""
    indices = np.arange(len(lines.values))
    seq_ids = lines.owners()
    prev_indices = np.maximum(indices - 1, lines.offsets[seq_ids])
    next_indices = np.minimum(indices + 1, lines.offsets[seq_ids + 1] - 1)
    return Ragged(
        np.hstack(
            [lines.values, lines.values[prev_indices], lines.values[next_indices]]
        ),
        lines.offsets,
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF over lines, where label 1 means "good"."""

    chain: LinearChainCRF

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality`` (from 0 to 1) and ``line_quality`` (one probability per non-blank line).

        Null, empty and blank texts have no lines and a quality of 0. Does not trigger a shuffle.
        """
        schema = pa.schema(
            {"quality": pa.float64(), "line_quality": pa.list_(pa.float64())}
        )
        return annotate(docs, self._scores, schema)

    def _scores(self, texts: pa.Array) -> list:
        lines, lengths = line_features(texts)
        marginals = self.chain.marginals(_with_neighbour_features(lines))
        doc_indices = lines.owners()
        good_chars, total_chars = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (marginals * lengths, lengths)
        )
        return [
            good_chars / np.maximum(total_chars, 1),
            Ragged(marginals, lines.offsets).to_arrow(),
        ]


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    lines, _ = line_features(texts)
    num_lines, num_features = lines.values.shape
    features = Ragged(
        lines.values.ravel(), np.arange(num_lines + 1) * num_features
    ).to_arrow()
    return [pa.ListArray.from_arrays(lines.offsets.astype(np.int32), features)]


def _sample_training_lines(sample_df: DataFrame, max_lines: int) -> pa.Table:
    """Sample at most ``max_lines`` featurized lines, taking segments from the documents in round-robin order.

    Each document starts at a random segment, so a very long text neither dominates the sample nor is represented
    only by its beginning.
    """
    features_df = annotate(
        sample_df,
        _feature_lists,
        pa.schema({"lines": pa.list_(pa.list_(pa.float32()))}),
    )
    segment_counts_df = features_df.withColumn(
        "stretches", F.ceil(F.size("lines") / SEGMENT_LINES)
    )
    lines_df = segment_counts_df.select(
        "doc_id", "label", "stretches", F.posexplode("lines").alias("line", "features")
    )
    first_segment = F.floor(deterministic_rand("first stretch") * F.col("stretches"))
    round_robin_df = lines_df.withColumn(
        "turn",
        F.pmod(F.floor(F.col("line") / SEGMENT_LINES) - first_segment, "stretches"),
    )
    return (
        round_robin_df.orderBy("turn", F.xxhash64("doc_id"), "line")
        .limit(max_lines)
        .toArrow()
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 80_000,
) -> QualityModel:
    """Train on at most ``max_lines`` lines from at most ``max_documents`` with ``labels`` (``doc_id``, ``quality``).

    Each line inherits its document's label. Since the label never changes within a document, segments from several
    documents are concatenated into one sequence so that the CRF can learn label transitions. Null labels are
    ignored. With no labels at all, every line scores 0.5.
    """
    lines = _sample_training_lines(
        sample_labelled(docs, binary_labels(labels, "quality"), max_documents),
        max_lines,
    )
    num_features = line_features(pa.array([""]))[0].values.shape[1]
    features = (
        pc.list_flatten(lines["features"])
        .to_numpy()
        .reshape(-1, num_features)
        .astype(float)
    )
    segment_offsets = run_offsets(lines["doc_id"].to_numpy(), lines["turn"].to_numpy())
    sequences = Ragged(
        features, np.append(segment_offsets[:-1:SEGMENTS_PER_CHAIN], len(features))
    )
    return QualityModel(
        fit_crf(_with_neighbour_features(sequences), lines["label"].to_numpy())
    )
