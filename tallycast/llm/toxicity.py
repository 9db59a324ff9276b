"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every document, and Spark counts each vote pattern.
2. A generative label model estimates the accuracies and correlations of the labeling functions from those counts.
3. A logistic regression is trained on the label model's posteriors. Its features include every word of a text as well
   as the labeling function strengths, so it generalizes to words that are not in any lexicon.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.batches import annotate
from tallycast.llm.documents import (
    binary_labels,
    deterministic_rand,
    sample_labelled,
    sample_texts,
)
from tallycast.llm.label_model import LabelModel, fit_label_model
from tallycast.llm.linear import FEATURE_SCHEMA, SparseRows, fit_logistic, sigmoid
from tallycast.llm.voters import (
    PATTERNS,
    WORD_LISTS,
    Lexicon,
    LabelingFunctions,
    mine_lexicons,
    extract_words_and_stems,
)
from tallycast.placement import stage

NUM_WORD_FEATURES = 1 << 18
MAX_LABELING_FUNCTIONS = 63


def _extract_votes_and_features(
    texts: pa.Array, lfs: LabelingFunctions
) -> tuple[np.ndarray, SparseRows]:
    """Return the votes and sparse features per text: hashed term frequencies, then labeling function strengths."""
    words, stems = extract_words_and_stems(texts)
    strengths = lfs.strengths(texts, words, stems)
    rows, columns = np.nonzero(strengths)
    entries = (
        np.concatenate([words.owners, rows]),
        np.concatenate([words.terms % NUM_WORD_FEATURES, NUM_WORD_FEATURES + columns]),
        np.concatenate(
            [
                np.sqrt(words.counts / words.lengths[words.owners]),
                np.minimum(strengths[rows, columns], 2),
            ]
        ),
    )
    order = np.argsort(entries[0], kind="stable")
    return strengths >= 1, SparseRows(*(field[order] for field in entries), len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity scorer: the labeling functions, the fitted label model and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score in [0, 1] without a shuffle. Null texts and texts with no words or votes score 0."""
        return annotate(docs, self._scores, pa.schema({"toxicity": pa.float64()}))

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        _, features = _extract_votes_and_features(texts, self.voters)
        return [
            sigmoid(features.margins(self.weights))
            * (np.bincount(features.rows, minlength=len(texts)) > 0)
        ]

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        packed = docs.select("text", F.struct("*").alias("row"))
        return self.score(packed).filter(F.col("toxicity") < threshold).select("row.*")

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return each labeling function's estimated precision, recall and correlation with the one it depends on."""
        names = self.voters.names()
        model = self.label_model
        rows = [
            (name, float(model.precisions[lf_index]), float(model.recalls[lf_index]))
            + (
                (names[parent], float(model.correlations[lf_index, parent]))
                if parent >= 0
                else (None, None)
            )
            for lf_index, (name, parent) in enumerate(zip(names, model.parents))
        ]
        schema = "voter string, precision double, recall double, depends_on string, correlation double"
        return spark.createDataFrame(rows, schema)


def _fit_to_votes(
    docs: DataFrame, labels: DataFrame, lfs: LabelingFunctions
) -> LabelModel:
    """Fit the label model to the votes on all documents. The labeling function count bounds the rows collected."""
    bit_positions = np.arange(len(lfs.names()))
    if len(bit_positions) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELING_FUNCTIONS} voters are supported, not {len(bit_positions)}"
        )

    def encode_votes(texts: pa.Array) -> list[np.ndarray]:
        return [
            (lfs.strengths(texts, *extract_words_and_stems(texts)) >= 1)
            @ (1 << bit_positions)
        ]

    votes_df = annotate(
        docs.select("doc_id", "text"), encode_votes, pa.schema({"ballot": pa.int64()})
    ).drop("text")
    counts = (
        votes_df.join(labels, "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = counts["ballot"].to_numpy()[:, None] >> bit_positions & 1
    return fit_label_model(
        votes,
        counts["count"].to_numpy(),
        counts["label"].cast(pa.float64()).to_numpy(),
        trust=0.5,
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 20_000,
    max_training: int = 10_000,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). ``labels`` may be empty.

    Labels are used to mine three extra lexicons from at most ``max_labelled`` documents and to anchor the label model,
    which is fitted to the votes on all documents. The classifier is trained on the posteriors of at most
    ``max_training`` documents, downsampled if the feature matrix would exceed about ``max_entries`` entries. As in the
    label model, a known label overrides the posterior. Null labels are ignored. With no training data, every text
    scores close to 0.
    """
    labels = stage(binary_labels(labels, "toxic"))
    lexicons = {name: Lexicon.of_words(words) for name, words in word_lists.items()}
    mined_lexicons = mine_lexicons(
        stage(sample_labelled(docs, labels, max_labelled)), lexicons.values()
    )
    lfs = LabelingFunctions(lexicons | mined_lexicons, patterns)
    label_model = _fit_to_votes(docs, labels, lfs)

    def build_examples(texts: pa.Array) -> list:
        votes, features = _extract_votes_and_features(texts, lfs)
        return [*features.to_arrow(), label_model.posterior(votes)]

    sample = sample_texts(docs, docs.select("doc_id"), max_training)
    training = annotate(
        sample,
        build_examples,
        FEATURE_SCHEMA.append(pa.field("posterior", pa.float64())),
    )
    training = stage(training.drop("text"))
    num_entries = training.agg(F.sum(F.size("columns"))).first()[0] or 0
    training = training.filter(
        deterministic_rand("entries") * num_entries < max_entries
    ).join(labels, "doc_id", "left")
    training = (
        training.withColumn("posterior", F.coalesce("label", "posterior"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = NUM_WORD_FEATURES + len(lfs.names())
    weights = fit_logistic(
        SparseRows.from_arrow(training),
        num_features,
        training["posterior"].to_numpy(),
        penalty=0.3,
    )
    if not len(training):
        weights[-1] = -10
    return ToxicityModel(lfs, label_model, weights)
