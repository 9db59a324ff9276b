"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear SVMs on hashed character n-grams. Families are classified one-vs-rest, so the model grows only
linearly with their number. Languages within a family are classified one-vs-one: each SVM is trained on just two
languages, so its weights focus on the features that distinguish closely related ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.batches import annotate
from tallycast.llm.documents import sample_texts
from tallycast.llm.linear import FEATURE_SCHEMA, SparseRows, fit_svm, sigmoid
from tallycast.llm.texts import CHARACTER_FLAGS, LETTER, code_points
from tallycast.placement import stage

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_STEEPNESS = (
    4  # A text exactly on the margin of its closest decision boundary scores 0.98.
)


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed within-word 1- to 3-grams.

    A text without letters gets all zeros.
    """
    chars = code_points(pc.utf8_lower(pc.utf8_replace_slice(texts, 0, 0, " ")))
    letters = chars.values * (CHARACTER_FLAGS.take(chars.values) & LETTER)
    second = np.roll(letters, -1)
    third = np.roll(letters, -2) * (second > 0)
    is_ngram_start = (letters | second) > 0
    row_offsets = np.repeat(
        np.arange(len(texts)) * _NUM_FEATURES, chars.count(is_ngram_start)
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    hashes = np.uint32(1)
    for next_chars in (letters, second, third):
        hashes = (hashes + next_chars[is_ngram_start]) * np.uint32(0x9E3779B1)
        counts += np.bincount(
            row_offsets + (hashes >> (32 - _FEATURE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(-1, _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_ngram_profiles(texts: pa.Array) -> list[pa.Array]:
    profiles = _ngram_profiles(texts)
    rows, columns = np.nonzero(profiles)
    return SparseRows(rows, columns, profiles[rows, columns], len(texts)).to_arrow()


@dataclass(frozen=True)
class OneVsRestClassifier:
    """One linear SVM per class in ``players``, trained against all other classes."""

    players: Sequence[str]
    machines: np.ndarray

    def play(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the largest margin, with a confidence based on the gap to the second largest."""
        margins = profiles @ self.machines[:, :-1].T + self.machines[:, -1]
        second_best, best = np.sort(np.insert(margins, 0, -np.inf, axis=1))[:, -2:].T
        return np.array(self.players, object)[margins.argmax(axis=1)], sigmoid(
            _STEEPNESS * (best - second_best) / 2
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per class pair in ``players``, in ``combinations`` order. A positive margin favors the first."""

    players: Sequence[str]
    machines: np.ndarray

    def play(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the most pairwise votes. Its smallest margin sets the confidence and breaks ties."""
        first, second = np.triu_indices(len(self.players), 1)
        margins = np.full((len(profiles), len(self.players), len(self.players)), np.inf)
        margins[:, first, second] = (
            profiles @ self.machines[:, :-1].T + self.machines[:, -1]
        )
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(_STEEPNESS * margins.min(axis=2))
        predicted = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.players, object)[predicted],
            confidence[np.arange(len(profiles)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest family classifier, plus a one-vs-one language classifier for each family."""

    families: OneVsRestClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (a confidence from 0 to 1) without a shuffle.

        Null texts and texts without letters get ``und``, a null family and a score of 0, as do all texts if the
        model had no training data. Exact ties go to the name that sorts first.
        """
        schema = pa.schema(
            {
                "lang_pred": pa.string(),
                "lang_family": pa.string(),
                "lang_score": pa.float64(),
            }
        )
        return annotate(docs, self._predictions, schema)

    def _predictions(self, texts: pa.Array) -> list[np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None)
        profiles = _ngram_profiles(texts)
        scores = np.zeros(len(texts))
        if self.within:
            has_letters = profiles.any(axis=1)
            families[has_letters], scores[has_letters] = self.families.play(
                profiles[has_letters]
            )
        for family, classifier in self.within.items():
            in_family = families == family
            languages[in_family], confidence = classifier.play(profiles[in_family])
            scores[in_family] *= confidence
        return [languages, families, scores]


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("doc_id", "ascending"), ("sign", "ascending")])
    weights = fit_svm(
        SparseRows.from_arrow(examples),
        _NUM_FEATURES,
        examples["sign"].to_numpy(),
        penalty=1.0,
    )
    return pa.table({"contest": examples["contest"][:1], "machine": [weights]})


def _fit_binary_classifiers(
    examples: DataFrame, problems: Sequence[tuple[list[str], list[str]]], per_class: int
) -> np.ndarray:
    """Fit one SVM per (positive, negative) pair of language lists, each in one task on ``per_class`` texts a class."""
    quota_rows = [
        (problem_id, language, sign, max(1, per_class // len(languages)))
        for problem_id, problem in enumerate(problems)
        for sign, languages in zip((1, -1), problem)
        for language in languages
    ]
    quotas_df = examples.sparkSession.createDataFrame(
        quota_rows, "contest int, lang string, sign int, quota int"
    )
    ranked_df = examples.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))),
    )
    training_df = ranked_df.join(F.broadcast(quotas_df), "lang").filter("rank <= quota")
    # Partition by id, since hash partitioning would give some tasks several fits and others none.
    partitioned_df = training_df.repartitionById(max(1, len(problems)), "contest")
    weights_df = partitioned_df.groupBy("contest").applyInArrow(
        _fit_binary_classifier, "contest int, machine array<double>"
    )
    return (
        pc.list_flatten(weights_df.toArrow().sort_by("contest")["machine"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES + 1)
    )


def train_language_id(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = 1_500,
    max_languages: int = 200,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``per_language`` documents per language.

    Rows with no id, no language or no letters are ignored, and duplicate rows count once. To bound the model size,
    raises ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    sample_df = annotate(
        sample_texts(docs, labels_df, per_language, per="lang"),
        _sparse_ngram_profiles,
        FEATURE_SCHEMA,
    )
    examples = stage(sample_df.drop("text").filter(F.size("columns") > 0))
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} different values"
        )

    family_by_lang = {
        language: family for family, members in families.items() for language in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for family, language in sorted(
        (family_by_lang.get(language, language), language) for language in languages
    ):
        langs_by_family.setdefault(family, []).append(language)
    problem_sets = [
        [
            (group, [other for other in languages if other not in group])
            for group in langs_by_family.values()
        ],
        *(
            [([first], [second]) for first, second in combinations(group, 2)]
            for group in langs_by_family.values()
        ),
    ]
    all_weights = _fit_binary_classifiers(
        examples,
        [problem for problems in problem_sets for problem in problems],
        per_language,
    )
    family_weights, *lang_weights = np.split(
        all_weights,
        np.cumsum([len(problems) for problems in problem_sets[:-1]], dtype=int),
    )
    lang_classifiers = {
        family: OneVsOneClassifier(group, weights)
        for (family, group), weights in zip(langs_by_family.items(), lang_weights)
    }
    return LanguageModel(
        OneVsRestClassifier(list(langs_by_family), family_weights), lang_classifiers
    )
