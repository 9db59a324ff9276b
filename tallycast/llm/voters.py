"""Cheap, noisy labeling functions for toxicity: predefined lexicons, lexicons mined from labels, and regexes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, map_text, map_batches, chunk_text_batches
from tallycast.llm.ragged import Ragged, mix64, ngram_hashes, run_offsets
from tallycast.llm.texts import Words
from tallycast.placement import materialize

# Abusive words in English, German, French and Spanish.
WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk fool clown scum stupid dumb "
    "dummkopf trottel vollidiot depp abruti crétin débile imbécile idiota imbécil estúpido",
    "contempt": "pathetic worthless disgusting trash garbage filth vermin vile useless "
    "abschaum erbärmlich widerlich minable ordure pourriture basura escoria asqueroso",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch "
    "scheiße arschloch wichser merde putain connard salope mierda cabrón gilipollas",
    "violence": "kill murder strangle stab lynch exterminate umbringen abstechen tuer égorger matar degollar",
}

# Patterns use RE2 syntax, which guarantees linear-time matching on any input.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)(?: such| so| just)?(?: an?)? (?:\w+ )?(?:idiot|moron|loser|stupid|dumb)\b",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll| am going to| are going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|go die|kill yourself|nobody likes you|screw you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!]ot|m0r0n)",
}

STEM_LENGTH = 5
DENSITY_THRESHOLD = 1 / 100

_LEXICON_VOTES = ("any", "several", "dense")
_NUM_MINHASHES = 4
_TEXT_INDEX_BITS = 20
_ALL_TEXTS_SENTINEL = (
    -1
)  # Sorts before every real term and holds the counts for the whole sample.


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes so that each can be packed into 64 bits with a text index."""
    return hashes & ((1 << (63 - _TEXT_INDEX_BITS)) - 1)


@dataclass(frozen=True)
class Bag:
    """A bag of words for each text in a batch: distinct ``terms``, their ``counts``, and text ``lengths`` in words."""

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Ragged, lengths: np.ndarray) -> "Bag":
        keys = np.sort(
            words.owners() << (63 - _TEXT_INDEX_BITS) | _truncate_hashes(words.values)
        )
        runs = run_offsets(keys)
        return cls(
            keys[runs[:-1]] >> (63 - _TEXT_INDEX_BITS),
            _truncate_hashes(keys[runs[:-1]]),
            np.diff(runs),
            lengths,
        )


def extract_words_and_stems(texts: pa.Array) -> tuple[Bag, Bag]:
    """Return word and stem bags. Only words longer than ``STEM_LENGTH`` are stemmed, to avoid double counting."""
    tokens = Words.plain(texts)
    words = tokens.hashes()
    prefixes = tokens.hashes(STEM_LENGTH)
    has_suffix = tokens.ends - tokens.starts > STEM_LENGTH
    stems = Ragged.of_sizes(prefixes.values[has_suffix], prefixes.count(has_suffix))
    return Bag.of(words, words.sizes()), Bag.of(stems, words.sizes())


@dataclass(frozen=True)
class Lexicon:
    """A set of hashed words or stems (word prefixes)."""

    terms: np.ndarray
    of_stems: bool = False

    @classmethod
    def of_words(cls, words: str) -> "Lexicon":
        return cls(_truncate_hashes(Words.plain(pa.array([words])).hashes().values))


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per pattern and three per lexicon: any match, several distinct matches, high density."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def names(self) -> list[str]:
        return [
            *(f"{name}:{vote}" for name in self.lexicons for vote in _LEXICON_VOTES),
            *self.patterns,
        ]

    def strengths(self, texts: pa.Array, words: Bag, stems: Bag) -> np.ndarray:
        """Return each labeling function's signal per text, relative to its threshold. It fires at 1 or above."""
        columns = []
        for lexicon in self.lexicons.values():
            bag = stems if lexicon.of_stems else words
            matches = np.flatnonzero(
                pc.is_in(bag.terms, pa.array(lexicon.terms)).to_numpy(
                    zero_copy_only=False
                )
            )
            num_terms = np.bincount(bag.owners[matches], minlength=len(texts))
            num_hits = np.bincount(bag.owners[matches], bag.counts[matches], len(texts))
            columns += [
                num_terms >= 1,
                num_terms >= 2,
                num_hits / np.maximum(DENSITY_THRESHOLD * bag.lengths, 2),
            ]
        for pattern in self.patterns.values():
            columns.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.stack(columns, axis=1, dtype=float)


def _minhash_signatures(texts: pa.Array) -> list[list]:
    shingles = ngram_hashes(Words.plain(texts).hashes(), 3)
    hashes = Ragged(
        np.stack(
            [mix64(shingles.values + seed) for seed in range(_NUM_MINHASHES)], axis=1
        ),
        shingles.offsets,
    )
    return [
        [
            hashes[i].min(axis=0).tolist() if size else []
            for i, size in enumerate(hashes.sizes())
        ]
    ]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash with a lower ``doc_id``, so that duplicates do not inflate term counts."""
    minhash_col = map_text(
        _minhash_signatures, pa.schema({"signatures": pa.list_(pa.int64())})
    )
    signatures = sample.select("doc_id", minhash_col.alias("signed"))
    signatures = signatures.select(
        "doc_id", F.explode("signed.signatures").alias("signature")
    )
    with_min_id = signatures.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("signature"))
    )
    duplicate_ids = materialize(
        with_min_id.filter("earliest < doc_id").select("doc_id")
    )
    return sample.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


_TERM_COUNT_SCHEMA = pa.schema(
    {
        "of_stems": pa.bool_(),
        "term": pa.int64(),
        "texts": pa.int64(),
        "toxic": pa.int64(),
    }
)


def _count_terms(batches: Batches, listed: np.ndarray) -> Batches:
    for chunk in chunk_text_batches(batches):
        (words, stems), labels = (
            extract_words_and_stems(chunk["text"]),
            chunk["label"].to_numpy(),
        )
        use_for_stems = (labels == 0) | ~np.isin(
            np.arange(len(chunk)), words.owners[np.isin(words.terms, listed)]
        )
        # Long texts contain most stems at least once, so only count a stem in texts where it is frequent.
        is_frequent = (
            stems.counts
            >= np.maximum(DENSITY_THRESHOLD / 2 * stems.lengths, 2)[stems.owners]
        )
        for is_stem, bag, term_mask, text_labels in (
            (False, words, slice(None), labels),
            (
                True,
                stems,
                is_frequent & use_for_stems[stems.owners],
                labels[use_for_stems],
            ),
        ):
            occurrences = np.append(
                bag.terms[term_mask], np.full(len(text_labels), _ALL_TEXTS_SENTINEL)
            )
            terms, inverse, num_texts = np.unique(
                occurrences, return_inverse=True, return_counts=True
            )
            num_toxic = np.bincount(
                inverse, np.append(labels[bag.owners[term_mask]], text_labels)
            ).astype(np.int64)
            yield pa.record_batch(
                [np.full(len(terms), is_stem), terms, num_texts, num_toxic],
                schema=_TERM_COUNT_SCHEMA,
            )


def mine_lexicons(
    sample: DataFrame, seed_lexicons: Iterable[Lexicon] = (), max_terms: int = 5_000
) -> dict[str, Lexicon]:
    """Mine lexicons of words and stems that indicate toxicity from a materialized, bounded, labelled sample.

    Each term is scored by the log-likelihood ratio of its toxic rate against the sample's base rate. A term is
    *certain* if no term of its type (word or stem) is expected to reach its score by chance, and *likely* at two
    thirds of that threshold. The top ``max_terms`` are kept. Toxic texts that contain a word from ``seed_lexicons`` are
    excluded from the stem counts, so a few texts are enough to identify a stem in a language those lexicons lack.
    """
    seed_terms = np.array(
        [term for lexicon in seed_lexicons for term in lexicon.terms], np.int64
    )
    sample = _drop_near_duplicates(sample).select("text", "label")
    counts = map_batches(
        sample, partial(_count_terms, listed=seed_terms), _TERM_COUNT_SCHEMA
    ).groupBy("of_stems", "term")
    counts = materialize(
        counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).filter(
            "texts > 1"
        )
    )
    smoothed = (F.col("toxic") + 1) / (F.col("texts") + 2)
    base_rates = counts.groupBy("of_stems").agg(
        F.min_by(smoothed, "term").alias("base"), F.count("*").alias("tried")
    )
    scored = counts.filter(F.col("term") != _ALL_TEXTS_SENTINEL).join(
        F.broadcast(base_rates), "of_stems"
    )
    rate = F.col("toxic") / F.col("texts")
    base = F.col("base")
    kl_divergence = rate * F.log(rate / base) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base)), F.lit(0.0)
    )
    scored = scored.withColumn(
        "evidence", F.col("texts") * kl_divergence / F.log1p("tried")
    )
    candidates = scored.filter((rate >= (1 + base) / 2) & (F.col("evidence") >= 2 / 3))
    top = (
        candidates.orderBy(F.desc("evidence"), "term", "of_stems")
        .limit(max_terms)
        .toArrow()
    )
    terms = top["term"].to_numpy()
    is_stem = top["of_stems"].to_numpy()
    is_certain = top["evidence"].to_numpy() >= 1
    return {
        "certain_words": Lexicon(terms[~is_stem & is_certain]),
        "likely_words": Lexicon(terms[~is_stem]),
        "stems": Lexicon(terms[is_stem], of_stems=True),
    }
