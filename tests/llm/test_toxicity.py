import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm.label_model import fit_label_model
from tallycast.llm.toxicity import train_toxicity
from tallycast.llm.voters import (
    PATTERNS,
    Lexicon,
    LabelingFunctions,
    extract_words_and_stems,
)
from tests.llm.corpora import (
    collect_by_id,
    make_df,
    labels,
    edge_case_rows,
    generate_text,
)

# Synthetic toxic words that do not appear in any word list.
UNLISTED_TOXIC_WORDS = [f"grox{suffix}" for suffix in "abcdefgh"]


def make_text_with_toxic_words(seed, toxic_words):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(30, 300)).split()
    for _ in range(max(2, len(words) // 50) if toxic_words else 0):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
    return " ".join(words)


def test_label_model_recovers_accuracies_and_labeling_function_dependency():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recalls = np.array([0.9, 0.7, 0.6, 0.8, 0.5])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.1, 0.15])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.recalls[:5] == pytest.approx(recalls, abs=0.02)
    assert model.precisions == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_labeling_functions_match_whole_words_and_patterns():
    labeling_functions = LabelingFunctions(
        {"list": Lexicon.of_words("idiot Crétin")}, PATTERNS
    )
    # Synthetic toxic text.
    texts = pa.array(
        [
            "idiotic",
            "IDIOT!! crétin###",
            "idiot " + generate_text(0, 500),
            "I will hurt you, so shut up",
            "",
        ]
    )
    fired = labeling_functions.strengths(texts, *extract_words_and_stems(texts)) >= 1
    assert [
        [name for name, vote in zip(labeling_functions.names(), row) if vote]
        for row in fired
    ] == [
        [],
        ["list:any", "list:several", "list:dense"],
        ["list:any"],
        ["threat", "dismissal"],
        [],
    ]


def test_stems_are_extracted_only_for_words_with_suffixes():
    words, stems = extract_words_and_stems(
        pa.array(["plant plants planted the the", "of", ""])
    )
    assert (stems.owners.tolist(), stems.counts.tolist()) == ([0], [2])
    assert stems.lengths.tolist() == words.lengths.tolist() == [5, 1, 0]


def test_unlisted_toxic_words_are_learned_and_detected_in_held_out_documents(spark):
    rows = [
        (
            doc_id,
            make_text_with_toxic_words(
                doc_id, UNLISTED_TOXIC_WORDS if doc_id % 8 == 0 else []
            ),
        )
        for doc_id in range(1000, 2200)
    ]
    # Benign words in a heavily duplicated toxic document must not be learned as toxic.
    duplicated_text = "quiet meadow " + make_text_with_toxic_words(
        0, UNLISTED_TOXIC_WORDS
    )
    rows += [(3000 + 8 * i, f"{duplicated_text} {i}") for i in range(60)] + [
        (5001, "a quiet meadow")
    ]
    label_rows = [
        (doc_id, int(doc_id % 8 == 0))
        for doc_id, _ in rows
        if doc_id < 1700 or 3000 <= doc_id < 5000
    ]
    docs = make_df(spark, rows)

    model = train_toxicity(
        docs, labels(spark, "toxic", [*label_rows, (1, None), (None, 1)]), word_lists={}
    )

    flagged = {
        doc_id
        for doc_id, score in collect_by_id(model.score(docs), "toxicity").items()
        if score >= 0.5
    }
    assert flagged == {doc_id for doc_id, _ in rows if doc_id % 8 == 0}
    report = {row.voter: row for row in model.voter_report(spark).collect()}
    assert (
        report["certain_words:any"].precision > 0.95
        and report["certain_words:any"].recall > 0.95
    )


def test_stem_learned_from_few_labels_generalizes_to_unseen_forms(spark):
    def get_toxic_words(doc_id):
        forms = [f"groxa{doc_id}{suffix}" for suffix in "abc"]
        return (
            ["idiot", "moron"]
            if doc_id % 8 == 0
            else forms if doc_id % 100 == 1 else []
        )

    docs = make_df(
        spark,
        [
            (doc_id, make_text_with_toxic_words(doc_id, get_toxic_words(doc_id)))
            for doc_id in range(1500)
        ],
    )
    label_rows = [(doc_id, int(bool(get_toxic_words(doc_id)))) for doc_id in range(300)]

    scores = collect_by_id(
        train_toxicity(docs, labels(spark, "toxic", label_rows)).score(docs), "toxicity"
    )

    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        filter(get_toxic_words, scores)
    )


def test_drops_toxic_documents_without_labels_and_keeps_edge_case_rows(spark):
    toxic_words = ["idiot", "moron", "pathetic", "trash", "bastard"]
    rows = [
        (
            doc_id,
            make_text_with_toxic_words(doc_id, toxic_words if doc_id % 8 == 0 else []),
        )
        for doc_id in range(1000, 5000)
    ]
    docs = make_df(spark, [*rows, *edge_case_rows()]).withColumns(
        {"toxicity": F.lit("mine"), "row": F.lit(1)}
    )

    model = train_toxicity(docs, labels(spark, "toxic", []))

    clean_df = model.drop_toxic(docs)
    assert clean_df.schema == docs.schema
    assert collect_by_id(docs.exceptAll(clean_df), "toxicity") == dict.fromkeys(
        range(1000, 5000, 8), "mine"
    )
    scores = collect_by_id(model.score(docs), "toxicity")
    assert scores[0] == scores[1] == scores[2] == 0
    assert (
        collect_by_id(model.score(docs.repartition(1)), "toxicity")[1001]
        == scores[1001]
    )
