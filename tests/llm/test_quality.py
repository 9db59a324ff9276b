from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm.crf import forward_backward
from tallycast.llm.quality import train_quality
from tallycast.llm.ragged import Ragged
from tests.llm.corpora import collect_by_id, make_df, labels, edge_case_rows, sentences

# Word-level transforms that produce synthetic low-quality text.
JUNK_TRANSFORMS = [
    lambda word: f"{word} |",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} {word} {word} {word}",
]


def junk(seed, lines):
    return "\n".join(
        " ".join(map(JUNK_TRANSFORMS[seed % 3], line.split()))
        for line in sentences(seed, lines).split("\n")
    )


def make_corpus(doc_ids):
    return [
        (doc_id, (sentences if doc_id % 4 else junk)(doc_id, 1 + doc_id % 7))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    return train_quality(
        make_df(spark, make_corpus(range(300))),
        labels(spark, "quality", [*label_rows, (7, None), (999, 1)]),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = Ragged.of_sizes(rng.normal(0, 2, 15), [1, 0, 9, 5])
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for sequence in (emissions[0], emissions[2], emissions[3]):
        labellings = np.array(list(product([0, 1], repeat=len(sequence))))
        weights = np.exp(
            labellings @ sequence
            + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ labellings / weights.sum())
        np.add.at(
            transition_counts,
            (labellings[:, :-1], labellings[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        forward_backward(emissions, transitions),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_forward_backward_is_stable_on_long_sequence_with_extreme_emissions():
    emissions = np.tile([1e4, -1e4], 5000)
    marginals, _, _ = forward_backward(
        Ragged.of_sizes(emissions, [len(emissions)]), np.array([[3.0, -3], [-3, 3]])
    )
    assert marginals == pytest.approx((emissions > 0).astype(float))


def test_held_out_documents_are_classified(spark, model):
    scores = collect_by_id(
        model.score(make_df(spark, make_corpus(range(300, 500)))), "quality"
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores.items()]
        )
        >= 0.99
    )


def test_long_documents_do_not_dominate_training_sample(spark):
    long_text = sentences(0, 2_000)
    docs = make_df(
        spark,
        [
            *make_corpus(range(40)),
            *((doc_id, long_text) for doc_id in range(1001, 1081, 4)),
        ],
    )
    labels_df = docs.select("doc_id", (F.col("doc_id") % 4 > 0).alias("quality"))
    model = train_quality(docs, labels_df, max_lines=2_000)
    scores = collect_by_id(
        model.score(make_df(spark, make_corpus(range(300, 500)))), "quality"
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores.items()]
        )
        >= 0.99
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{sentences(1, 4)}\n\n  \n{junk(3, 3)}\r\n{sentences(2, 4)}\n"
    row = model.score(make_df(spark, [(1, text)])).first()
    assert [round(probability) for probability in row.line_quality] == [1] * 4 + [
        0
    ] * 3 + [1] * 4
    lengths = [len(line.strip()) for line in text.split("\n") if line.strip()]
    assert row.quality == pytest.approx(np.average(row.line_quality, weights=lengths))


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, model):
    rows = [
        (doc_id, f"{make_text(3, 3)}\nthe | end\n{make_text(6, 3)}")
        for doc_id, make_text in enumerate([junk, sentences])
    ]
    line_scores = collect_by_id(model.score(make_df(spark, rows)), "line_quality")
    assert line_scores[0][3] < line_scores[1][3]


def test_edge_case_rows_are_scored(spark, model):
    scored = model.score(
        make_df(spark, edge_case_rows()).withColumn("quality", F.lit("clash"))
    ).select("doc_id", "quality")
    rows = scored.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.quality <= 1 for row in rows
    )
    assert [dict(rows)[doc_id] for doc_id in (0, 1, 2)] == [0, 0, 0]
