import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm.documents import sample_texts
from tallycast.llm.language import OneVsOneClassifier, train_language_id
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    make_df,
    edge_case_rows,
    generate_text,
)


def make_corpus(doc_ids, languages=tuple(SYLLABLES)):
    doc_languages = ((doc_id, languages[doc_id % len(languages)]) for doc_id in doc_ids)
    return [
        (doc_id, generate_text(doc_id, 8 + doc_id % 40, lang), lang)
        for doc_id, lang in doc_languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    unlisted_lang_rows = [(1000 + i, "αβγ δεζ ηθι"[i % 3 :], "el") for i in range(30)]
    return train_language_id(
        make_df(
            spark,
            [
                *make_corpus(range(400)),
                *unlisted_lang_rows,
                (2000, "123", "xx"),
                (2001, "text", None),
            ],
        )
    )


def test_trains_family_classifier_and_one_vs_one_within_families(model):
    assert {
        family: (classifier.players, len(classifier.machines))
        for family, classifier in model.within.items()
    } == {
        "el": (["el"], 0),
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "fr"], 1),
    }
    assert len(model.families.machines) == 3


def test_predicts_language_of_held_out_documents_from_text_only(spark, model):
    rows = make_corpus(range(400, 900))
    predicted = collect_by_id(
        model.predict(make_df(spark, rows).drop("lang", "source")), "lang_pred"
    )
    assert np.mean([predicted[doc_id] == lang for doc_id, _, lang in rows]) >= 0.99


def test_model_size_is_linear_in_family_count(spark):
    def make_text(doc_id):
        # Generate words in one of 20 synthetic languages.
        syllables = [
            "".join(
                random.Random(doc_id % 20 * 12 + n).sample(string.ascii_lowercase, 2)
            )
            for n in range(12)
        ]
        rng = random.Random(doc_id)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(20))

    rows = [(doc_id, make_text(doc_id), f"x{doc_id % 20}") for doc_id in range(800)]
    model = train_language_id(make_df(spark, rows[:400]))
    assert len(model.families.machines) == 20
    predicted = collect_by_id(model.predict(make_df(spark, rows[400:])), "lang_pred")
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, _, lang in rows[400:]]) >= 0.99
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(0, 2_000, 'fr')} {generate_text(1, 30_000, 'de')}"
    assert model.predict(make_df(spark, [(1, text)])).select(
        "lang_family", "lang_pred"
    ).first() == ("germanic", "de")


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_df(spark, edge_case_rows()).withColumn("lang_pred", F.lit(0))
    predicted = collect_by_id(model.predict(docs), "lang_pred", "lang_score")
    assert {doc_id for doc_id, (lang, _) in predicted.items() if lang == "und"} == {
        0,
        1,
        2,
        8,
    }
    assert all(0 <= score <= 1 for _, score in predicted.values())


def test_single_language_model_always_predicts_that_language(spark):
    docs = make_df(spark, make_corpus(range(6), ["fr"]))
    assert set(
        collect_by_id(
            train_language_id(docs).predict(docs), "lang_pred", "lang_score"
        ).values()
    ) == {("fr", 1.0)}


def test_tie_resolves_to_first_label():
    predicted, confidence = OneVsOneClassifier(["de", "nl"], np.zeros((1, 3))).play(
        np.ones((1, 2))
    )
    assert (predicted[0], confidence[0]) == ("de", 0.5)


def test_sample_is_capped_per_language_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, "text", "rare" if doc_id < 3 else "common") for doc_id in range(500)
    ]
    input_dfs = (make_df(spark, rows, partitions=partitions) for partitions in (1, 5))
    first, second = (
        collect_by_id(
            sample_texts(docs, docs.select("doc_id", "lang"), 20, "lang"), "lang"
        )
        for docs in input_dfs
    )
    assert first == second and sorted(first.values()) == ["common"] * 20 + ["rare"] * 3
