import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    score_contamination,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.llm.corpora import collect_by_id, make_df, edge_case_rows, generate_text

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
WORDS = st.lists(st.integers(0, 3), max_size=14)


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] + GAP,
                scores[row, column - 1] + GAP,
            )
    return scores.max()


def embed_in_filler_text(seed, words):
    return f"{generate_text(seed, 100)}\n{' '.join(words)}\n{generate_text(seed + 0.5, 100)}"


@given(WORDS, WORDS)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark):
    item = generate_text("item", 40, "de").split()
    copies = {
        1001: item,
        1002: [f"{word.title()}," for word in item if word[0] != "ß"],
        1003: ["other" if i % 4 == 3 else word for i, word in enumerate(item)],
        1004: item[:10] + item[14:25] + ["some", "new", "words"] + item[25:],
        1005: item[22:] + item[:22],
    }
    clean = {2001: item[:9], 2002: sorted(item)}
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, embed_in_filler_text(doc_id, words))
            for doc_id, words in (copies | clean).items()
        ),
    ]
    items = [(8, " ".join(item)), (7, "  ".join(item)), (9, None), (10, "")]
    items += [(11, "lead and trail"), (None, generate_text(9, 30))]

    results = score_contamination(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()

    assert len(results) == len(rows) - 1
    leaks = {
        row.doc_id: (row.item_id, row.n_items) for row in results if row.contaminated
    }
    assert leaks == dict.fromkeys(copies, (7, 1))
    similarity = {row.doc_id: row.similarity for row in results}
    assert (
        similarity[1001]
        == 1
        > similarity[1004]
        > similarity[1003]
        > similarity[2001]
        == 0
    )


def test_finds_item_leaked_into_many_documents(spark):
    item = generate_text("item", 20, "fr").split()
    edited = ["other" if i % 6 == 5 else word for i, word in enumerate(item)]
    rows = [
        (doc_id, embed_in_filler_text(doc_id, [item, edited, []][doc_id % 3]))
        for doc_id in range(90)
    ]
    leaks = find_leaks(
        make_df(spark, rows), make_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert collect_by_id(leaks, "start", "end") == {
        doc_id: (100, 120) for doc_id in range(90) if doc_id % 3 < 2
    }


def test_shared_template_is_not_contamination(spark):
    template = "which of the following statements is true".split()
    items = [
        (item_id, " ".join([*template, generate_text(item_id, 25, "es")]))
        for item_id in range(30)
    ]
    rows = [
        (doc_id, embed_in_filler_text(doc_id, template)) for doc_id in range(20)
    ] + [(99, items[4][1]), (None, "no id")]
    docs = make_df(spark, rows).withColumn("item", F.lit("mine"))
    clean_df = drop_contaminated(docs, make_df(spark, items, BENCHMARK_SCHEMA))
    assert collect_by_id(clean_df, "item") == dict.fromkeys([*range(20), None], "mine")


def test_distinguishes_frequent_items_that_differ_by_one_word(spark):
    question = "what is the name of the capital city of".split()
    items = {item_id: [*question, f"land{item_id}"] for item_id in range(30)} | {
        30: ["echo"] * 12
    }
    rows = [
        (doc_id, embed_in_filler_text(doc_id, items[doc_id % 31]))
        for doc_id in range(31 * 7)
    ] + [(999, embed_in_filler_text(999, question))]
    benchmark = make_df(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        BENCHMARK_SCHEMA,
    )
    flagged_df = score_contamination(make_df(spark, rows), benchmark).filter(
        "contaminated"
    )
    assert collect_by_id(flagged_df, "item_id", "similarity") == {
        doc_id: (doc_id % 31, 1) for doc_id in range(31 * 7)
    }
