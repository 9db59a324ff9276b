from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm.bpe import Vocabulary
from tallycast.llm.token_counts import (
    KEYS,
    TokenCountStore,
    count_tokens,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
)
from tallycast.sources.ledger import ConcurrentWriteError
from tests.llm.corpora import make_df, edge_case_rows

COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(KEYS, pa.string()) | {"n_tokens": pa.int64(), "n_bytes": pa.int64()}
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenCountStore(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, rows, COUNTS_SCHEMA)


def totals(store):
    return {tuple(row[:3]): tuple(row[3:]) for row in store.totals().collect()}


def test_edge_case_totals_match_reference_counts(
    spark, ledger, vocabulary, expected_ids
):
    docs = make_df(spark, edge_case_rows()).withColumns(
        {"n_tokens": F.lit("clash"), "n_docs": F.lit(9)}
    )
    other_vocabulary = Vocabulary.load("byte_bpe_multi_50k")
    ledger.commit(
        1,
        deltas_for_inserts(count_tokens(docs, vocabulary)),
        deltas_for_inserts(count_tokens(docs, other_vocabulary)),
    )

    expected = Counter()
    for _, text, lang, source in edge_case_rows():
        expected[source, lang, vocabulary.version] += len(expected_ids(text))
    assert {
        key: value[1]
        for key, value in totals(ledger).items()
        if key[2] == vocabulary.version
    } == expected
    grand_totals = ledger.rollup().filter("all_sources AND all_langs").collect()
    assert {row.tokenizer_version: row.n_docs for row in grand_totals} == dict.fromkeys(
        [vocabulary.version, other_vocabulary.version], len(edge_case_rows())
    )


def test_deltas_accumulate_and_zero_count_keys_are_dropped(ledger, counts):
    en_row = ("web", "en", "v1", 10, 40)
    de_row = ("web", "de", "v1", 5, 20)
    null_row = (None, None, "v1", None, 3)
    ledger.commit("load", deltas_for_inserts(counts(en_row, en_row, de_row, null_row)))
    ledger.commit(
        "edit",
        deltas_for_updates(counts(de_row), counts(("web", "en", "v1", 7, 25))),
        deltas_for_deletes(counts(en_row)),
    )
    ledger.commit("nothing", deltas_for_inserts(counts()))
    assert totals(ledger) == {
        ("web", "en", "v1"): (2, 17, 65),
        (None, None, "v1"): (1, 0, 3),
    }


def test_commit_is_idempotent_after_interruption(ledger, counts, stop_before_commit):
    batch = deltas_for_inserts(counts(("web", "en", "v1", 10, 40)))
    with stop_before_commit():
        ledger.commit("a/b*", batch)
    assert totals(ledger) == {}
    assert [ledger.commit(batch_id, batch) for batch_id in ("a/b*", 2, "a/b*", 2)] == [
        True,
        True,
        False,
        False,
    ]
    assert totals(ledger) == {("web", "en", "v1"): (2, 20, 80)}


def test_retry_after_write_conflict_preserves_both_batches(
    spark, ledger, counts, monkeypatch
):
    batch = deltas_for_inserts(counts(("web", "en", "v1", 10, 40)))
    new_version = ledger.new_version

    def new_version_after_concurrent_commit(label):
        TokenCountStore(spark, ledger.path).commit("other", batch)
        return new_version(label)

    monkeypatch.setattr(ledger, "new_version", new_version_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        ledger.commit("own", batch)
    assert ledger.commit("own", batch)
    assert totals(ledger) == {("web", "en", "v1"): (2, 20, 80)}


def test_deleting_unknown_key_raises_and_leaves_totals_unchanged(ledger, counts):
    ledger.commit(1, deltas_for_inserts(counts(("web", "en", "v1", 10, 40))))
    with pytest.raises(ValueError, match="not booked"):
        ledger.commit(2, deltas_for_deletes(counts(("web", "fr", "v1", 1, 1))))
    assert totals(ledger) == {("web", "en", "v1"): (1, 10, 40)}
