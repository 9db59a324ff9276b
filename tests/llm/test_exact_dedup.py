import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.llm import exact_dedup
from tallycast.llm.patricia import PatriciaTrie
from tests.llm.corpora import make_df, edge_case_rows, generate_text

STRINGS = st.lists(st.text("ab\x00", max_size=9).map(str.encode), max_size=60)


def reference_groups(rows):
    normalized = [
        (row[0], re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""))
        for row in rows
        if row[0] is not None
    ]
    ids = defaultdict(list)
    for doc_id, text in normalized:
        ids[text].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids[text]),
            len(ids[text]),
            doc_id == min(ids[text]),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in normalized
    )


@given(STRINGS)
def test_trie_terminal_stores_min_id_and_count(strings):
    trie = PatriciaTrie()
    for doc_id, string in reversed(list(enumerate(strings))):
        assert trie.insert(string, doc_id)
    actual = [(text, terminal.owner, terminal.copies) for text, terminal in trie]
    assert sorted(actual) == sorted(
        (text, strings.index(text), strings.count(text)) for text in set(strings)
    )


@given(STRINGS, st.integers(0, 5000))
def test_spilled_subtree_is_fully_emitted_and_rejects_inserts(strings, keep_bytes):
    trie = PatriciaTrie()
    for string in strings:
        trie.insert(string, 0)
    spilled = [text for text, _ in trie.spill(keep_bytes)]
    retained = [text for text, _ in trie]
    assert sorted(spilled + retained) == sorted(set(strings))
    assert bool(retained) == bool(strings)
    assert all(trie.insert(text, 1) for text in retained) and not any(
        trie.insert(text, 1) for text in spilled
    )


def test_nested_prefixes_do_not_hit_recursion_limit():
    trie = PatriciaTrie()
    for length in range(1500, 0, -1):
        trie.insert(b"a" * length, length)
    assert sum(1 for _ in trie) == 1500


@pytest.mark.parametrize("trie_bytes", [exact_dedup.TRIE_BYTES, 150_000])
def test_groups_match_reference_with_and_without_spilling(spark, trie_bytes):
    duplicates = [
        (1000 + i, generate_text(i % 400, 60).replace(" ", " \n\t"[: 1 + i % 3]))
        for i in range(900)
    ]
    rows = [
        *edge_case_rows(),
        *duplicates,
        (50, "lead and trail"),
        (51, "\n\nlead\r\nand  trail\t"),
        (52, "ONE"),
    ]
    groups_df = exact_dedup.find_duplicate_groups(
        make_df(spark, rows), trie_bytes=trie_bytes
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_address", lambda text: (0, 0))
    rows = [(doc_id, "abc"[doc_id % 3]) for doc_id in range(30)]
    assert sorted(
        map(tuple, exact_dedup.find_duplicate_groups(make_df(spark, rows)).collect())
    ) == reference_groups(rows)


def test_local_dedup_emits_repeated_text_once():
    batch = pa.record_batch({"doc_id": range(1000), "text": ["the same"] * 1000})
    output = pa.Table.from_batches(
        exact_dedup._deduplicate_locally(
            iter([batch]), exact_dedup.squeeze_blanks, 1 << 20
        )
    )
    assert (len(output), output["text"].null_count) == (1000, 999)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    rows = [
        (2, "a b"),
        (1, "a\nb"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(make_df(spark, rows))
    assert sorted((row.doc_id or 0, row.text) for row in deduped_df.collect()) == [
        (0, "c"),
        (1, "a\nb"),
        (3, "c"),
        (4, None),
    ]
