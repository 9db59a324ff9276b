import random

import pytest

from tallycast.llm import parcels, substring_dedup
from tallycast.llm.ragged import Ragged, ngram_hashes
from tallycast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import collect_by_id, make_df, edge_case_rows, generate_text


def reference_dedup(rows, window):
    tokenized = [
        (row[0], (row[1] or "").encode().split()) for row in rows if row[0] is not None
    ]
    first_doc_by_ngram, results = {}, []
    for doc_id, words in sorted(tokenized):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), deduped_text.decode())
        )
    return sorted(results)


def assert_matches_reference_dedup(spark, rows, window, **options):
    deduped_df = remove_repeated_passages(make_df(spark, rows), window, **options).drop(
        "repeats"
    )
    assert sorted(map(tuple, deduped_df.collect())) == reference_dedup(rows, window)


def make_overlapping_documents(seed, num_docs):
    """Yield (doc_id, text) rows that mix random words with variable-length spans from a few shared passages."""
    rng = random.Random(seed)
    passages = [generate_text(i, 150).split() for i in range(4)]
    for doc_id in rng.sample(range(1000, 9000), num_docs):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(140)
            words += generate_text(rng.random(), rng.randint(0, 9)).split()
            words += rng.choice(passages)[
                start : start + rng.choice([7, 12, 13, 14, 20, 90])
            ]
        yield doc_id, rng.choice([" ", "\n", " \t"]).join(words)


def test_edge_case_rows_and_shared_passages_match_reference(spark):
    assert_matches_reference_dedup(
        spark,
        [
            *edge_case_rows(),
            (11, "again " * 13),
            (12, "again " * 12),
            *make_overlapping_documents(0, 150),
        ],
        13,
    )


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_reference_when_all_blocks_are_frequent(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(120)
    ]
    assert_matches_reference_dedup(spark, rows, window)


def test_matches_reference_when_bucket_count_exceeds_fan_out(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 2000)
    assert_matches_reference_dedup(
        spark, list(make_overlapping_documents(1, 80)), 13, bucket_entries=150
    )


def test_finds_full_repeat_span_at_every_alignment(spark):
    rows = []
    for offset in range(7):
        for length in (12, 13, 200):
            source_id = 1000 * length + 10 * offset
            passage = [f"w{length}.{offset}.{i}" for i in range(length)]
            rows += [
                (source_id, " ".join(["a"] * offset + passage + ["b"])),
                (source_id + 1, " ".join(["c", *passage, "d"])),
            ]
    repeats = collect_by_id(remove_repeated_passages(make_df(spark, rows)), "repeats")
    assert {
        doc_id: [tuple(span) for span in spans]
        for doc_id, spans in repeats.items()
        if spans
    } == {
        1000 * length
        + 10 * offset
        + 1: [(1, length, 1000 * length + 10 * offset, offset)]
        for offset in range(7)
        for length in (13, 200)
    }


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    def colliding_hashes(words, length):
        hashes = ngram_hashes(words, length)
        return Ragged(hashes.values * 0, hashes.offsets)

    monkeypatch.setattr(substring_dedup, "ngram_hashes", colliding_hashes)
    deduped_df = remove_repeated_passages(
        make_df(spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10)])
    )
    assert set(collect_by_id(deduped_df, "n_removed").values()) == {0}


def test_periodic_text_receives_each_source_page_once(spark, monkeypatch):
    original_extend = substring_dedup._extend

    def extend_with_page_limit(words, pages, window):
        if len(pages := list(pages)) > 2:
            raise MemoryError(f"{len(pages)} pages were sent")
        return original_extend(words, pages, window)

    monkeypatch.setattr(substring_dedup, "_extend", extend_with_page_limit)
    passage = f"{generate_text(0, 70)} "
    rows = [
        (1, "echo " * 20),
        (2, "echo " * 50_000 + "end"),
        (3, passage * 2),
        (4, "start " + passage * 500),
    ]
    assert_matches_reference_dedup(spark, rows, 13)


def test_copy_of_long_text_is_reported_as_single_repeat(spark):
    text = " ".join(f"w{i}" for i in range(400_000))
    deduped_df = remove_repeated_passages(
        make_df(spark, [(1, text), (2, f"preface {text}")])
    )
    assert collect_by_id(deduped_df, "n_removed", "repeats") == {
        1: (0, []),
        2: (400_000, [(1, 400_000, 1, 0)]),
    }
