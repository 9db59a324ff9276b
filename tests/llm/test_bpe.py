import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm import bpe
from tallycast.llm.pretokenize import split_pieces
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, edge_case_rows

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("''  \n\tstmdrevlSa1²!é你\xa0\x1c ", max_size=24), min_size=1, max_size=6
)


@settings(max_examples=1500, deadline=None)
@given(EDGE_CASE_TEXT_LISTS)
def test_split_pieces_matches_regex(texts):
    pieces, text_offsets = split_pieces(pa.array(texts))
    for text, start, end in zip(texts, text_offsets, text_offsets[1:]):
        actual = [pieces[i].tobytes().decode() for i in range(start, end)]
        assert actual == regex.findall(SPLIT_PATTERN, text)


def test_token_ids_match_reference_for_unicode_and_long_pieces(
    vocabulary, expected_ids
):
    rng = random.Random(0)
    code_points = [cp for cp in range(0x32400) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"a{chr(cp)}'s" for cp in code_points[start::50])
        for start in range(0, 50, 3)
    ]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        " " * 5000 + "x",
        "'s" * 3000,
        "".join(rng.choices("the", k=20_000)),
    ]
    ids = bpe.encode_texts(pa.array(texts), vocabulary.ranks, {})
    assert [ids[i].tolist() for i in range(len(texts))] == list(
        map(expected_ids, texts)
    )


def test_cache_is_bounded_and_does_not_affect_output(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    cache = {}
    text = "one two three four five six seven eight two nine <|endoftext|>"
    for _ in range(2):
        assert bpe.encode_texts(pa.array([text]), vocabulary.ranks, cache)[
            0
        ].tolist() == expected_ids(text)
        assert 0 < len(cache) <= 5


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    docs = make_df(spark, edge_case_rows()).withColumn("token_ids", F.lit("clash"))
    encoded = bpe.encode(docs, vocabulary, round_trip=True)
    encoded = encoded.withColumn(
        "decoded_apart", bpe.decode("token_ids", vocabulary)
    ).toArrow()
    assert len(encoded) == len(edge_case_rows())
    for row in encoded.to_pylist():
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"] == row["decoded_apart"] == (row["text"] or "").encode()


def test_decode_span_from_offsets_matches_vocabulary_decode(spark, vocabulary):
    encoded = bpe.encode(
        make_df(spark, [(1, "Grüße, 世界! It's fine."), (2, "second text"), (3, None)]),
        vocabulary,
    )
    spans = encoded.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("token_ids")))
    )
    start = F.col("start")
    decoded = spans.select(
        bpe.decode_span(start, start + 2),
        bpe.decode(F.slice("token_ids", start + 1, 2), vocabulary),
    )
    assert all(by_offsets == by_ids for by_offsets, by_ids in decoded.collect())


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, expected_ids):
    invalid_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )  # Intentionally invalid UTF-8.
    assert bpe.encode(invalid_df, vocabulary).select("token_ids").first()[
        0
    ] == expected_ids("a�b")


def test_unknown_ids_decode_to_null(vocabulary):
    token_ids = pa.array(
        [[vocabulary.ranks[b"a"]], [], None, [-1], [10**6], [5, None]],
        pa.list_(pa.int32()),
    )
    assert bpe.decode_ids(token_ids, vocabulary.tokens()).to_pylist() == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary("partial", {b"a": 0})
