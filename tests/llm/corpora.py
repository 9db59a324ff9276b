"""Small test corpora. All texts are synthetic, including the toxic and corrupted samples."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly",
    "de": "en er ch ein sch ung keit ber ge ver ü ß",
    "nl": "en er ij aa oe sch ge ver heid je uu z",
    "fr": "é è eau eux que ment oi ai ç tion le ê",
    "es": "ción ñ ll rr os as mente ado ue ó í que",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    " lead and trail ",
    "nul\x00inside and\x1cseparator\x85next\xa0line",
    "ÄÖÜ İstanbul ǅ ß 你好，世界 🙂🙂 é",
    "1234 5678 90",
    "x" * 70_000,
    "again " * 5_000,
]


def generate_text(seed, num_words, lang="en"):
    """Generate space-separated pseudo-words from the syllables of a language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def sentences(seed, lines, lang="en"):
    """Generate one sentence per line, each capitalized and ending in a full stop."""
    rng = random.Random(seed)
    return "\n".join(
        generate_text(rng.random(), rng.randint(8, 40), lang).capitalize() + "."
        for _ in range(lines)
    )


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, filling missing trailing fields with null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def labels(spark, label_col, rows):
    return make_df(
        spark, rows, pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    )


def edge_case_rows():
    """Return rows with nulls in every column, empty and long texts, a duplicate row, a duplicate ID and extreme IDs."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (100, sentences(1, 3), None, "web"),
        (101, sentences(2, 3, "de"), "de", None),
        (102, sentences(3, 3), "en", "web"),
        (102, sentences(3, 3), "en", "web"),
        (103, sentences(4, 3), "en", "web"),
        (103, sentences(5, 3), "en", "web"),
        (104, sentences(6, 8_000), "en", "web"),
        (None, sentences(7, 3), "en", "web"),
        (-(2**63), sentences(8, 3), "en", "web"),
        (2**63 - 1, sentences(8, 3), "en", "web"),
    ]


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``doc_id``. Values are tuples, or scalars for a single column."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
