"""Tests for the built-in queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallycast.llm import queries, queries_sql
from tallycast.placement import stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    edge_case_rows,
    generate_text,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
CONFLICTING_COLUMNS = "kept score label salt words row docs simhash toxicity n_tokens digest held_out rank a.b".split()
QUERIES = [
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.warc_round_trip,
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.exact_duplicates,
    corpus_pipeline.run,
]


def write_tables(folder, **rows):
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=edge_case_rows(),
        labels=[
            (0, 1, 0),
            (3, None, None),
            (None, 1, 1),
            (10, 0, 0),
            (102, 1, 0),
            (102, 1, 0),
            (777, 0, 1),
        ],
        benchmark=[
            (1, None),
            (None, ""),
            (2, edge_case_rows()[12][1]),
            (2, edge_case_rows()[12][1]),
        ],
        pages=[
            (1, None, None),
            (None, "u", "x" * 1000),
            *((page_id, "u", "x" * 1000) for page_id in (2, 3, 3)),
        ],
    )


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("blank"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_edge_case_and_empty_tables_produce_same_schema(
    spark, query, odd_dir, blank_dir
):
    with ThreadPoolExecutor() as pool:
        edge_case, empty = pool.map(
            lambda folder: query(spark, folder).toArrow(), [odd_dir, blank_dir]
        )
    assert len(edge_case) > 0 == len(empty)
    assert (edge_case.schema.names, edge_case.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "repeated_passages", "warc_round_trip"]
)
def test_queries_match_reference_sql(spark, name, sample_dir, odd_dir):
    for folder in (sample_dir, odd_dir):
        with duckdb.connect() as connection:
            for table, schema in TABLE_SCHEMAS.items():
                connection.read_parquet(f"{folder}/{table}.parquet").select(
                    *schema.names
                ).create_view(table)
            expected, result = connection.sql(
                getattr(queries_sql, name.upper())
            ), getattr(queries, name)(spark, folder)
            assert result.columns == expected.columns
            assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "holdout", "table", "truth", "guess", "accuracy"),
    [
        (queries.toxicity_scores, (5, 0), "labels", "toxic", "predicted", 0.95),
        (queries.quality_scores, (3, 1), "labels", "quality", "predicted", 0.98),
        (queries.language_predictions, (4, 2), "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, holdout, table, truth, guess, accuracy
):
    true_labels = collect_by_id(
        queries.read_corpus_table(spark, sample_dir, table), truth
    )
    results = collect_by_id(query(spark, sample_dir), "held_out", guess)
    held_out = {
        doc_id
        for doc_id in results
        if zlib.crc32(str(doc_id).encode()) % holdout[0] == holdout[1]
    }
    assert held_out == {
        doc_id for doc_id, (is_held_out, _) in results.items() if is_held_out
    }
    correct = [
        results[doc_id][1] == true_labels[doc_id]
        for doc_id in held_out & true_labels.keys()
    ]
    assert sum(correct) / len(correct) >= accuracy


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, expected_ids):
    clean = {doc_id: generate_text(doc_id, 300) for doc_id in range(150)}
    item = generate_text("item", 30)
    targets_by_stage = {
        # Synthetic toxic text.
        "toxicity": {
            200 + i: f"{generate_text(200 + i, 80)} pathetic idiot" for i in range(20)
        },
        "exact_dedup": {300: clean[1], 301: clean[2].replace(" ", "\n")},
        "simhash_near_dedup": {400: clean[3].upper(), 401: f"{clean[4]} "},
        "benchmark_decontamination": {500: f"{generate_text(500, 100)} {item}"},
        "byte_level_bpe": {},
    }
    texts = clean | {
        doc_id: text
        for targets in targets_by_stage.values()
        for doc_id, text in targets.items()
    }
    label_rows = [
        (doc_id, 1, int(doc_id in targets_by_stage["toxicity"]))
        for doc_id in texts
        if doc_id % 2
    ]
    folder = write_tables(
        tmp_path, documents=texts.items(), labels=label_rows, benchmark=[(1, item)]
    )

    docs = source = queries.read_corpus_table(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == list(targets_by_stage)
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.schema == source.schema
        docs = stage(apply_stage(spark, docs, folder))
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in targets_by_stage[name]
        }
        assert collect_by_id(docs, "text", "kept") == {
            doc_id: (text, "mine") for doc_id, text in texts.items()
        }

    for row in docs.collect():
        assert (
            row.ids_sha256
            == hashlib.sha256(
                " ".join(map(str, expected_ids(row.text))).encode()
            ).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
