"""Corpus preprocessing pipeline, from raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. The four
filter stages drop rows without modifying any columns. In all stages, null text is treated as empty, text is never
truncated, rows with a null id are only checked for toxicity, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm.decontamination import drop_contaminated
from tallycast.llm.exact_dedup import drop_exact_duplicates
from tallycast.llm.queries import fit_toxicity, read_corpus_table, with_round_trip
from tallycast.llm.simhash import drop_near_duplicates
from tallycast.placement import stage
from tallycast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the documents and drop those scoring 0.5 or higher. Empty documents are kept."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Identical rows are kept once."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty documents are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the token and round-trip digest columns. Empty documents have no tokens."""
    return with_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
