"""Predefined corpus queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import bpe
from tallycast.llm.decontamination import score_contamination
from tallycast.llm.documents import in_fold
from tallycast.llm.exact_dedup import find_duplicate_groups
from tallycast.llm.language import train_language_id
from tallycast.llm.quality import train_quality
from tallycast.llm.simhash import find_near_duplicate_groups
from tallycast.llm.substring_dedup import remove_repeated_passages
from tallycast.llm.toxicity import ToxicityModel, train_toxicity
from tallycast.llm.warc import PAGE_ID_HEADER, read_warc, resolve_revisits, write_warc
from tallycast.placement import stage
from tallycast.session import new_work_folder

# (number of folds, index of the held-out fold) for each model.
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding labels in the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLDOUT)))


def with_round_trip(docs: DataFrame) -> DataFrame:
    """BPE-encode and decode each text, adding token ids, token count, and digests of the ids and decoded bytes."""
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode(docs, bpe.Vocabulary.load("byte_bpe_50k"), round_trip=True)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def _select_predictions(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    predicted = (F.col(score) >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(score).alias("score"), predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir)
    return _select_predictions(
        fit_toxicity(docs, data_dir).score(docs), "toxicity", in_fold(*TOXICITY_HOLDOUT)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(docs), "quality", held_out)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = train_language_id(docs.filter(~held_out)).predict(docs)
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "lang_family"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 1,000 bytes or more, and summarize the records read back."""
    folder = new_work_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder, revisit_bytes=1000)
    records = read_warc(spark, folder).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(stage(records), "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(f"response.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = with_round_trip(read_corpus_table(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item, and report the closest item."""
    return score_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document; return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalized text."""
    return find_duplicate_groups(read_corpus_table(spark, data_dir))
