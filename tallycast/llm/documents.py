"""DataFrame helpers shared by the corpus operators: text sanitising, sampling, filtering and skewed joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.placement import broadcast_if_small, materialize, parallelism


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text`` from rows with a non-null id."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter(F.col("doc_id").isNotNull())


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Null labels are dropped, and conflicting labels resolve to 1."""
    binarized = labels.select(
        F.col("doc_id").cast("long"),
        (F.col(column).cast("int") != 0).cast("int").alias("label"),
    )
    return binarized.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def deterministic_rand(salt: str) -> Column:
    """Hash ``doc_id`` to a reproducible pseudorandom number in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) / float(1 << 53)


def sample_texts(
    docs: DataFrame, eligible: DataFrame, limit: int, per: str | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows of ``eligible``, overall or for each value of ``per``, with ``text`` from ``docs``.

    Sampling uses a hash of ``doc_id``, so it is independent of row order and partitioning. It runs on ids alone,
    and only the sampled texts are shuffled. Duplicate ids are sampled only once.
    """
    candidates = eligible.filter(F.col("doc_id").isNotNull())
    rand = deterministic_rand("sample")
    oversample_size = 2 * limit + 20
    # Downsample the ids to about twice the limit first to bound the size of the sort.
    if per:
        fractions = materialize(
            candidates.groupBy(per).agg((oversample_size / F.count("*")).alias("share"))
        )
        presampled = (
            candidates.join(broadcast_if_small(fractions), per)
            .filter(rand < F.col("share"))
            .distinct()
        )
        ranked = presampled.withColumn(
            "rank", F.row_number().over(Window.partitionBy(per).orderBy(rand))
        )
        sampled = ranked.filter(F.col("rank") <= limit)
    else:
        sampled = (
            candidates.filter(rand * candidates.count() < oversample_size)
            .distinct()
            .orderBy(rand)
            .limit(limit)
        )
    sampled = broadcast_if_small(materialize(sampled.select(*eligible.columns)))
    return (
        select_texts_with_id(docs)
        .join(sampled, "doc_id")
        .groupBy(*eligible.columns)
        .agg(F.min("text").alias("text"))
    )


def sample_labelled(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents labelled by ``binary_labels``, returning ``doc_id``, ``label`` and ``text``."""
    return sample_texts(
        docs,
        materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi")),
        limit,
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has one row of ``doc_id`` and ``kept`` per input row.

    An id is kept if any of its rows is marked ``kept``. Rows with the same id and text are deduplicated.
    """
    id_stats = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = materialize(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    unique_docs = exclude_ids(docs, dropped_or_duplicated)
    duplicate_ids = dropped_or_duplicated.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialised ``excluded`` table on ``doc_id``, leaving the columns unchanged."""
    ids = broadcast_if_small(excluded.select("doc_id")).alias("unwanted")
    return docs.alias("docs").join(
        ids, F.col("docs.doc_id") == F.col("unwanted.doc_id"), "left_anti"
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join with a salt derived from the ``salt_by`` column to spread skewed keys across all partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys do not fan out.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(parallelism(df.sparkSession)))
    )
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")
