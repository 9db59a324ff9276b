"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Corpus changes are recorded as positive and negative delta rows. All measures are additive, so the cost of a commit
scales with its batch size and the corpus is never recounted.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.bpe import Vocabulary, with_token_count
from tallycast.llm.documents import sanitize_text
from tallycast.sources.ledger import ConcurrentWriteError
from tallycast.sources.versioned import VersionedFolder

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{measure} long" for measure in MEASURES)]
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``KEYS``, ``n_tokens`` and ``n_bytes`` per row. Both counts are 0 for null or empty text."""
    return with_token_count(docs, vocabulary).select(
        "doc_id",
        "source",
        "lang",
        F.lit(vocabulary.version).alias("tokenizer_version"),
        "n_tokens",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    delta_cols = [
        (sign * F.coalesce(F.col(name).cast("long"), F.lit(0))).alias(name)
        for name in MEASURES
    ]
    return counts.withColumn("n_docs", F.lit(1)).select(
        *(F.col(key).cast("string") for key in KEYS), *delta_cols
    )


def deltas_for_inserts(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Rows are not deduplicated, and null counts are treated as 0."""
    return _signed_deltas(counts, 1)


def deltas_for_deletes(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their previously committed counts."""
    return _signed_deltas(counts, -1)


def deltas_for_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace previously committed counts with new ones, possibly under a different key."""
    return deltas_for_deletes(before).unionByName(deltas_for_inserts(after))


class TokenCountStore(VersionedFolder):
    """Single-writer store for the token totals under ``path``. A null source or language is a valid grouping key."""

    def totals(self) -> DataFrame:
        """Return the current ``MEASURES`` per key, omitting keys with no documents. Empty before the first commit."""
        return self._read(self.last(), _TOTALS_SCHEMA)

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Atomically apply a batch of insert, delete and update deltas, unless ``batch_id`` was already committed.

        Returns whether the batch was applied. The totals and batch id are published together, so a restarted job can
        safely replay its batch, as ``foreachBatch`` does. Raises ``ValueError`` if the batch subtracts counts that
        were never committed, and ``ConcurrentWriteError`` if another job commits first. In both cases the store is
        left unchanged.
        """
        label = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        base_version = self.last()
        if self.exists(label):
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.totals())
        new_totals = combined.groupBy(*KEYS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        with self.new_version(label) as folder:
            new_totals.filter(
                (F.least(*MEASURES) != 0) | (F.greatest(*MEASURES) != 0)
            ).write.parquet(folder)
            invalid_row = (
                self._read([folder], _TOTALS_SCHEMA)
                .filter((F.least(*MEASURES) < 0) | (F.col("n_docs") == 0))
                .first()
            )
            if invalid_row:
                raise ValueError(
                    f"Batch {batch_id} takes out counts that were not booked, leaving {invalid_row}"
                )
            if self.last() != base_version:
                raise ConcurrentWriteError(
                    f"{self.path} was written by another job meanwhile"
                )
        return True

    def rollup(self) -> DataFrame:
        """Return the totals with subtotals. ``all_sources`` and ``all_langs`` distinguish subtotals from null keys.

        Counts are never aggregated across tokenizer versions.
        """
        grouping_sets = [
            [*keys, "tokenizer_version"]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
                *(F.sum(name).alias(name) for name in MEASURES),
            )
        )
