"""Central store of daily revenue and views per country, written by every load and read by every forecaster."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numbers import total
from tallycast.operators.lines import MODELLING_FIELDS
from tallycast.operators.series import upsert_totals, aggregate_daily_totals
from tallycast.sources.ledger import LOAD, RESET, ConcurrentWriteError, Ledger

_MONEY_TYPE = "decimal(28,2)"
_BASE_SCHEMA = f"date date, country string, price {_MONEY_TYPE}, times_viewed bigint"
_UPSERT_SCHEMA = f"{_BASE_SCHEMA}, line_count bigint, file_count bigint"
_CSV_OPTIONS = {
    "header": True,
    "quote": "|",
    "escape": "|",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HISTORY = "history"
_APPEND = "append"


class DailyStore(Ledger):
    """Daily totals stored as pipe-quoted CSV files whose header starts with ``date,country,price,times_viewed``.

    The store is small (one row per country and day) and uses CSV so that other tools can read it. Reads sum the
    history, the appended totals, and the running totals of all upserted lines and files. Except for ``reset``,
    no writer modifies another's data, so their order does not matter.
    """

    def reset(self, totals: DataFrame) -> None:
        """Reinitialize the store with ``totals`` as its history."""
        self._write(totals, RESET)

    def replace_history(self, totals: DataFrame) -> None:
        """Replace the history with ``totals``, preserving appended and upserted data."""
        self._write(totals, _HISTORY)

    def append(self, totals: DataFrame) -> None:
        """Append ``totals`` without modifying existing rows."""
        self._write(totals, _APPEND)

    def merge(self, batches: DataFrame) -> None:
        """Upsert dated, numbered lines into the totals for their sale date, skipping lines already merged."""
        while True:
            with suppress(ConcurrentWriteError), self.new_load(
                batches, *MODELLING_FIELDS
            ) as (new_lines, folder):
                return self.upsert(
                    aggregate_daily_totals(new_lines).withColumn(
                        "file_count", F.lit(0)
                    ),
                    folder,
                )

    def upsert(self, totals: DataFrame, folder: str) -> None:
        """Upsert ``totals``, with ``line_count`` and ``file_count``, and write the result to the load's ``folder``."""
        upsert_totals(self._upserted(), totals).write.options(**_CSV_OPTIONS).csv(
            f"{folder}/totals"
        )

    def read(self) -> DataFrame:
        """Return the current totals, one row per ``date`` and ``country``. Empty before the first write.

        ``line_count`` and ``file_count`` count the lines and files upserted into a row. ``is_loaded`` indicates
        whether the history or an append contributed to it.
        """
        loaded = self.loaded_rows().withColumn("is_loaded", F.lit(True))
        return (
            loaded.unionByName(self._upserted(), allowMissingColumns=True)
            .groupBy("date", "country")
            .agg(
                F.sum("price").cast(_MONEY_TYPE).alias("price"),
                *(
                    total(name).alias(name)
                    for name in ("times_viewed", "line_count", "file_count")
                ),
                (F.count("is_loaded") > 0).alias("is_loaded"),
            )
        )

    def loaded_rows(self) -> DataFrame:
        """Return the history and appended rows. Identical rows are deduplicated, which makes appends idempotent."""
        return self._read_text(
            self._history() + self.since_reset(self.versions(_APPEND)), _BASE_SCHEMA
        ).distinct()

    def has_history(self) -> bool:
        return bool(self._history())

    def _history(self) -> list[str]:
        return sorted(self.last(RESET) + self.last(_HISTORY))[-1:]

    def _upserted(self) -> DataFrame:
        return self._read_text(
            [f"{version}/totals" for version in self.current(LOAD)], _UPSERT_SCHEMA
        )

    def _read_text(self, paths: Sequence[str], schema: str) -> DataFrame:
        df = self.spark.read.options(**_CSV_OPTIONS).csv(
            paths, schema, multiLine=True, mode="FAILFAST"
        )
        # CSV cannot distinguish an empty string from null, and the store never contains a null country.
        return df.withColumn("country", F.coalesce("country", F.lit("")))

    def _write(self, totals: DataFrame, label: str) -> None:
        with self.new_version(label) as folder:
            totals.select(*MODELLING_FIELDS).write.options(**_CSV_OPTIONS).csv(folder)
