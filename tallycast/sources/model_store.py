"""Model storage with one table row per model, so models can be saved, looked up and applied with joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.sources.versioned import AppendTable


class NoModelError(LookupError):
    """Raised when no saved model matches and one must be trained first."""


class ModelStore:
    """Stores one model per combination of ``keys``. Saving with the same keys replaces the previous model."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = AppendTable(spark, path)
        self._keys = keys

    def save(self, models: DataFrame, **labels: str | int) -> None:
        """Save one model per row. ``labels`` are added as literal columns, such as ``model_version``."""
        labelled_df = models.withColumns(
            {name: F.lit(value) for name, value in labels.items()}
        )
        # Rebalance to avoid small files: training is distributed over all cores, and each would write its own file.
        self._table.append(labelled_df.hint("rebalance"))

    def load(self, *, required: bool = True, **labels: str | int) -> DataFrame:
        """Return the latest model per key among those matching ``labels``.

        Raises ``NoModelError`` if the store does not exist, or if ``required`` is set and no model matches.
        """
        if not self._table.exists():
            raise NoModelError(
                f"There is no model store at {self._table.path}; train first"
            )
        models = self._table.read().withColumn("saved_in", F.col("_metadata.file_path"))
        for name, value in labels.items():
            models = models.filter(F.col(name) == value)
        if required and models.isEmpty():
            raise NoModelError(
                f"{self._table.path} holds no model with {labels}; train first"
            )
        latest_first = Window.partitionBy(*self._keys).orderBy(F.desc("saved_in"))
        return (
            models.withColumn("age", F.row_number().over(latest_first))
            .filter("age = 1")
            .drop("age", "saved_in")
        )
