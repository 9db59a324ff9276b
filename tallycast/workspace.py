"""Directory layout for a deployment's stores, models, logs and reports."""

from pyspark.sql import SparkSession

from tallycast.session import new_work_folder
from tallycast.sources.daily_store import DailyStore
from tallycast.sources.model_store import ModelStore
from tallycast.sources.run_logs import RunLogs
from tallycast.sources.series_cache import SeriesCache
from tallycast.sources.versioned import SnapshotTable

_FORECASTER_KEYS = (
    "series",
    "origin",
    "model_version",
    "measure",
    "horizon",
    "is_test",
)


class Workspace:
    """Defines all job output locations under ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.daily_store = DailyStore(spark, self.path("daily_store"))
        self.series_cache = SeriesCache(spark, self.path("series_cache"))
        self.logs = RunLogs(spark, self.path("logs"))
        self.forecasters = ModelStore(
            spark, self.path("models/forecasters"), _FORECASTER_KEYS
        )
        self.forests = ModelStore(
            spark, self.path("models/forests"), ["series", "prefix", "model_version"]
        )
        self.pooled_boosters = ModelStore(
            spark, self.path("models/pooled_boosters"), ["subject", "model_version"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, new_work_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> SnapshotTable:
        """Return the snapshot table for a published output, such as a report."""
        return SnapshotTable(self.spark, self.path(name))
