"""Activity series cache that lets the forest jobs avoid a full scan of the invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.sources.versioned import VersionedFolder

_REVENUE_TYPE = "decimal(28,2)"
_SCHEMA = (
    "series string, place int, date date, purchases bigint, unique_invoices bigint, unique_streams bigint, "
    f"total_views bigint, year_month string, revenue {_REVENUE_TYPE}, series_hash bigint"
)


class SeriesCache(VersionedFolder):
    """Cache partitioned by a hash of the series name, since the name may be empty or too long for a directory."""

    def replace(self, series_df: DataFrame) -> None:
        df = series_df.withColumns(
            {
                "series_hash": F.xxhash64("series"),
                "revenue": F.col("revenue").cast(_REVENUE_TYPE),
            }
        )
        df = df.repartition("series_hash").sortWithinPartitions("series_hash", "date")
        with self.new_version() as version_dir:
            df.write.parquet(version_dir, partitionBy="series_hash")

    def read(self, series_name: str | None = None) -> DataFrame:
        """Read all series, or a single series using partition pruning."""
        df = self.spark.read.schema(_SCHEMA).parquet(self.latest())
        if series_name is not None:
            df = df.filter(
                (F.col("series_hash") == F.xxhash64(F.lit(series_name)))
                & (F.col("series") == series_name)
            )
        return df.drop("series_hash")
