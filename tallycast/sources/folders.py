"""Filesystem operations missing from the DataFrame API. They work on any storage that Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_folder(spark: SparkSession, path: str) -> str:
    """Return a folder's fully qualified path. Raises ``FileNotFoundError`` if ``path`` is not a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"The folder {path} does not exist")
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raises ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    fs.mkdirs(hadoop_path)
    return require_folder(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched from the JVM in one call instead of two per path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create a new, empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this run created for intermediate data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
