"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    file_system, path = _resolve(spark, pattern)
    return list(file_system.globStatus(path) or [])


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def find_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match a glob and contain a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in find_paths(spark, f"{pattern}/_SUCCESS")
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    return any(status.isFile() for status in _glob_statuses(spark, path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, using the file system Spark resolves it to."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if the path does not already exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)
