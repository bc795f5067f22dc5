"""Marker file and directory listing helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a directory as fully written. Spark's own ``_SUCCESS`` marker may be disabled."""
    touch(spark, f"{folder}/{COMMIT_MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a commit marker."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> set[int]:
    """Return the integer values of the ``<column>=n`` partition directories."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return {int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)}


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


class ScratchDirectory:
    """A uniquely named temporary directory. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{self.path}/{name}")
        fs.delete(hadoop_path, True)
