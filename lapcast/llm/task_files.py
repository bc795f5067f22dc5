"""Task-side file I/O for formats that Spark has no writer for.

Each file is written to a hidden temporary path, then renamed to include its content hash. A retried
or speculative task therefore either rewrites an identical file or uses a different name, and never
modifies a file reported by another attempt. Tasks report their files in a manifest table that Spark
commits, and readers open only the files listed there.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lapcast.sources import files


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, raising if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return files.qualify_path(spark, folder)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, folder = _resolve_filesystem(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class TaskFileWriter:
    """Writes a single output file from within a Spark task."""

    def __init__(self, folder_uri: str):
        self._file_system, self._folder = _resolve_filesystem(folder_uri)
        self._file_system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(self._draft, None, 1 << 20)
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def append(self, data: bytes) -> int:
        """Append ``data`` and return its start offset."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self, file_index: int, extension: str) -> str:
        """Close and rename the task's ``file_index``-th file, and return its final name."""
        self._stream.close()
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:07d}-{file_index:05d}-{self._digest.hexdigest()}.{extension}"
        self._file_system.move(self._draft, f"{self._folder}/{name}")
        return name


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
