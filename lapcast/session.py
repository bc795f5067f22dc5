"""Spark session setup, per-task row limits and checkpointing helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.lapcast.maxGroupRows"
MAX_MODEL_ROWS_KEY = "spark.lapcast.maxModelRows"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job runs dozens of queries, which would thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# TCP delayed ACKs add 40 ms or more to every Python task, which dominates a boosting pass.
# Clusters must opt in explicitly, because their paths may exceed the Unix socket path limit.
_LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the lapcast defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("lapcast")
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_DEFAULTS if _is_local(master) else {}
        )
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_max_model_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per model that a single task may fit or score."""
    return int(spark.conf.get(MAX_MODEL_ROWS_KEY, "50000"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/lapcast-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built in this context as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
