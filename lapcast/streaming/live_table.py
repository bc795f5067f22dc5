"""A keyed Parquet table that a streaming query upserts into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from lapcast.sources import files
from lapcast.sources.tables import create_empty_table

SNAPSHOT_EVERY = 50
_BATCH_COLUMN = "batch"


class LiveTable:
    """A merge-on-read table that returns the latest row for each key.

    Each micro-batch writes its changed rows to a ``batch=n`` partition, so upsert cost scales with
    the batch size. Replays are idempotent because a batch overwrites its own partition. A full
    snapshot is written every ``SNAPSHOT_EVERY`` batches, which caps the partitions a read merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._empty = create_empty_table(spark, schema)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with unique keys. Must be called for every batch, including empty ones."""
        df = changes.select(self._empty.columns)
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            existing = self._versions(batch_id - 1)
            df = self._latest(
                df.withColumn(_BATCH_COLUMN, lit(batch_id)).unionByName(existing)
            )
        df.sortWithinPartitions("race_id").write.parquet(
            self._folder(batch_id), mode="overwrite"
        )
        files.commit(self._spark, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self.after(self._last_batch())

    def expired(self) -> list[str]:
        """List the directories no longer needed to read the table or replay the last batch."""
        previous_id = self._last_batch() - 1
        batch_ids = sorted(
            files.list_partition_values(self._spark, self._path, _BATCH_COLUMN)
        )
        return [
            self._folder(n)
            for n in batch_ids
            if n < previous_id - previous_id % SNAPSHOT_EVERY
        ]

    def after(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``. Key filters are pushed down to the Parquet scan."""
        if batch_id < 0:
            return self._empty
        versions = self._versions(batch_id)
        return (
            self._latest(versions)
            if batch_id % SNAPSHOT_EVERY
            else versions.drop(_BATCH_COLUMN)
        )

    def _last_batch(self) -> int:
        batch_ids = sorted(
            files.list_partition_values(self._spark, self._path, _BATCH_COLUMN),
            reverse=True,
        )
        return next(
            (n for n in batch_ids if files.is_committed(self._spark, self._folder(n))),
            -1,
        )

    def _versions(self, batch_id: int) -> DataFrame:
        ids_since_snapshot = range(batch_id - batch_id % SNAPSHOT_EVERY, batch_id + 1)
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*map(self._folder, ids_since_snapshot))

    def _latest(self, versions: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_BATCH_COLUMN))
        )
        return (
            versions.withColumn("age", row_num)
            .where(col("age") == 1)
            .drop("age", _BATCH_COLUMN)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_COLUMN}={batch_id}"
