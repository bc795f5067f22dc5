"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lapcast.sources import files
from lapcast.sources.schemas import SCHEMAS


class Tables:
    """Exposes the input tables as attributes, such as ``tables.laps``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load each table from ``<data_dir>/<name>.parquet`` (file or directory)."""
        return cls(lambda name: _open(spark.read, name, f"{data_dir}/{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"No input table is called {name!r}.")
        return self._load(name)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self._load(name)
        )

    def narrowed(self, race_filter: Callable[[DataFrame], DataFrame]) -> Tables:
        """Return a copy with ``race_filter`` applied to every table with a ``race_id`` column."""

        def load_filtered(name: str) -> DataFrame:
            table = self._load(name)
            return race_filter(table) if "race_id" in table.columns else table

        return Tables(load_filtered)

    def of_races(self, race_ids: Sequence[int] | None) -> Tables:
        """Return a copy filtered to ``race_ids``. None keeps all races."""
        return self.narrowed(lambda table: table.where(matches_race_ids(race_ids)))


def matches_race_ids(race_ids: Sequence[int] | None) -> Column:
    """Return a predicate that matches the given race IDs. None matches all races."""
    return lit(True) if race_ids is None else col("race_id").isin(list(race_ids))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the path, size and modification time of an input table's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    metadata = (
        reader.load(f"{data_dir}/{name}.parquet")
        .select("_metadata")
        .select("_metadata.*")
    )
    return metadata.select("file_path", "file_size", "file_modification_time")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The default maxFileAge ignores files a week older than the newest, which would drop late data.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, so the source can be a single file or a directory.
    return _open(reader, name, f"{data_dir}/{{{name}.parquet}}")


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from a query plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_exists(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read an append-only Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read the given Parquet partitions, skipping missing ones. No other partition is listed."""
    existing_paths = [
        f"{path}/{name}" for name in partitions if files.exists(spark, f"{path}/{name}")
    ]
    reader = spark.read.schema(schema).option("basePath", path)
    return (
        reader.parquet(*existing_paths)
        if existing_paths
        else create_empty_table(spark, schema)
    )


def _open(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    # The select drops any undeclared columns added by partition discovery.
    return reader.schema(schema).parquet(path).select(schema.names)
