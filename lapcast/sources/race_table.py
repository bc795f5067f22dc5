"""Versioned result tables that support replacing individual races without a full rewrite."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lapcast.operators.skew import join_lookup
from lapcast.sources import files

MAX_CHANGES = 50
_VERSION_COLUMN = "version"


class RaceTable:
    """A merge-on-read Parquet table, stored as a snapshot plus deltas in ``version=n`` directories.

    A delta contains only its new rows and records the keys it replaces in ``<path>.replaced``.
    A version becomes visible once committed, and files are never rewritten or deleted, so a failed
    write has no effect and readers never see partial data. Rows are sorted by race to enable data
    skipping on race filters. Concurrent writers are not supported.

    Set ``bulky`` to write large data without the shuffle and sort, which would copy it twice.
    """

    def __init__(self, spark: SparkSession, path: str, bulky: bool = False):
        self._spark = spark
        self._path = path
        self._replaced = f"{path}.replaced"
        self._bulky = bulky

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the latest snapshot with all committed deltas applied."""
        if not (versions := self._current()):
            raise FileNotFoundError(f"No table has been published at {self._path}.")
        df = self._open(self._path, versions)
        if len(versions) > 1:
            tombstones = self._open(self._replaced, versions[1:])
            keys = tombstones.drop(_VERSION_COLUMN).columns
            latest = tombstones.groupBy(keys).agg(
                F.max(_VERSION_COLUMN).alias("_replaced_in")
            )
            is_current = col(_VERSION_COLUMN) >= coalesce("_replaced_in", lit(0))
            df = join_lookup(df, latest, keys).where(is_current).select(df.columns)
        return df.drop(_VERSION_COLUMN)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(self._next_version(), rows)

    def replace(self, stale_keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows that match ``stale_keys`` on its columns, and insert ``rows``.

        Existing rows are read only when the table must first be compacted into a new snapshot:
        every ``MAX_CHANGES`` deltas, or when the key columns differ from the previous delta's.
        """
        if not (versions := self._current()):
            self.overwrite(rows)
            return
        if len(versions) > 1:
            keys = (
                self._open(self._replaced, versions[-1:]).drop(_VERSION_COLUMN).columns
            )
            if len(versions) > MAX_CHANGES or keys != stale_keys.columns:
                self.overwrite(self.read())
        version = self._next_version()
        stale_keys.distinct().write.parquet(_folder(self._replaced, version))
        self._write(version, rows)

    def expired(self) -> list[str]:
        """List the directories older than the current snapshot, for external cleanup."""
        snapshot_version = min(self._current(), default=0)
        roots = (self._path, self._replaced)
        return [
            _folder(root, n)
            for root in roots
            for n in self._numbers(root)
            if n < snapshot_version
        ]

    def _write(self, version: int, rows: DataFrame) -> None:
        version_dir = _folder(self._path, version)
        if not self._bulky:
            # Rebalancing splits a skewed race across multiple tasks.
            rows = rows.hint("rebalance", "race_id").sortWithinPartitions("race_id")
        rows.write.parquet(version_dir)
        files.commit(self._spark, version_dir)

    def _current(self) -> list[int]:
        """Return the versions of the latest committed snapshot and subsequent committed deltas."""
        versions = []
        all_versions = self._numbers(self._path)
        delta_versions = set(self._numbers(self._replaced))
        for version in reversed(all_versions):
            if files.is_committed(self._spark, _folder(self._path, version)):
                versions.insert(0, version)
                if version not in delta_versions:
                    break
        return versions

    def _next_version(self) -> int:
        return max([-1, *self._numbers(self._path), *self._numbers(self._replaced)]) + 1

    def _numbers(self, place: str) -> list[int]:
        return sorted(files.list_partition_values(self._spark, place, _VERSION_COLUMN))

    def _open(self, place: str, versions: list[int]) -> DataFrame:
        reader = self._spark.read.option("basePath", place)
        return reader.parquet(*[_folder(place, version) for version in versions])


def publish(
    output_dir: str, tables: Mapping[str, DataFrame], races: DataFrame | None = None
) -> None:
    """Write the tables concurrently, each to ``<output_dir>/<name>``.

    If ``races`` is given, replace only the matching rows. Otherwise, overwrite each table.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        table = RaceTable(spark, f"{output_dir}/{name}")
        if races is None:
            table.overwrite(tables[name])
        else:
            table.replace(races, tables[name])

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        ]
        for future in futures:
            future.result()


def _folder(place: str, version: int) -> str:
    return f"{place}/{_VERSION_COLUMN}={version}"
