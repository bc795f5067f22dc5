"""Deduplicated storage for the timing feed, partitioned by season and session type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, nullif, url_encode, when

from lapcast.operators.skew import join_lookup, make_race_filter
from lapcast.session import checkpoint
from lapcast.sources import files
from lapcast.sources.schemas import SCHEMAS
from lapcast.sources.tables import read_partitions

_SESSION_KEYS = ["race_id", "session_type"]
_PARTITION_COLUMNS = ["area", "season", "type"]
_SCHEMA = f"{SCHEMAS['laps']}, area string, season int, type string"


class LapStore:
    """Stores laps in partitions such as ``area=store/season=2024/type=R``.

    Laps from unknown sessions go to ``area=quarantine``. Loads are idempotent: only new laps are
    appended and files are written atomically, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def load(self, feed: DataFrame, sessions: DataFrame) -> None:
        """Append new laps from the feed, and any quarantined laps whose session is now known.

        Deduplication reads stored laps only for the incoming seasons and races, so a session's
        season must not change once it has laps in the store.
        """
        quarantined = (
            self._read("quarantine").drop("season").withColumn("set_aside", lit(True))
        )
        incoming = feed.withColumn("set_aside", lit(False)).unionByName(quarantined)
        incoming = join_lookup(
            incoming, sessions.select(*_SESSION_KEYS, "season"), _SESSION_KEYS
        )
        by_lap = incoming.groupBy(*feed.columns, "season")
        new_laps = by_lap.agg(bool_or("set_aside").alias("set_aside"))
        if files.exists(self._spark, f"{self._path}/area=store"):
            new_laps = new_laps.join(
                self._possible_copies(incoming), "lap_id", "left_anti"
            )

        has_session = col("season").isNotNull()
        (
            new_laps.where(has_session | ~col("set_aside"))
            .withColumn("area", when(has_session, "store").otherwise("quarantine"))
            .withColumn(
                "type", when(has_session, _encode_partition_value(col("session_type")))
            )
            .drop("set_aside")
            .hint("rebalance", *_PARTITION_COLUMNS)
            .sortWithinPartitions(*_PARTITION_COLUMNS, "race_id")
            .write.partitionBy(*_PARTITION_COLUMNS)
            .parquet(self._path, mode="append")
        )

    def laps(self) -> DataFrame:
        """Return all stored laps with their ``season``."""
        return self._read("store")

    def session(self, season: int, session_type: str) -> DataFrame:
        """Return the laps for one season and session type, scanning only that partition."""
        type_filter = col("type").eqNullSafe(_encode_partition_value(lit(session_type)))
        return self._read(f"store/season={season}", where=type_filter)

    def quarantined(self) -> DataFrame:
        """Return the quarantined laps that have not yet been matched to a session."""
        return (
            self._read("quarantine")
            .drop("season")
            .join(self.laps(), "lap_id", "left_anti")
        )

    def _possible_copies(self, incoming: DataFrame) -> DataFrame:
        races = checkpoint(incoming.select("race_id", "season").dropna().distinct())
        seasons = [row.season for row in races.select("season").distinct().collect()]
        existing = self._read(*[f"store/season={season}" for season in seasons])
        return make_race_filter(races)(existing).select("lap_id")

    def _read(self, *areas: str, where: Column | bool = True) -> DataFrame:
        df = read_partitions(
            self._spark, self._path, [f"area={area}" for area in areas], _SCHEMA
        )
        return df.where(lit(where)).drop("area", "type")


def _encode_partition_value(session_type: Column) -> Column:
    # The raw session type may not be a valid directory name. Data files keep the original value.
    return nullif(url_encode(session_type), lit(""))
