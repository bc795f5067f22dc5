"""Batch jobs that ingest, filter, clean, aggregate and split laps from the timing feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lapcast.functions.draws import is_sampled
from lapcast.functions.numbers import ms_to_seconds
from lapcast.models.recipes import FROM_LAPS
from lapcast.operators import laps, quality, statistics, stints
from lapcast.operators.entrants import RACE_DRIVER_KEYS
from lapcast.operators.laps import SESSION_KEYS, SESSION_DRIVER_KEYS, SessionRequest
from lapcast.operators.skew import Groups
from lapcast.operators.splits import with_holdout
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources import files
from lapcast.sources.lap_store import LapStore
from lapcast.sources.schemas import QUALIFYING, RACE
from lapcast.sources.tables import Tables, list_table_files

# Default sessions to load when the caller does not specify any.
FEATURED_SESSIONS = (
    SessionRequest(2024, RACE, round_no=3),
    SessionRequest(2024, RACE, round_no=8),
    SessionRequest(2024, RACE, round_no=24),
    SessionRequest(2024, QUALIFYING, round_no=7),
    SessionRequest(2024, RACE, event_name="Velmorra Ring"),
    SessionRequest(2024, RACE, event_name="Oskmorra Park"),
)

_log = logging.getLogger(__name__)


def load_lap_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the feed into the lap store and return its totals per session.

    ``loaded_files`` tracks processed input files, so later runs read only new or modified ones.
    """
    tables = Tables.from_folder(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    store = LapStore(spark, f"{base_dir}/lap_store")
    manifest_path = f"{base_dir}/loaded_files"
    # List files before opening the feed, so an unread file is never recorded as processed.
    new_files, feed = list_table_files(spark, data_dir, "laps"), tables.laps
    if files.exists(spark, manifest_path):
        new_files = checkpoint(
            new_files.subtract(
                spark.read.schema(new_files.schema).parquet(manifest_path)
            )
        )
        paths = [row.file_path for row in new_files.collect()]
        feed = feed.where(col("_metadata.file_path").isin(paths))
    store.load(feed, tables.sessions)
    new_files.write.parquet(manifest_path, mode="append")

    metrics = {
        "n_laps": count("*"),
        "n_drivers": count_distinct("driver"),
        "n_timed": count("lap_ms"),
        "total_lap_ms": F.sum("lap_ms"),
    }
    totals = (
        store.laps()
        .groupBy(*SESSION_KEYS)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    sessions = tables.sessions.select(*SESSION_KEYS, "season")
    return sessions.join(totals, list(SESSION_KEYS), "left").fillna(0, list(metrics))


def select_session_laps(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[SessionRequest] = FEATURED_SESSIONS,
) -> DataFrame:
    """Return the timed laps of the requested sessions, logging any unmatched requests."""
    tables = Tables.from_folder(spark, data_dir)
    for request in laps.find_unmatched_requests(tables.sessions, requests):
        _log.warning("No session matches %s", request)
    timed_laps = tables.laps.where(col("lap_ms").isNotNull())
    selected = laps.filter_requested_laps(timed_laps, tables.sessions, requests)
    return selected.select(
        "lap_id", *SESSION_DRIVER_KEYS, ms_to_seconds("lap_ms").alias("lap_s")
    )


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps with a driver and all four durations, in seconds. Keep duplicates and outliers."""
    return laps.convert_durations_to_seconds(
        Tables.from_folder(spark, data_dir).laps.where(laps.is_complete())
    )


def lap_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and inconsistent laps per session, before cleaning."""
    return quality.count_lap_quality_issues(Tables.from_folder(spark, data_dir).laps)


def driver_pace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lap time (label) and sector times (features) per session and driver."""
    return laps.pace_profile(Tables.from_folder(spark, data_dir).laps)


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's stints between pit stops and the time lost per lap to tyre wear."""
    return stints.compute_stints(Tables.from_folder(spark, data_dir).laps)


def pit_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each pit stop occurred and the time lost relative to the driver's normal pace."""
    return stints.compute_pit_stops(Tables.from_folder(spark, data_dir).laps)


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles per track, to cross-check means distorted by stoppages."""
    tables = Tables.from_folder(spark, data_dir)
    return statistics.compute_lap_time_quantiles(tables.laps, tables.races)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of distinct drivers with usable history by season, by track and overall."""
    tables = Tables.from_folder(spark, data_dir)
    return statistics.approx_count_distinct_drivers(tables.laps, tables.races)


def stratified_lap_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each driver's race laps, so the test set covers all drivers."""

    def assign_holdout(df: DataFrame, strata: Groups) -> DataFrame:
        deduped = strata.distinct(df)
        return with_holdout(
            deduped, strata, FROM_LAPS.test_percent, FROM_LAPS.seed, ["lap_id"]
        )

    feed = Tables.from_folder(spark, data_dir).laps
    timed_laps = laps.filter_timed_race_laps(feed).select("lap_id", *RACE_DRIVER_KEYS)
    split = Groups.measure(timed_laps, *RACE_DRIVER_KEYS).apply(
        timed_laps, assign_holdout, cheap_to_reread=True
    )
    return split.withColumnRenamed("n_rows", "n_laps").drop("n_train")


def approx_lap_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of race laps, using a deterministic sample that is stable as data grows."""
    timed_laps = laps.filter_timed_race_laps(Tables.from_folder(spark, data_dir).laps)
    deduped = timed_laps.select(
        "lap_id", *RACE_DRIVER_KEYS, ms_to_seconds("lap_ms").alias("lap_s")
    ).distinct()
    is_test = is_sampled(FROM_LAPS.test_percent, FROM_LAPS.seed, "lap_id")
    return deduped.withColumn("is_test", is_test)
