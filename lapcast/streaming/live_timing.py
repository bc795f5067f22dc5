"""Streaming jobs that process the timing feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when, window

from lapcast.functions.numbers import ms_to_seconds
from lapcast.operators import laps
from lapcast.operators.entrants import RACE_DRIVER_KEYS
from lapcast.operators.laps import DURATIONS_MS, SESSION_KEYS, SESSION_DRIVER_KEYS
from lapcast.operators.skew import Groups, make_race_filter
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.schemas import QUALIFYING
from lapcast.sources.tables import read_partitions, read_if_exists
from lapcast.streaming.live_table import LiveTable
from lapcast.streaming.runner import CATCH_UP, Schedule

PACE_WINDOW = "5 minutes"
WINDOW_LATENESS_THRESHOLD = timedelta(minutes=5)
# Laps are partitioned by ID range. Ranges wrap around to cap the partition count for sparse IDs.
IDS_PER_RANGE = 1 << 24
N_ID_RANGES = 1 << 14

PACE_PROFILE_SCHEMA = """
    race_id bigint, session_type string, driver string, n_laps bigint, mean_lap_s double,
    sector1_s double, sector2_s double, sector3_s double, sector_total_s double,
    lap_ms bigint, sector1_ms bigint, sector2_ms bigint, sector3_ms bigint"""
PACE_WINDOWS_SCHEMA = """
    race_id bigint, session_type string, window_start timestamp, n_laps bigint,
    mean_lap_s double, best_lap_s double, n_late bigint, lap_ms bigint"""
QUALIFYING_ORDER_SCHEMA = """
    race_id bigint, driver string, best_lap_id bigint, quali_s double, position int,
    gap_ms bigint, lap_ms bigint"""


def stream_clean_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Deduplicate and store laps with durations in seconds, however late duplicates arrive.

    Complete laps go to ``laps/outcome=clean`` and all others to ``laps/outcome=quarantine``.
    Streaming deduplication would need unbounded state, so each micro-batch is anti-joined against
    the output table instead, which also makes replays idempotent. Only the ``id_range``
    partitions present in the batch are scanned.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    outcome = when(laps.is_complete(), "clean").otherwise("quarantine")
    path = f"{base_dir}/laps"
    feed = schedule.read(spark, data_dir, "laps").withColumn("outcome", outcome)
    feed = laps.convert_durations_to_seconds(feed, "outcome")

    def append_new_laps(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.selectExpr(
            "*", f"pmod(lap_id div {IDS_PER_RANGE}, {N_ID_RANGES}) id_range"
        )
        new_laps = batch.distinct().join(
            _possible_copies(path, batch), "lap_id", "left_anti"
        )
        new_laps = new_laps.hint("rebalance", "id_range")
        new_laps = new_laps.sortWithinPartitions("outcome", "id_range", "lap_id")
        new_laps.write.partitionBy("outcome", "id_range").parquet(path, mode="append")

    schedule.run(feed.writeStream.foreachBatch(append_new_laps), base_dir)
    stored_laps = read_if_exists(spark, path, feed.schema)
    return stored_laps.where("outcome = 'clean'").drop("outcome", "id_range")


def stream_pace_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Incrementally update each driver's mean lap and sector times from stored running totals."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = LiveTable(
        spark, f"{base_dir}/pace_profile", PACE_PROFILE_SCHEMA, SESSION_DRIVER_KEYS
    )
    sums = [F.sum(name).alias(name) for name in ("n_laps", *DURATIONS_MS)]

    def update_profile(batch: DataFrame, batch_id: int) -> None:
        totals = _merge_totals(
            laps.aggregate_pace_totals(batch),
            table.after(batch_id - 1),
            SESSION_DRIVER_KEYS,
            sums,
        )
        table.upsert(laps.with_pace_means(totals), batch_id)

    feed = schedule.read(spark, data_dir, "laps").select(
        *SESSION_DRIVER_KEYS, *DURATIONS_MS
    )
    schedule.run(feed.writeStream.foreachBatch(update_profile), base_dir)
    return table.read().drop(*DURATIONS_MS)


def stream_pace_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Aggregate session pace in five-minute tumbling windows to show rain and caution effects."""
    base_dir = resolve_output_dir(spark, output_dir)
    keys = [*SESSION_KEYS, "window_start"]
    table = LiveTable(spark, f"{base_dir}/pace_windows", PACE_WINDOWS_SCHEMA, keys)
    sums = [F.sum(name).alias(name) for name in ("n_laps", "lap_ms", "n_late")]
    totals = [*sums, F.min("best_lap_s").alias("best_lap_s")]

    def update_windows(batch: DataFrame, batch_id: int) -> None:
        merged = _merge_totals(
            batch.groupBy(keys).agg(*totals), table.after(batch_id - 1), keys, totals
        )
        table.upsert(
            merged.withColumn(
                "mean_lap_s", ms_to_seconds(merged.lap_ms / merged.n_laps)
            ),
            batch_id,
        )

    timed_laps = schedule.read(spark, data_dir, "laps").dropna(
        subset=["ended_at", "lap_ms"]
    )
    feed = timed_laps.select(
        *SESSION_KEYS,
        window("ended_at", PACE_WINDOW)["start"].alias("window_start"),
        lit(1).alias("n_laps"),
        "lap_ms",
        laps.is_late(WINDOW_LATENESS_THRESHOLD).cast("int").alias("n_late"),
        ms_to_seconds("lap_ms").alias("best_lap_s"),
    )
    schedule.run(feed.writeStream.foreachBatch(update_windows), base_dir)
    return table.read().drop("lap_ms")


def stream_qualifying_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Incrementally update each race's qualifying order from each driver's best lap so far.

    The output table is the only state. Each micro-batch re-ranks only the affected races.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = LiveTable(
        spark, f"{base_dir}/qualifying_order", QUALIFYING_ORDER_SCHEMA, RACE_DRIVER_KEYS
    )

    def update_order(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(_get_best_laps(batch))
        existing = make_race_filter(incoming)(table.after(batch_id - 1)).select(
            incoming.columns
        )
        best = _get_best_laps(incoming.unionByName(existing))
        table.upsert(
            Groups.measure(best, "race_id").apply(best, _rank_qualifying_laps), batch_id
        )

    qualifying_laps = (
        schedule.read(spark, data_dir, "laps")
        .where((col("session_type") == QUALIFYING) & (col("lap_ms") > 0))
        .where(col("driver").isNotNull())
        .select(*RACE_DRIVER_KEYS, "lap_ms", col("lap_id").alias("best_lap_id"))
    )
    schedule.run(qualifying_laps.writeStream.foreachBatch(update_order), base_dir)
    return table.read().drop("lap_ms")


def _merge_totals(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    """Merge a micro-batch's aggregates with the existing aggregates for the same races.

    Laps can arrive weeks late, so a streaming aggregation could never evict keys from its state.
    """
    incoming = checkpoint(incoming)
    affected = make_race_filter(incoming)(existing).select(incoming.columns)
    return incoming.union(affected).groupBy(*keys).agg(*totals)


def _possible_copies(path: str, batch: DataFrame) -> DataFrame:
    """Return stored lap IDs in the batch's partitions, between its minimum and maximum ID."""
    id_stats = batch.agg(collect_set("id_range"), F.min("lap_id"), F.max("lap_id"))
    id_ranges, min_id, max_id = id_stats.first()
    partitions = [
        f"outcome={outcome}/id_range={n}"
        for outcome in ("clean", "quarantine")
        for n in id_ranges
    ]
    existing = read_partitions(
        batch.sparkSession, path, partitions, "lap_id bigint"
    ).select("lap_id")
    return existing.where(col("lap_id").between(lit(min_id), lit(max_id)))


def _rank_qualifying_laps(best: DataFrame, by_race: Groups) -> DataFrame:
    ranked = by_race.with_position(best, ["lap_ms", "best_lap_id"])
    return by_race.with_totals(ranked, pole_ms=F.min("lap_ms")).withColumns(
        {"quali_s": ms_to_seconds("lap_ms"), "gap_ms": col("lap_ms") - col("pole_ms")}
    )


def _get_best_laps(df: DataFrame) -> DataFrame:
    best_lap = F.min(struct("lap_ms", "best_lap_id")).alias("best")
    return (
        df.groupBy(*RACE_DRIVER_KEYS).agg(best_lap).select(*RACE_DRIVER_KEYS, "best.*")
    )
