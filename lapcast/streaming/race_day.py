"""Streaming jobs for pre-race data: weather forecasts and qualifying entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from lapcast.functions.forecast import apply_wet_factor
from lapcast.models.entrant_models import rank_non_null_predictions
from lapcast.models.lap_models import predict_lap_times
from lapcast.models.recipes import FROM_LAPS
from lapcast.models.store import ModelStore, scoring_status
from lapcast.operators import weather
from lapcast.operators.entrants import (
    ENTRY_KEYS,
    get_resolved_entries,
    resolve_drivers,
    with_attributes,
)
from lapcast.operators.skew import Groups, make_race_filter
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.tables import Tables
from lapcast.streaming.live_table import LiveTable
from lapcast.streaming.runner import CATCH_UP, Schedule

RACE_WEATHER_SCHEMA = """
    race_id bigint, n_fetches bigint, fetch_id bigint, rain_prob double, temp_c double,
    is_default boolean, fetched_at timestamp"""
WET_QUALIFYING_SCHEMA = """
    entry_id bigint, race_id bigint, driver string, quali_s double, rain_prob double,
    wet_quali_s double, wet_factor double"""
SCORED_ENTRIES_SCHEMA = """
    entry_id bigint, race_id bigint, driver string, quali_s double, status string,
    predicted_s double, position int"""

# entry_id is already unique; including race_id lets race filters be pushed down to the scan.
_ENTRY_KEYS = ("race_id", "entry_id")


def stream_race_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Upsert each race's weather from its latest forecast fetch, regardless of arrival order."""
    output_path = resolve_output_dir(spark, output_dir)
    weather_table = LiveTable(
        spark, f"{output_path}/race_weather", RACE_WEATHER_SCHEMA, ["race_id"]
    )
    races = Tables.from_folder(spark, data_dir).races
    forecasts = schedule.read(spark, data_dir, "forecasts")
    upsert_batch = partial(_update_weather, weather_table, races)
    schedule.run(forecasts.writeStream.foreachBatch(upsert_batch), output_path)
    return weather_table.read().drop("fetched_at")


def stream_wet_qualifying(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Update rain-adjusted qualifying times as entries and forecasts arrive.

    A stream-stream join would buffer an entry until a forecast arrived and could not update it
    afterwards. Instead, both streams are unioned into one query that upserts new entries and
    recomputes existing entries for races with a new forecast fetch.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = Tables.from_folder(spark, data_dir)
    qualifying_table = LiveTable(
        spark, f"{output_path}/wet_qualifying", WET_QUALIFYING_SCHEMA, _ENTRY_KEYS
    )
    weather_table = LiveTable(
        spark, f"{output_path}/race_weather", RACE_WEATHER_SCHEMA, ["race_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_races = _update_weather(
            weather_table,
            tables.races,
            _extract_table_rows(batch_df, "forecasts"),
            batch_id,
        )
        entries = resolve_drivers(
            _extract_table_rows(batch_df, "qualifying"), tables.driver_names
        )
        entries = with_attributes(entries, tables.driver_attrs)
        entries = entries.select(*ENTRY_KEYS, "quali_s", "wet_factor")
        stale_entries = make_race_filter(updated_races)(
            qualifying_table.after(batch_id - 1)
        ).select(entries.columns)
        entries = checkpoint(entries.unionByName(stale_entries))
        entries = weather.with_weather(
            entries, make_race_filter(entries)(weather_table.after(batch_id))
        )
        wet_time = apply_wet_factor(col("quali_s"), col("wet_factor"), col("rain_prob"))
        qualifying_table.upsert(entries.withColumn("wet_quali_s", wet_time), batch_id)

    qualifying, forecasts = (
        schedule.read(spark, data_dir, name).select(struct("*").alias(name))
        for name in ("qualifying", "forecasts")
    )
    combined_stream = qualifying.unionByName(forecasts, allowMissingColumns=True)
    schedule.run(combined_stream.writeStream.foreachBatch(upsert_batch), output_path)
    return qualifying_table.read().drop("wet_factor")


def stream_score_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Score qualifying times as they arrive and update each race's predicted order.

    The first run fits the lap-level models and saves them to ``models``, unless they already
    exist. They are never refitted, so a restart can't change an earlier prediction.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = Tables.from_folder(spark, data_dir)
    predictions_table = LiveTable(
        spark, f"{output_path}/predicted_order", SCORED_ENTRIES_SCHEMA, _ENTRY_KEYS
    )
    store = ModelStore(spark, f"{output_path}/models")
    if not store.has(FROM_LAPS.name):
        fitted = predict_lap_times(
            get_resolved_entries(tables), tables.laps, keep_nodes=True
        )
        store.save(fitted, [FROM_LAPS.name])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = resolve_drivers(batch_df, tables.driver_names).select(
            *ENTRY_KEYS, "quali_s"
        )
        scored = store.score(entries.withColumn("model", lit(FROM_LAPS.name)))
        scored = checkpoint(
            scored.select(*ENTRY_KEYS, "quali_s", scoring_status(), "predicted_s")
        )
        race_entries = scored.unionByName(
            make_race_filter(scored)(predictions_table.after(batch_id - 1)).drop(
                "position"
            )
        )
        predictions_table.upsert(
            rank_non_null_predictions(
                race_entries, Groups.measure(race_entries, "race_id")
            ),
            batch_id,
        )

    qualifying = schedule.read(spark, data_dir, "qualifying")
    schedule.run(qualifying.writeStream.foreachBatch(upsert_batch), output_path)
    return predictions_table.read()


def _update_weather(
    table: LiveTable, races: DataFrame, forecasts: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch of forecasts, parsing one payload per race, and return its race IDs."""
    existing_weather = table.after(batch_id - 1)
    new_weather = weather.get_weather_by_fetch(
        weather.get_latest_fetches(forecasts), races
    )
    new_weather = checkpoint(new_weather.select(existing_weather.columns))
    table.upsert(
        weather.get_latest_fetches(
            new_weather.union(make_race_filter(new_weather)(existing_weather))
        ),
        batch_id,
    )
    return new_weather.select("race_id")


def _extract_table_rows(batch_df: DataFrame, table: str) -> DataFrame:
    return batch_df.where(col(table).isNotNull()).select(f"{table}.*")
