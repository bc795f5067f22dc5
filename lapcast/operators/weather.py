"""Derive each race's weather from stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    posexplode_outer,
    struct,
    trim,
    when,
)

from lapcast.functions import forecast
from lapcast.functions.numbers import square
from lapcast.operators.entrants import join_race_columns
from lapcast.operators.skew import Groups, join_lookup, join_shuffled


def explode_slots(forecasts: DataFrame) -> DataFrame:
    """Explode each valid payload into one typed row per time slot."""
    slots = posexplode_outer(forecast.extract_raw_slots(col("payload"))).alias(
        "index", "raw_slot"
    )
    # An inner explode would add a filter on the array's size, and so parse each payload again.
    exploded = forecasts.select("fetch_id", "race_id", slots).where(
        col("index").isNotNull()
    )
    return exploded.withColumn("slot", forecast.read_slot(col("raw_slot"))).select(
        "fetch_id", (col("index") + 1).alias("slot_no"), "race_id", "slot.*"
    )


def find_malformed_fetches(forecasts: DataFrame) -> DataFrame:
    """Return the fetches whose payload is not a JSON object with a list of slots."""
    payload = col("payload")
    error_reason = (
        when(payload.isNull() | (trim(payload) == ""), "empty")
        .when(forecast.parse_payload(payload).isNull(), "not_json")
        .otherwise("no_slot_list")
    )
    malformed = forecasts.where(forecast.extract_raw_slots(payload).isNull())
    return malformed.select("fetch_id", "race_id", error_reason.alias("fault"))


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each race, with the fetch count ``n_fetches``.

    An existing ``n_fetches`` column is summed, so results can be unioned and aggregated again.
    """
    count = F.sum("n_fetches") if "n_fetches" in fetches.columns else F.count("*")
    fetch = struct(*fetches.drop("race_id", "n_fetches").columns)
    latest = max_by(fetch, struct("fetched_at", "fetch_id"))
    by_race = fetches.groupBy("race_id").agg(
        count.alias("n_fetches"), latest.alias("fetch")
    )
    return by_race.select("race_id", "n_fetches", "fetch.*")


def get_weather_by_fetch(forecasts: DataFrame, races: DataFrame) -> DataFrame:
    """Return the forecast weather at race time for each fetch of a known race."""
    return _parse_weather_payload(join_race_columns(forecasts, races, "forecast_time"))


def get_weather_by_race(races: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add the weather from each race's latest fetch, selected before any payload is read."""
    latest_ids = get_latest_fetches(forecasts.drop("payload")).select("fetch_id")
    payloads = forecasts.join(latest_ids, "fetch_id", "left_semi")
    return _parse_weather_payload(join_shuffled(races, payloads, ["race_id"]))


def with_weather(rows: DataFrame, weather: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the rain probability and temperature of the row's race, filling nulls with defaults."""
    lookup = weather.select("race_id", "rain_prob", "temp_c", *extra_cols)
    return join_lookup(rows, lookup, ["race_id"]).fillna(
        {"rain_prob": forecast.DEFAULT_RAIN_PROB, "temp_c": forecast.DEFAULT_TEMP_C}
    )


def compute_forecast_revisions(forecasts: DataFrame, races: DataFrame) -> DataFrame:
    """Number each race's usable fetches chronologically and compare each with the previous one."""
    usable = get_weather_by_fetch(forecasts, races).where(~col("is_default"))
    usable = Groups.measure(forecasts, "race_id").apply(usable, _with_previous_fetch)
    is_wet = forecast.is_wet(col("rain_prob"))
    flipped = coalesce(is_wet != forecast.is_wet(col("previous_rain_prob")), lit(False))
    return usable.select(
        "fetch_id",
        "race_id",
        "revision_no",
        "rain_prob",
        "temp_c",
        "previous_rain_prob",
        is_wet.alias("is_wet"),
        flipped.alias("flipped"),
    )


def adjust_for_rain(entries: DataFrame, by_race: Groups) -> DataFrame:
    """Scale qualifying times in wet races by ``wet_factor``, and rank before and after.

    An entrant without a factor gets a null adjusted time. If no entrant in the race has one, the
    lookup is assumed to be unpopulated and the times are left unchanged.
    """
    entries = by_race.with_totals(entries, n_factors=F.count("wet_factor"))
    factor = when(col("n_factors") == 0, 1.0).otherwise(col("wet_factor"))
    adjusted = forecast.apply_wet_factor(col("quali_s"), factor, col("rain_prob"))
    entries = entries.withColumns(
        {"adjusted_s": adjusted, "adjusted_sq": square(adjusted)}
    )
    for time_col, rank_col in (
        ("quali_s", "dry_position"),
        ("adjusted_s", "adjusted_position"),
    ):
        entries = by_race.with_position(
            entries, [asc_nulls_last(time_col), "entry_id"], rank_col
        )
    return entries.drop("n_factors")


def _with_previous_fetch(fetches: DataFrame, by_race: Groups) -> DataFrame:
    order = ["fetched_at", "fetch_id"]
    numbered = by_race.with_position(fetches, order, "revision_no")
    return by_race.with_previous(numbered, order, "rain_prob", "previous_rain_prob")


def _parse_weather_payload(rows: DataFrame) -> DataFrame:
    weather = forecast.weather_at(col("payload"), col("forecast_time"))
    # The generator blocks predicate pushdown, so later filters don't parse the payload again.
    return rows.select("*", inline(array(weather))).drop("payload")
