"""Jobs that process the stored weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapcast.functions.forecast import is_wet
from lapcast.operators import weather
from lapcast.operators.entrants import ENTRY_KEYS, get_resolved_entries, with_attributes
from lapcast.operators.skew import Groups
from lapcast.session import resolve_output_dir
from lapcast.sources.reports import write_report
from lapcast.sources.tables import Tables


def forecast_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One typed row per forecast time slot. Broken payloads go to ``unreadable_payloads``."""
    forecasts = Tables.from_folder(spark, data_dir).forecasts
    report_path = f"{resolve_output_dir(spark, output_dir)}/unreadable_payloads"
    write_report(
        weather.find_malformed_fetches(forecasts),
        report_path,
        "Unreadable forecast payloads",
    )
    return weather.explode_slots(forecasts)


def race_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's rain probability and temperature from its latest forecast, or defaults."""
    tables = Tables.from_folder(spark, data_dir)
    weather_df = weather.get_weather_by_race(tables.races, tables.forecasts)
    is_wet_col = is_wet(col("rain_prob")).alias("is_wet")
    return weather_df.select(
        "race_id", "fetch_id", "rain_prob", "temp_c", "is_default", is_wet_col
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's forecast changes between fetches, including wet/dry transitions."""
    tables = Tables.from_folder(spark, data_dir)
    return weather.compute_forecast_revisions(tables.forecasts, tables.races)


def wet_adjusted_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale qualifying times by each driver's wet factor if rain is likely; rank before and after."""
    tables = Tables.from_folder(spark, data_dir)
    entries = with_attributes(get_resolved_entries(tables), tables.driver_attrs)
    entries = weather.with_weather(
        entries, weather.get_weather_by_race(tables.races, tables.forecasts)
    )
    entries = entries.select(*ENTRY_KEYS, "quali_s", "rain_prob", "wet_factor")
    return Groups.measure(tables.qualifying, "race_id").apply(
        entries, weather.adjust_for_rain
    )
