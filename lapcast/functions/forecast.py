"""Parsing of stored weather responses and wet-race classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    replace,
    struct,
    to_json,
    transform,
    when,
)

# Defaults used when there is no valid forecast, and the rain probability threshold for a wet race.
DEFAULT_RAIN_PROB = 0.0
DEFAULT_TEMP_C = 20.0
WET_RAIN_PROB_THRESHOLD = 0.75

# Slots stay as raw JSON until needed, so a malformed slot or field doesn't affect the others.
_ENVELOPE_SCHEMA = "array<struct<list: array<string>, end_of_payload: string>>"
# Variants preserve the JSON type, which distinguishes numbers from numeric strings.
_SLOT_SCHEMA = "struct<dt_txt: string, pop: variant, main: struct<temp: variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A Unicode noncharacter, prefixed to strings that could be mistaken for a serialized JSON object.
_STRING_SENTINEL = "\uffff"


def parse_payload(payload: Column) -> Column:
    """Parse the payload into a struct, or return null unless it is exactly one JSON object.

    ``from_json`` stops after the first complete value and would accept trailing garbage. The
    payload is therefore parsed as the first element of an array that must end in a marker. The
    marker holds the payload's own hash, so no payload can contain it.
    """
    escaped = replace(payload, lit('"{'), lit('"' + _STRING_SENTINEL + "{"))
    end_marker = concat(lit(',{"end_of_payload":"'), md5(payload), lit('"}]'))
    envelope = concat(lit("["), escaped, end_marker)

    def unwrap_if_valid(elements: Column) -> Column:
        return when(
            get(elements, 1)["end_of_payload"] == md5(payload), get(elements, 0)
        )

    return _evaluate_once(
        from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON), unwrap_if_valid
    )


def extract_raw_slots(payload: Column) -> Column:
    """Return the raw JSON of each element in the payload's ``list``, or null if unparseable."""
    return parse_payload(payload)["list"]


def read_slot(raw_slot: Column) -> Column:
    """Parse a slot as ``struct<dt_txt, rain_prob, temp_c>``; missing or mistyped fields are null."""
    return _evaluate_once(
        from_json(when(raw_slot.startswith("{"), raw_slot), _SLOT_SCHEMA),
        lambda slot: struct(
            replace(slot["dt_txt"], lit(_STRING_SENTINEL)).alias("dt_txt"),
            _parse_json_number(slot["pop"]).alias("rain_prob"),
            _parse_json_number(slot["main"]["temp"]).alias("temp_c"),
        ),
    )


def weather_at(payload: Column, forecast_time: Column) -> Column:
    """Return the first slot at ``forecast_time`` as ``struct<rain_prob, temp_c, is_default>``.

    The result is never null. The search stops at a slot with no timestamp. If anything is missing,
    both values fall back to their defaults, so a forecast value is never paired with a default.
    """

    def keep_if_terminal(slot: Column) -> Column:
        return when(slot["dt_txt"].isNull() | (slot["dt_txt"] == forecast_time), slot)

    def find_slot(acc: Column, raw_slot: Column) -> Column:
        return coalesce(acc, _evaluate_once(read_slot(raw_slot), keep_if_terminal))

    def apply_defaults(slot: Column) -> Column:
        is_valid = (
            (slot["dt_txt"] == forecast_time)
            & slot["rain_prob"].isNotNull()
            & slot["temp_c"].isNotNull()
        )
        return struct(
            when(is_valid, slot["rain_prob"])
            .otherwise(DEFAULT_RAIN_PROB)
            .alias("rain_prob"),
            when(is_valid, slot["temp_c"]).otherwise(DEFAULT_TEMP_C).alias("temp_c"),
            when(is_valid, False).otherwise(True).alias("is_default"),
        )

    null_slot = lit(None).cast(
        "struct<dt_txt: string, rain_prob: double, temp_c: double>"
    )
    return aggregate(
        coalesce(extract_raw_slots(payload), array()),
        null_slot,
        find_slot,
        apply_defaults,
    )


def is_wet(
    rain_prob: Column, threshold: Column | float = WET_RAIN_PROB_THRESHOLD
) -> Column:
    """Return whether the rain probability meets the wet-race threshold."""
    return rain_prob >= threshold


def apply_wet_factor(
    quali_s: Column,
    wet_factor: Column,
    rain_prob: Column,
    threshold: Column | float = WET_RAIN_PROB_THRESHOLD,
) -> Column:
    """Scale the qualifying time by the driver's wet factor if the race is wet."""
    return when(is_wet(rain_prob, threshold), quali_s * wet_factor).otherwise(quali_s)


def _parse_json_number(value: Column) -> Column:
    # Only JSON numbers cast successfully, because serialized strings keep their quotes.
    return to_json(value).try_cast("double")


def _evaluate_once(expr: Column, func) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often it is referenced."""
    return transform(array(expr), func)[0]
