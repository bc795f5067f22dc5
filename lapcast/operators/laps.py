"""Clean the timing feed and aggregate it into mean times per driver."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_micros,
)

from lapcast.functions.numbers import ms_to_seconds
from lapcast.operators.skew import join_lookup, make_race_filter
from lapcast.sources.schemas import RACE

SECTORS_MS = ("sector1_ms", "sector2_ms", "sector3_ms")
DURATIONS_MS = ("lap_ms", *SECTORS_MS)
SESSION_KEYS = ("race_id", "session_type")
SESSION_DRIVER_KEYS = (*SESSION_KEYS, "driver")


@dataclass(frozen=True)
class SessionRequest:
    """A request for a session by season, session type, and either round number or event name."""

    season: int
    session_type: str
    round_no: int | None = None
    event_name: str | None = None

    def __post_init__(self):
        if (self.round_no is None) == (self.event_name is None):
            raise ValueError("A session request needs either round_no or event_name.")

    @classmethod
    def parse(cls, spec: str) -> SessionRequest:
        """Parse ``season:type:round`` or ``season:type:event``, such as ``2024:R:3``."""
        season, session_type, round_or_event = spec.split(":", 2)
        kwargs = (
            {"round_no": int(round_or_event)}
            if round_or_event.isdecimal()
            else {"event_name": round_or_event}
        )
        return cls(int(season), session_type, **kwargs)

    def matches(self) -> Column:
        """Return a predicate for the ``sessions`` rows that match this request, in any series."""
        filters = {
            name: value for name, value in vars(self).items() if value is not None
        }
        return _all_of(col(name) == value for name, value in filters.items())


def is_complete() -> Column:
    """Return a predicate for laps with a driver, a lap time and all three sector times."""
    return _all_of(col(name).isNotNull() for name in ("driver", *DURATIONS_MS))


def is_late(grace_period: timedelta) -> Column:
    """Return a predicate for laps received more than ``grace_period`` after they ended.

    Evaluates to false if either timestamp is null.
    """
    delay_micros = unix_micros("received_at") - unix_micros("ended_at")
    return coalesce(
        delay_micros > grace_period // timedelta(microseconds=1), lit(False)
    )


def filter_race_laps(laps: DataFrame) -> DataFrame:
    """Return race laps, excluding qualifying and practice."""
    return laps.where(col("session_type") == RACE)


def filter_timed_race_laps(laps: DataFrame) -> DataFrame:
    """Return race laps with a driver and a lap time. Sector times may be null."""
    return filter_race_laps(laps).where(
        col("driver").isNotNull() & col("lap_ms").isNotNull()
    )


def convert_durations_to_seconds(laps: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the lap identifiers, the four durations in seconds, and any ``passthrough_cols``."""
    durations = [
        ms_to_seconds(name).alias(name.removesuffix("ms") + "s")
        for name in DURATIONS_MS
    ]
    return laps.select(
        "lap_id", *SESSION_DRIVER_KEYS, "lap_number", *durations, *passthrough_cols
    )


def aggregate_pace_totals(laps: DataFrame) -> DataFrame:
    """Count complete laps and sum their durations per session and driver.

    Integer millisecond sums are exact, so totals can be merged regardless of order or batching.
    """
    sums = [F.sum(name).alias(name) for name in DURATIONS_MS]
    by_driver = laps.where(is_complete()).groupBy(*SESSION_DRIVER_KEYS)
    return by_driver.agg(count("*").alias("n_laps"), *sums)


def with_pace_means(totals: DataFrame) -> DataFrame:
    """Add mean lap and sector times in seconds to the output of ``aggregate_pace_totals``."""
    mean_cols = ("mean_lap_s", "sector1_s", "sector2_s", "sector3_s")
    means = {
        name: ms_to_seconds(col(ms_col) / col("n_laps"))
        for name, ms_col in zip(mean_cols, DURATIONS_MS)
    }
    means["sector_total_s"] = (
        means["sector1_s"] + means["sector2_s"] + means["sector3_s"]
    )
    return totals.withColumns(means)


def pace_profile(laps: DataFrame) -> DataFrame:
    """Compute mean lap and sector times per session and driver. Outliers are not removed."""
    return with_pace_means(aggregate_pace_totals(laps)).drop(*DURATIONS_MS)


def filter_requested_laps(
    laps: DataFrame, sessions: DataFrame, requests: Sequence[SessionRequest]
) -> DataFrame:
    """Return laps from the sessions that match any of the requests."""
    requested_sessions = sessions.where(
        reduce(operator.or_, [r.matches() for r in requests], lit(False))
    )
    candidate_laps = make_race_filter(requested_sessions)(laps)
    return join_lookup(
        candidate_laps,
        requested_sessions.select(*SESSION_KEYS),
        SESSION_KEYS,
        "left_semi",
    )


def find_unmatched_requests(
    sessions: DataFrame, requests: Sequence[SessionRequest]
) -> list[SessionRequest]:
    """Return the requests that do not match any session."""
    match_counts = sessions.agg(
        array(*[count_if(r.matches()) for r in requests])
    ).first()[0]
    return [request for request, n in zip(requests, match_counts) if n == 0]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
