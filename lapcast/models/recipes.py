"""The nine predefined recipes: feature sets and hyperparameters for the per-race models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from lapcast.models.boosting import DEFAULT_MAX_BINS, boosting_settings
from lapcast.operators.features import FEATURES, HISTORY_FEATURES
from lapcast.operators.settings import DEFAULT_MAX_DEPTH, IMPUTATION_STRATEGIES
from lapcast.sources.schemas import QUALIFYING, RACE


@dataclass(frozen=True)
class Recipe:
    """Training configuration applied to each race's model.

    ``history_only`` excludes entrants without last year's laps; otherwise they are scored but
    not used for training. ``signs`` maps features to monotone constraints: increasing (1) or
    decreasing (-1). ``ties_by_qualifying`` breaks prediction ties by qualifying time.
    ``max_bins`` limits the candidate splits; see ``boosting_settings``.
    """

    name: str
    features: tuple[str, ...]
    n_trees: int
    learning_rate: float
    seed: int
    max_depth: int = DEFAULT_MAX_DEPTH
    test_percent: int = 20
    fill_rule: str = "zero"
    session_type: str = RACE
    history_only: bool = False
    signs: Mapping[str, int] | None = None
    ties_by_qualifying: bool = False
    max_bins: int | None = DEFAULT_MAX_BINS

    def __post_init__(self):
        signs = self.signs or {}
        rules = {
            f"features from {FEATURES}": self.features
            and set(self.features) <= set(FEATURES),
            "n_trees and max_depth of at least 1": min(self.n_trees, self.max_depth)
            >= 1,
            "max_bins of at least 2, or None": self.max_bins is None
            or self.max_bins >= 2,
            "a learning_rate in (0, 1]": 0 < self.learning_rate <= 1,
            "a test_percent from 1 to 99": 1 <= self.test_percent <= 99,
            f"a fill_rule from {IMPUTATION_STRATEGIES}": self.fill_rule
            in IMPUTATION_STRATEGIES,
            "signs only for its own features": set(signs) <= set(self.features),
            "signs of -1, 0 or 1": set(signs.values()) <= {-1, 0, 1},
        }
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError(f"Recipe {self.name!r} needs {' and '.join(violations)}.")

    @property
    def needs_history(self) -> bool:
        """Whether a reliable prediction requires the entrant's laps from last year."""
        return self.history_only or any(
            name in HISTORY_FEATURES for name in self.features
        )

    def boosting(self) -> Column:
        """Return the recipe's boosting settings as a column."""
        signs = (
            None
            if self.signs is None
            else [self.signs.get(f, 0) for f in self.features]
        )
        tree_params = self.n_trees, self.learning_rate, self.max_depth
        return boosting_settings(*tree_params, signs, self.max_bins)


_SECTOR_FEATURES = ("sector1_s", "sector2_s", "sector3_s")
_WEATHER_FEATURES = ("rain_prob", "temp_c")
_CAR_FEATURES = ("team_score", "clean_air_s")

# The only recipe that trains on individual laps instead of each entrant's mean.
FROM_LAPS = Recipe(
    "predict_from_laps", ("quali_s",), n_trees=100, learning_rate=0.1, seed=39
)

WITH_SECTORS = Recipe(
    "predict_with_sectors",
    ("quali_s", *_SECTOR_FEATURES),
    n_trees=200,
    learning_rate=0.1,
    seed=38,
)
WITH_WEATHER = Recipe(
    "predict_with_weather",
    ("quali_s", *_SECTOR_FEATURES, "wet_factor", *_WEATHER_FEATURES),
    n_trees=200,
    learning_rate=0.1,
    seed=38,
)
WITH_SEASON_POINTS = Recipe(
    "predict_with_season_points",
    (*WITH_WEATHER.features, "season_points"),
    n_trees=200,
    learning_rate=0.1,
    seed=38,
)
WITH_TEAM_FORM = Recipe(
    "predict_with_team_form",
    (
        "wet_quali_sq",
        "team_score",
        *_WEATHER_FEATURES,
        "sector_total_s",
        "season_avg_s",
    ),
    n_trees=300,
    learning_rate=0.05,
    seed=39,
    max_depth=5,
    history_only=True,
)
WITH_CLEAN_AIR = Recipe(
    "predict_with_clean_air",
    ("quali_sq", *_WEATHER_FEATURES, *_CAR_FEATURES),
    n_trees=300,
    learning_rate=0.05,
    seed=38,
    max_depth=5,
    fill_rule="median",
)
FROM_QUALIFYING_LAPS = Recipe(
    "predict_from_qualifying_laps",
    ("quali_s", *_WEATHER_FEATURES, *_CAR_FEATURES),
    n_trees=100,
    learning_rate=0.05,
    seed=34,
    fill_rule="median",
    session_type=QUALIFYING,
)
WITH_POSITION_CHANGE = Recipe(
    "predict_with_position_change",
    ("quali_s", *_WEATHER_FEATURES, *_CAR_FEATURES, "position_change"),
    n_trees=100,
    learning_rate=0.7,
    seed=37,
    test_percent=30,
    fill_rule="median",
    history_only=True,
)
MONOTONE = Recipe(
    "predict_monotone",
    ("quali_s", *_WEATHER_FEATURES, *_CAR_FEATURES),
    n_trees=300,
    learning_rate=0.9,
    seed=39,
    test_percent=10,
    fill_rule="median",
    history_only=True,
    signs={"quali_s": 1, "team_score": -1, "clean_air_s": -1},
    ties_by_qualifying=True,
)

ENTRANT_RECIPES = (
    WITH_SECTORS,
    WITH_WEATHER,
    WITH_SEASON_POINTS,
    WITH_TEAM_FORM,
    WITH_CLEAN_AIR,
    FROM_QUALIFYING_LAPS,
    WITH_POSITION_CHANGE,
    MONOTONE,
)
RECIPES = {recipe.name: recipe for recipe in (FROM_LAPS, *ENTRANT_RECIPES)}
