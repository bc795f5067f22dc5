"""Reference gradient-boosted trees, built recursively by exhaustive split search on raw rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class ReferenceBooster:
    """A single boosted model. ``signs`` enables monotone constraints and an L2 leaf penalty of 1."""

    n_trees: int
    learning_rate: float
    max_depth: int = 3
    signs: list[int] | None = None
    trees: list = field(default_factory=list)
    gains: list[tuple[int, float]] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def fit(self, features, labels) -> ReferenceBooster:
        features, labels = np.asarray(features, float), np.asarray(labels, float)
        self.trees.append(labels.mean())
        residuals = labels - labels.mean()
        for _ in range(self.n_trees):
            self.losses.append(np.mean(residuals**2))
            self.trees.append(
                self._grow(features, residuals, self.max_depth, -np.inf, np.inf)
            )
            residuals = residuals - [
                _predict_tree(self.trees[-1], row) for row in features
            ]
        self.losses.append(np.mean(residuals**2))
        return self

    def predict(self, features) -> np.ndarray:
        rows = np.asarray(features, float)
        return np.array(
            [sum(_predict_tree(tree, row) for tree in self.trees) for row in rows]
        )

    def _leaf(self, residuals, lower, upper) -> tuple[float, float]:
        """Return the optimal leaf value within the bounds and the change in penalised loss."""
        penalty = 0 if self.signs is None else 1
        value = min(max(residuals.sum() / (len(residuals) + penalty), lower), upper)
        return (
            value,
            (len(residuals) + penalty) * value**2 - 2 * value * residuals.sum(),
        )

    def _grow(self, features, residuals, depth, lower, upper):
        value, loss = self._leaf(residuals, lower, upper)
        candidates = []
        for feature_idx in range(features.shape[1] if depth else 0):
            values = np.unique(features[:, feature_idx])
            for threshold in (values[:-1] + values[1:]) / 2:
                left_mask = features[:, feature_idx] <= threshold
                left_value, left_loss = self._leaf(residuals[left_mask], lower, upper)
                right_value, right_loss = self._leaf(
                    residuals[~left_mask], lower, upper
                )
                sign = self.signs[feature_idx] if self.signs else 0
                if sign * (right_value - left_value) >= 0 and right_value != left_value:
                    gain = loss - left_loss - right_loss
                    candidates.append(
                        (
                            gain,
                            feature_idx,
                            threshold,
                            sign,
                            (left_value + right_value) / 2,
                        )
                    )

        best_gain = max((candidate[0] for candidate in candidates), default=0)
        if best_gain <= 1e-18:
            return value * self.learning_rate
        best_splits = [
            candidate
            for candidate in candidates
            if candidate[0] >= best_gain * (1 - 1e-9)
        ]
        gain, feature_idx, threshold, sign, midpoint = best_splits[0]
        self.gains.append((feature_idx, gain))
        child_bounds = (
            [(lower, midpoint), (midpoint, upper)][::sign]
            if sign
            else [(lower, upper)] * 2
        )
        left_mask = features[:, feature_idx] <= threshold
        children = [
            self._grow(features[mask], residuals[mask], depth - 1, *bounds)
            for mask, bounds in zip((left_mask, ~left_mask), child_bounds)
        ]
        return feature_idx, threshold, *children


def make_reference_booster(recipe) -> ReferenceBooster:
    """Return an unfitted model with the recipe's hyperparameters."""
    signs = recipe.signs and [recipe.signs.get(name, 0) for name in recipe.features]
    return ReferenceBooster(
        recipe.n_trees, recipe.learning_rate, recipe.max_depth, signs
    )


def _predict_tree(tree, row) -> float:
    while isinstance(tree, tuple):
        feature_idx, threshold, left, right = tree
        tree = left if row[feature_idx] <= threshold else right
    return tree
