"""Tests for in-task tree fitting, checked against a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapcast.models.in_task import FitOptions, fit_partition
from lapcast.models.points import Bins
from tests.support.brute_force import ReferenceBooster

SEEDS = st.integers(0, 2**32 - 1)
DETERMINISTIC_SETTINGS = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


def make_model_rows(
    key, features, labels, booster: ReferenceBooster, weights=None, max_bins=0
) -> pa.Table:
    boosting_params = {
        "n_trees": booster.n_trees,
        "learning_rate": booster.learning_rate,
        "max_depth": booster.max_depth,
        "max_bins": max_bins,
        "penalty": 0.0 if booster.signs is None else 1.0,
        "signs": booster.signs or [0],
    }
    return pa.table(
        {
            "key": [key] * len(labels),
            "features": list(np.asarray(features, float)),
            "target": np.asarray(labels, float),
            "weight": np.ones(len(labels), int) if weights is None else weights,
            "boosting": [boosting_params] * len(labels),
        }
    )


def fitted(*models: pa.Table, batch_size=1000, **options) -> pa.Table:
    batches = pa.concat_tables(models).combine_chunks().to_batches(batch_size)
    return pa.Table.from_batches(fit_partition(batches, ["key"], FitOptions(**options)))


def fit_predict(*models: pa.Table, **options) -> np.ndarray:
    return fitted(*models, **options)["predicted_s"].to_numpy()


def make_random_dataset(seed: int, n_rows=None, n_features=3):
    """Generate features with many ties and labels correlated with the first feature."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 9, (n_rows or rng.integers(1, 25), n_features)) / 4
    return features, 90 + features[:, 0] + rng.normal(size=len(features))


@DETERMINISTIC_SETTINGS
@given(
    SEEDS,
    st.integers(1, 5),
    st.sampled_from([None, [1, 0, -1], [-1, -1, 1], [0, 0, 0]]),
)
def test_matches_brute_force_on_training_and_held_out_rows(seed, depth, signs):
    features, labels = make_random_dataset(seed)
    train_mask = np.arange(len(labels)) % 4 != 3
    booster = ReferenceBooster(8, 0.4, depth, signs)
    actual = fit_predict(
        make_model_rows(1, features, labels, booster, train_mask.astype(int))
    )
    expected = booster.fit(features[train_mask], labels[train_mask]).predict(features)
    np.testing.assert_allclose(actual, expected, atol=1e-9, rtol=0)


@DETERMINISTIC_SETTINGS
@given(SEEDS)
def test_sample_weights_are_equivalent_to_repeated_rows(seed):
    features, labels = make_random_dataset(seed)
    weights = np.random.default_rng(seed).integers(1, 6, len(labels))
    booster = ReferenceBooster(6, 0.5)
    actual = fit_predict(make_model_rows(1, features, labels, booster, weights))
    booster.fit(features.repeat(weights, axis=0), labels.repeat(weights))
    np.testing.assert_allclose(actual, booster.predict(features), atol=1e-9, rtol=0)


@DETERMINISTIC_SETTINGS
@given(SEEDS, st.integers(1, 40))
def test_predictions_are_invariant_to_row_order_colocated_models_and_batch_size(
    seed, batch_size
):
    rows = make_model_rows(2, *make_random_dataset(seed), ReferenceBooster(20, 0.3))
    wide_rows = make_model_rows(
        1,
        *make_random_dataset(seed + 1, 9, 5),
        ReferenceBooster(5, 0.9, 5, [1, 0, 0, 0, -1])
    )
    features, labels = make_random_dataset(seed + 2, 7, 1)
    large_label_rows = make_model_rows(
        3, features, labels * 1e9, ReferenceBooster(30, 1.0, 1)
    )

    permutation = np.random.default_rng(seed).permutation(len(rows))
    combined_predictions = fit_predict(
        wide_rows, rows.take(permutation), large_label_rows, batch_size=batch_size
    )
    assert (
        combined_predictions[9:-7].tolist() == fit_predict(rows)[permutation].tolist()
    )


@DETERMINISTIC_SETTINGS
@given(SEEDS)
def test_monotonic_constraints_hold_across_grid_with_non_monotonic_labels(seed):
    features, labels = make_random_dataset(seed, 40)
    labels = labels + np.sin(5 * features[:, 0]) * 3 + features[:, 1] * features[:, 2]
    axis = np.linspace(-0.1, 2.1, 9)
    grid = np.stack(np.meshgrid(axis, axis, axis, indexing="ij"), -1).reshape(-1, 3)
    rows = make_model_rows(
        1,
        np.vstack([features, grid]),
        np.append(labels, np.zeros(len(grid))),
        ReferenceBooster(25, 0.9, 4, [1, 0, -1]),
        np.append(np.ones(40, int), np.zeros(len(grid), int)),
    )
    grid_predictions = fit_predict(rows)[40:].reshape(9, 9, 9)
    assert (np.diff(grid_predictions, axis=0) >= 0).all()
    assert (np.diff(grid_predictions, axis=2) <= 0).all()


def test_staged_predictions_match_models_with_fewer_trees():
    features, labels = make_random_dataset(3, 20)
    result = fitted(
        make_model_rows(1, features, labels, ReferenceBooster(9, 0.2)),
        stages=[0, 4, 9, 50],
    )
    stage_0, stage_4, stage_9, stage_50 = np.array(result["staged_s"].to_pylist()).T
    assert stage_0 == pytest.approx(labels.mean())
    four_tree_rows = make_model_rows(1, features, labels, ReferenceBooster(4, 0.2))
    assert stage_4.tolist() == fit_predict(four_tree_rows).tolist()
    assert stage_9.tolist() == stage_50.tolist() == result["predicted_s"].to_pylist()


def test_gain_ties_are_broken_by_first_feature_and_lowest_threshold():
    rows = make_model_rows(
        1, [[1, 1], [2, 2], [3, 3]], [0, 5, 0], ReferenceBooster(1, 1.0, 1)
    )
    root = fitted(rows, keep_nodes=True)["model"][0]["nodes"][1].as_py()
    assert (root["slot"], root["threshold"]) == (0, 1.5)


@pytest.mark.parametrize(
    "values", [(1.0, np.nextafter(1.0, 2)), (1e308, np.inf), (-1e308, 1e308)]
)
def test_split_separates_adjacent_and_extreme_floats(values):
    rows = make_model_rows(
        1, [[value] for value in values], [10, 20], ReferenceBooster(1, 1.0, 1)
    )
    assert fit_predict(rows).tolist() == [10, 20]


def test_model_without_valid_split_stops_early_and_predicts_mean():
    result = fitted(
        make_model_rows(1, [[7], [7]], [1, 2], ReferenceBooster(500, 0.1)),
        keep_nodes=True,
    )
    assert result["predicted_s"].to_pylist() == [1.5, 1.5]
    assert len(result["model"][0]["nodes"]) == 2


@pytest.mark.parametrize("signs", [None, [1, -1, 0]])
def test_binning_is_lossless_when_each_value_has_its_own_bin(signs):
    booster = ReferenceBooster(9, 0.5, 4, signs)
    group_sizes = list(enumerate([8, 90, 8]))
    exact, binned = (
        [
            make_model_rows(
                key, *make_random_dataset(key, n), booster, max_bins=max_bins
            )
            for key, n in group_sizes
        ]
        for max_bins in (0, 9)
    )
    np.testing.assert_allclose(
        fit_predict(*binned), fit_predict(*exact), atol=1e-9, rtol=0
    )


def test_bins_have_equal_frequency_and_a_boundary_at_the_median():
    values = np.random.default_rng(1).lognormal(size=(2560, 1))
    bins = Bins.of_one_model(values, np.ones(len(values), int), 256)
    assert set(
        np.bincount(bins.numbers(np.zeros(len(values), int), values).ravel())
    ) == {10}
    assert bins.high[0, 0, 127] < np.median(values) < bins.low[0, 0, 128]
