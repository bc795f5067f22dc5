"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from lapcast.llm import attention, queries
from lapcast.llm.quality import extract_passage_features, fit_quality_model
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    expected_fold,
    read_stored_rows,
    table,
    with_colliding_columns,
)

# Synthetic spam text.
SPAM_TEXT = "BUY NOW!!! $$$ " * 40


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    weights = attention.init_weights(5, rng)
    weights = {
        name: rng.normal(0, 0.4, values.shape) for name, values in weights.items()
    }

    def loss(overrides: dict) -> float:
        probs = attention.forward(weights | overrides, features, offsets).probability
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in attention.compute_gradients(
        weights, features, offsets, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = loss({name: weights[name] + delta}) - loss(
            {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows(500)]
    unbatched_features = [
        extract_passage_features(pa.array([text]))[0] for text in texts
    ]
    assert (
        extract_passage_features(pa.array(texts))[0]
        == np.concatenate(unbatched_features)
    ).all()


def test_attention_concentrates_on_spam_passage(spark):
    def make_text(seed: int, n_words: int = 900) -> str:
        n_prefix_words = seed * 37 % n_words
        return f"{generate_text(seed, n_prefix_words)} {SPAM_TEXT * (seed % 2)} {generate_text(-seed, n_words - n_prefix_words)}"

    labels = table(
        spark, [(n, 1 - n % 2) for n in range(80)], "doc_id bigint, quality int"
    )
    model = fit_quality_model(
        documents(spark, [(n, make_text(n)) for n in range(80)]), labels
    )
    test_df = documents(
        spark, [(0, make_text(100, 3000)), (1, f"{generate_text(5, 3000)} {SPAM_TEXT}")]
    )
    (clean_score, _), (spam_score, weights) = test_df.select(
        model.score(), model.passage_weights()
    ).collect()
    assert spam_score < 0.5 < clean_score
    assert (
        sum(weights) == pytest.approx(1)
        and len(weights) > 30
        and sum(weights[-2:]) > 0.5
    )


def test_training_on_edge_cases_is_independent_of_row_order(spark):
    label_rows = [
        (1, 0),
        (2, 0),
        (2, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 1),
        (None, 1),
        (2**62, 1),
    ]
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    labels = with_colliding_columns(
        table(spark, label_rows, "doc_id bigint, quality int")
    )
    train_dfs = docs, docs.repartition(3)
    model_a, model_b = (fit_quality_model(df, labels, n_steps=20) for df in train_dfs)
    scores = docs.select(model_a.score(), model_b.score()).collect()
    assert len(scores) == 12 and all(
        0 <= score_a == score_b <= 1 for score_a, score_b in scores
    )
    assert scores[0] == scores[1] != scores[5] == scores[6]


def test_score_defaults_to_one_half_without_labels(spark):
    labels = table(spark, [], "doc_id bigint, quality int")
    model = fit_quality_model(documents(spark, []), labels)
    assert documents(spark, make_edge_case_rows(5)).select(
        model.score()
    ).distinct().collect() == [(0.5,)]
    assert documents(spark, []).select(model.score()).collect() == []


def test_held_out_accuracy(spark, season_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, season_dir).collect()
    }
    assert len(rows_by_id) == len(read_stored_rows(season_dir, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert (row.held_out, row.predicted) == (
            expected_fold(doc_id, 3) == 1,
            row.score >= 0.5,
        )
    labels = read_stored_rows(season_dir, "labels", "doc_id", "quality")
    for target_class in (0, 1):
        held_out = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == target_class and rows_by_id[doc_id].held_out
        ]
        assert np.mean([row.predicted == target_class for row in held_out]) > 0.9
