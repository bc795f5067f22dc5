"""Test token budgets against hand-computed values, and sampling against a per-leaf sort."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from lapcast.llm import queries
from lapcast.llm.mixing import (
    MixtureLevel,
    Mixture,
    allocate_leaf_budgets,
    sample_mixture,
)
from lapcast.session import MAX_GROUP_ROWS_KEY
from tests.llm.support import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)

MIXTURE_LEVELS = [
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source", {"b": 2, ("de", "b"): 1, "never": 0}),
]


def budgets(spark, available_tokens: dict[str, int], **settings) -> dict[str, int]:
    rows = [(path.split("/"), tokens) for path, tokens in available_tokens.items()]
    leaves = table(spark, rows, "path array<string>, stock bigint")
    budgets_df = allocate_leaf_budgets(leaves, Mixture(MIXTURE_LEVELS, **settings))
    return {"/".join(row.path): row.budget for row in budgets_df.collect()}


@pytest.mark.parametrize(
    "stock, expected",
    [
        ([9000, 9000, 9000, 9000], [300, 600, 150, 150]),
        ([9000, 100, 9000, 9000], [800, 100, 150, 150]),
        ([200, 100, 9000, 9000], [200, 100, 450, 450]),
        ([200, 100, 40, 9000], [200, 100, 40, 860]),
        ([200, 100, 40, 7], [200, 100, 40, 7]),
    ],
    ids=["plenty", "sibling helps", "ancestor helps", "both help", "too little"],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, stock, expected):
    paths = ["en/a", "en/b", "de/a", "de/b", "en/never"]
    actual = budgets(spark, dict(zip(paths, [*stock, 9000])), tokens=1200)
    assert actual == dict(zip(paths, [*expected, 0]))


def test_budgets_sum_to_total_when_siblings_exceed_max_group_rows(spark, with_settings):
    available_tokens = {f"en/s{n:02d}": n for n in range(1, 21)}
    with with_settings({MAX_GROUP_ROWS_KEY: "8"}):
        actual = budgets(spark, available_tokens, tokens=251, max_epochs=2)
    assert [actual[path] for path in available_tokens] == [2, 4, 6, 8, 10, 12, 14] + [
        15
    ] * 13


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_samples_each_leaf_in_epoch_order_until_budget_is_met(
    spark, with_settings, settings
):
    rows = [(n, generate_text(n, 5 + n % 9), "en", "hot") for n in range(100, 400)]
    rows += [(n, generate_text(n, 30), ["de", None][n % 2], "b") for n in range(20, 40)]
    rows += [(*row, "en", None) for row in make_edge_case_rows(50)]
    docs = with_colliding_columns(documents(spark, rows))
    mixture = Mixture(MIXTURE_LEVELS, tokens=2700, max_epochs=3, seed=5)

    rows_by_leaf = defaultdict(list)
    for row in (
        sample_mixture(docs, replace(mixture, tokens=10**9))
        .orderBy("epoch", "draw")
        .collect()
    ):
        rows_by_leaf[row.lang, row.source].append(row)
    assert sum(map(len, rows_by_leaf.values())) == 3 * len(rows)
    expected = []
    for (lang, _), leaf_rows in rows_by_leaf.items():
        remaining_budget = 810 if lang == "en" else 540
        for row in leaf_rows:
            if remaining_budget > 0 or row == expected[-1]:
                expected.append(row)
                remaining_budget -= row.n_tokens

    with with_settings(settings):
        actual = sample_mixture(docs.repartition(3), mixture).collect()
    assert Counter(actual) == Counter(expected)
    assert {row.epoch for row in actual} == {0, 1} and {row.path for row in actual} == {
        "mine"
    }


def test_sampling_varies_by_seed_and_uses_custom_token_counts(spark):
    docs = documents(spark, [(n, generate_text(n, 3), "en", "a") for n in range(100)])
    samples = [
        sample_mixture(docs, Mixture(MIXTURE_LEVELS, tokens=200, seed=seed), lit(10))
        for seed in (1, 2)
    ]
    first_ids, second_ids = ({row.doc_id for row in df.collect()} for df in samples)
    assert len(first_ids) == len(second_ids) == 20 and first_ids != second_ids


def test_does_not_truncate_long_documents_and_handles_empty_input(spark):
    result_df = sample_mixture(
        documents(spark, [(1, generate_text(1, 200_000))]),
        Mixture(MIXTURE_LEVELS, tokens=5),
    )
    assert [row.n_tokens for row in result_df.collect()] == [200_001]
    assert sample_mixture(documents(spark, []), Mixture(MIXTURE_LEVELS)).count() == 0


def test_mixture_approximates_weights_without_python_udfs_or_hash_shuffles(
    spark, season_dir
):
    mixed_df = queries.mixed_documents(spark, season_dir)
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: total / sum(tokens_by_domain.values())
        for domain, total in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )
