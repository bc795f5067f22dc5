"""Deterministic holdout and k-fold splits of exact size.

Row assignment depends only on the seed and on the ``key`` columns of the group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from lapcast.functions.draws import seeded_hash, ceil_percent_of
from lapcast.operators.skew import Groups


def with_holdout(
    rows: DataFrame,
    groups: Groups,
    percent: Column | int,
    seed: Column | int,
    key: Sequence[str],
    eligible: Column | bool = True,
) -> DataFrame:
    """Flag the given percentage of each group's eligible rows, rounded up, as ``is_test``.

    Also adds the counts ``n_rows``, ``n_test`` and ``n_train``. Ineligible rows get a null flag.
    """
    n_test = ceil_percent_of(col("n_rows"), percent)

    def flag_test_rows(subset: DataFrame, subset_groups: Groups) -> DataFrame:
        subset = subset_groups.with_totals(subset, n_rows=count("lot"))
        subset = subset.withColumns(
            {"n_test": n_test, "n_train": col("n_rows") - n_test}
        )
        return subset_groups.with_lowest(subset, "lot", key, "n_test", "is_test")

    return groups.apply(
        _with_random_sort_key(rows, seed, key, eligible), flag_test_rows
    ).drop("lot")


def with_folds(
    rows: DataFrame,
    groups: Groups,
    n_folds: int,
    seed: int,
    key: Sequence[str],
    eligible: Column | bool = True,
) -> DataFrame:
    """Assign each group's ``n_rows`` eligible rows evenly to a ``fold`` from 1 to ``n_folds``."""

    def rank_randomly(subset: DataFrame, subset_groups: Groups) -> DataFrame:
        subset = subset_groups.with_totals(subset, n_rows=count("lot"))
        return subset_groups.with_row_number(
            subset, [asc_nulls_last("lot"), *key], "draw_no"
        )

    ranked = groups.apply(
        _with_random_sort_key(rows, seed, key, eligible), rank_randomly
    )
    fold = when(col("lot").isNotNull(), (col("draw_no") - 1) % n_folds + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("lot", "draw_no")


def _with_random_sort_key(
    rows: DataFrame, seed: Column | int, key: Sequence[str], eligible: Column | bool
) -> DataFrame:
    return rows.withColumn("lot", when(lit(eligible), seeded_hash(seed, *key)))
