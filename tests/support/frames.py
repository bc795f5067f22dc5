"""Bringing results into pandas and comparing them."""

from __future__ import annotations

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from lapcast.plain_sql import build_statements
from lapcast.sources.schemas import SCHEMAS


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    """The rows, with timestamps as UTC instants."""
    return rows.toArrow().to_pandas()


def run_reference_sql(job: str, data_dir: str) -> pd.DataFrame:
    """The rows that the job's plain SQL statement gives."""
    return query(build_statements()[job], data_dir)


def query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL over the input tables in an in-process DuckDB."""
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return database.sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, exact: bool = False
) -> None:
    """Both have the same columns and, in any order, the same rows."""
    assert list(actual.columns) == list(expected.columns)
    tolerance = {"check_exact": True} if exact else {"rtol": 1e-8, "atol": 1e-10}
    floats = [
        c
        for c in actual.columns
        if "f" in (actual[c].dtype.kind, expected[c].dtype.kind)
    ]
    order = [c for c in actual.columns if c not in floats] + floats
    pd.testing.assert_frame_equal(
        _normalize_frame(actual, order),
        _normalize_frame(expected, order),
        check_dtype=False,
        **tolerance,
    )


def assert_row_numbers(
    rows: pd.DataFrame, groups, order: list[str], column: str = "position"
) -> None:
    """The column counts from 1 in each group, in ascending order with nulls last."""
    in_order = rows.sort_values(order)
    assert (in_order[column] == in_order.groupby(groups).cumcount() + 1).all()


def _normalize_frame(rows: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    rows = rows.copy()
    for name in rows.columns:
        if rows[name].dtype.kind == "M":
            rows[name] = pd.to_datetime(rows[name], utc=True)
        elif rows[name].dtype == object:
            rows[name] = rows[name].where(rows[name].notna(), None)
    return rows.sort_values(order, ignore_index=True)
