"""Test that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from lapcast.jobs import find_jobs
from lapcast.plain_sql import build_statements
from tests.support.frames import assert_same_rows, run_reference_sql


def test_every_statement_belongs_to_a_job():
    assert set(build_statements()) <= set(find_jobs())


@pytest.mark.parametrize("job", build_statements())
def test_job_matches_sql_on_edge_cases(job, on_odd, odd_dir):
    expected = run_reference_sql(job, odd_dir)
    assert len(expected) > 0
    assert_same_rows(on_odd(job), expected)


@pytest.mark.parametrize("job", build_statements())
def test_job_matches_sql_on_full_seasons(job, on_seasons, season_dir):
    assert_same_rows(on_seasons(job), run_reference_sql(job, season_dir))
