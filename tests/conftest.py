"""Shared fixtures: the Spark session, test data directories and cached job results."""

from __future__ import annotations

import inspect
import os
from contextlib import contextmanager
from functools import cache

import pandas as pd
import pytest

from lapcast.jobs import find_jobs
from lapcast.session import CHECKPOINT_DIR_KEY, build_session
from lapcast.sources.race_table import RaceTable
from tests.support.frames import to_pandas
from tests.support.sample_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # Jobs must not depend on the optional _SUCCESS marker files.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[4]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def season_dir() -> str:
    """Return the path to a realistic dataset of 100 races."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


class JobResultCache:
    """Runs each job at most once on a dataset and exposes its result and output directory."""

    def __init__(self, spark, data_dir: str, output_root):
        self._spark = spark
        self._data_dir = data_dir
        self._output_root = output_root
        self._rows, self._types = cache(self._run), {}

    def __call__(self, job: str) -> pd.DataFrame:
        return self._rows(job).copy()

    def column_types(self, job: str) -> list[tuple[str, str]]:
        self._rows(job)
        return self._types[job]

    def folder(self, job: str) -> str:
        self._rows(job)
        return str(self._output_root / job)

    def table(self, job: str, table_name: str) -> pd.DataFrame:
        return to_pandas(
            RaceTable(self._spark, f"{self.folder(job)}/{table_name}").read()
        )

    def _run(self, job_name: str) -> pd.DataFrame:
        job = find_jobs()[job_name]
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        options = (
            {"output_dir": str(self._output_root / job_name)}
            if accepts_output_dir
            else {}
        )
        result_df = job(self._spark, self._data_dir, **options)
        self._types[job_name] = result_df.dtypes
        return to_pandas(result_df)


@pytest.fixture(scope="session")
def on_odd(spark, odd_dir, tmp_path_factory) -> JobResultCache:
    return JobResultCache(spark, odd_dir, tmp_path_factory.mktemp("odd_output"))


@pytest.fixture(scope="session")
def on_seasons(spark, season_dir, tmp_path_factory) -> JobResultCache:
    return JobResultCache(spark, season_dir, tmp_path_factory.mktemp("season_output"))


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)

    return override_conf
