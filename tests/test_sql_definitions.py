"""Every job that has a DuckDB definition returns the same rows as that definition.

On tables this small a job mostly waits for Spark's scheduler, so the jobs of one test run side by side.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens import settings
from cohortlens.catalog import JOBS
from tests.support import assert_same_rows, run_sql, get_sample_data_dir


def get_sql_definition(job) -> str | None:
    """The constant of the job's name in the SQL module beside the job's own."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_SQL = [job for job in JOBS if get_sql_definition(job)]


@pytest.fixture
def compare(spark, subtests):
    """Compare jobs with their definitions on one data folder, reporting each as a subtest."""

    def compare_one(job, data_dir: str) -> None:
        assert_same_rows(
            job(spark, data_dir), run_sql(data_dir, get_sql_definition(job))
        )

    def compare_all(jobs, data_dir: str) -> None:
        with ThreadPoolExecutor(6) as pool:
            outcomes = {
                job.__name__: pool.submit(compare_one, job, data_dir) for job in jobs
            }
        for name, outcome in outcomes.items():
            with subtests.test(name):
                outcome.result()

    return compare_all


def test_on_the_supplied_tables(compare):
    compare(JOBS_WITH_SQL, get_sample_data_dir("sf0.01"))


def test_on_awkward_tables(compare, awkward):
    compare(JOBS_WITH_SQL, awkward)
