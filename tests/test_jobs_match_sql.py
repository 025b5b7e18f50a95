"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrame

from pharmaloom.cli import discover_jobs
from tests.support import Catalogue, as_if_large, get_physical_plan


def _get_reference_sql(job_name: str, module_name: str) -> str | None:
    if importlib.util.find_spec(f"{module_name}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{module_name}_sql"), job_name.upper(), None
    )


JOBS = discover_jobs()
SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := _get_reference_sql(name, job.__module__))
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def runs(request, spark) -> tuple[Catalogue, dict[str, Future]]:
    """Run the selected jobs on a catalogue concurrently, since each uses only a few cores."""
    catalogue = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if "runs" in test.fixturenames)
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name: str) -> DataFrame:
        result_df = JOBS[name](spark, catalogue.folder)
        result_df.collect()
        return result_df

    scale_context = as_if_large(spark) if request.param == "awkward" else nullcontext()
    with scale_context, ThreadPoolExecutor(6) as pool:
        return catalogue, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql(runs, name):
    catalogue, futures = runs
    result_df = futures[name].result()
    catalogue.assert_equal(result_df, SQL[name])
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)
