"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from feescope.__main__ import available_jobs
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql, settings

JOBS = available_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module", params=["supplied", "messy_as_if_huge"])
def runs(request, spark, small_dir, messy_dir):
    """Return the data directory and a future for each selected job.

    Jobs run concurrently because they spend most of their time waiting when tables are this small.
    """
    data_dir, conf = (
        (small_dir, {})
        if request.param == "supplied"
        else (messy_dir, LARGE_SCALE_CONF)
    )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
    return data_dir, futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
