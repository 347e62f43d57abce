"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import quartermill
from quartermill.streaming import replay
from tests.support import SQL_QUERIES, assert_matches_sql

JOBS = {
    name: job
    for module in pkgutil.walk_packages(quartermill.__path__, "quartermill.")
    for name, job in vars(importlib.import_module(module.name)).items()
    if name in SQL_QUERIES
}
# The generated tables are single files, so streaming jobs consume them as replayed exports.
JOBS |= {
    name.replace("replay", "stream"): job
    for name, job in vars(replay).items()
    if name.startswith("replay_")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, landing):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare(name):
        assert_matches_sql(JOBS[name](spark, landing), landing, SQL_QUERIES[name])

    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(compare, name) for name in sorted(job_names)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()
