"""Check that every job with a reference SQL query returns exactly the same rows as that query.

For the edge-case dataset, journeys of more than five touches are split into segments. Query
planning dominates on inputs this small, so jobs run concurrently, each in its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pathcredit.operators.skew import HEAVY_ROWS_SETTING
from tests.support import JOBS, assert_matches_sql, get_reference_sql

MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, small_dir, empty_dir):
    """Submit the selected cases to a thread pool and yield their futures by test name."""
    data_dirs = {"odd": odd_dir, "sample": small_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        if tables == "odd":
            session.conf.set(HEAVY_ROWS_SETTING, "5")
        data_dir = data_dirs[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, get_reference_sql(name)
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
