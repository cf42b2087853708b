"""Compare each exact job with its reference SQL on sample data, and on messy data with auto-broadcast disabled."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from campaignmart.catalog import all_jobs
from campaignmart.sql import has_sql, load_job_sql
from tests.support import assert_same_rows, run_sql

EXACT_JOBS = {name: job for name, job in all_jobs().items() if has_sql(job)}


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir):
    return {"sample": sample_dir, "messy": messy_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected jobs concurrently, since query planning dominates runtime on small tables.

    Auto-broadcast is disabled for the messy data to exercise the join strategies used on large tables.
    """
    sessions = {"sample": spark, "messy": spark.newSession()}
    sessions["messy"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(name: str, tables: str):
        return EXACT_JOBS[name](sessions[tables], folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    with_spark_context = inheritable_thread_target(spark)
    yield {
        (case["name"], case["tables"]): pool.submit(with_spark_context(run_job), **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(load_job_sql(EXACT_JOBS[name]), folders[tables])
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in all_jobs().values())
