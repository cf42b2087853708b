"""Tests for concurrent job execution."""

import threading

import pytest

from campaignmart.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def job(name: str) -> tuple[str, str]:
        start_barrier.wait()
        return name, spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, lambda: job("a"), lambda: job("b")) == [
            ("a", "nightly"),
            ("b", "nightly"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_error_is_raised_only_after_other_jobs_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(10).count())
        )
    assert completed == [10]
