"""Tests for concurrent job execution."""

import threading

import pytest

from pricetide.session import run_concurrently


def test_jobs_run_concurrently_preserving_result_order_and_local_properties(spark):
    def run_job(n_rows):
        start_barrier.wait(timeout=60)
        return spark.range(n_rows).count(), spark.sparkContext.getLocalProperty("owner")

    start_barrier = threading.Barrier(2)
    spark.sparkContext.setLocalProperty("owner", "refresh")
    try:
        assert run_concurrently(spark, lambda: run_job(3), lambda: run_job(1)) == [
            (3, "refresh"),
            (1, "refresh"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("owner", None)


def test_exception_propagates_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
