"""Tests that jobs return the same rows when Spark recomputes partitions, as it does after executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from paysieve.llm import jobs
from tests.support import collect_sorted_tuples

FAILURE_INTERVAL_SECONDS = 0.5


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Periodically unregister all shuffle output, yielding the set of affected Spark job IDs.

    Each job is affected at most once, because Spark aborts a stage after four consecutive failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(FAILURE_INTERVAL_SECONDS):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                affected_job_ids.update(active_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, jobs.embedding_near_duplicates, jobs.lattice_likelihood],
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_root, job):
    data_dir = str(sample_root / "sf0.001")
    expected = collect_sorted_tuples(job(spark, data_dir))
    with losing_shuffle_files(spark) as affected_job_ids:
        actual = collect_sorted_tuples(job(spark, data_dir))
    assert affected_job_ids and expected and actual == expected
