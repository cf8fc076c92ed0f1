"""For each job with a reference SQL query, compare the results row by row and check the job's query plan."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.plans.catalog import JOBS
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_plan_scales,
    assert_same_rows,
    run_sql,
    create_isolated_session,
)


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


# Force skew handling on the edge-case tables to exercise the plans used for large, skewed data.
SETTINGS = {"sample": {}, "hostile": FORCE_SKEW_HANDLING_CONF, "empty": {}}
CASES = [
    (dataset, job_name)
    for dataset in SETTINGS
    for job_name in JOBS
    if get_reference_sql(job_name)
    and (dataset, job_name) != ("empty", "detector_service")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}

    def compare_with_sql(dataset: str, job_name: str) -> int:
        expected = run_sql(data_dirs[dataset], get_reference_sql(job_name))
        result_df = JOBS[job_name](
            create_isolated_session(spark, SETTINGS[dataset]), data_dirs[dataset]
        )
        assert_plan_scales(result_df)
        assert_same_rows(result_df, expected)
        return expected.num_rows

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    n_rows = comparisons[case].result()
    assert n_rows > 0 or "empty" in case


def test_detector_service_raises_on_empty_training_data(spark, empty_dir):
    with pytest.raises(ValueError, match="no valid labelled rows"):
        JOBS["detector_service"](spark, empty_dir)
