"""Check that every job with an exact result returns the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverline.jobs import all_jobs, sql
from tests.rough_data import write_dirty_copy
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

JOBS = all_jobs()
EXACT_JOBS = [name for name in JOBS if name in sql.list_statement_names()]


@pytest.fixture(scope="module", params=["sample", "rough"])
def input_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_dirty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def results(request, spark, input_dir):
    """Start the selected jobs concurrently, as small jobs leave most cores idle when run serially."""

    def run_job(name):
        result_df = JOBS[name](spark, input_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(name, input_dir, results):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(input_dir, sql.build_statement(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
