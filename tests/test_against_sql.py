"""Check that every job with a SQL equivalent matches its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.plans import (
    analytics,
    analytics_sql,
    integrity,
    integrity_sql,
    loading,
    loading_sql,
    networks,
    networks_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

SQL_MODULE_BY_JOB_MODULE = {
    loading: loading_sql,
    integrity: integrity_sql,
    reports: reports_sql,
    analytics: analytics_sql,
    networks: networks_sql,
    streams: streams_sql,
}
SQL_BY_JOB = {
    getattr(job_module, name.lower()): query
    for job_module, sql_module in SQL_MODULE_BY_JOB_MODULE.items()
    for name, query in vars(sql_module).items()
    if name.isupper() and hasattr(job_module, name.lower())
}
UNSORTED_REPORTS = (reports.run_report_suite, reports.export_reports)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since each is too small to keep the cores busy."""

    def run_job(job, data_dir):
        df = job(spark, data_dir)
        return df.columns, collect_rows(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["folder"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job, folder, results, request):
    columns, rows = results[job, folder].result()
    expected_columns, expected = run_sql(
        request.getfixturevalue(folder), SQL_BY_JOB[job]
    )
    assert columns == expected_columns
    assert_same_rows(
        rows,
        expected,
        ordered=job.__module__ == reports.__name__ and job not in UNSORTED_REPORTS,
    )
