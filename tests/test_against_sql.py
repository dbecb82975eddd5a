"""Compare every job that can be expressed in SQL with its reference statement."""

import pytest

from riskloom.audits import sql as audit_sql
from riskloom.features import sql as feature_sql
from riskloom.incremental import sql as incremental_sql
from riskloom.jobs import find_jobs
from riskloom.reports import sql as report_sql
from riskloom.sources import sql as source_sql
from riskloom.streaming import sql as stream_sql
from tests.comparing import assert_same_rows, run_sql

JOBS = find_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        source_sql,
        feature_sql,
        audit_sql,
        report_sql,
        incremental_sql,
        stream_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


def test_every_sql_statement_has_matching_job():
    assert len(SQL_STATEMENTS) == 45


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        JOBS[name](spark, small_dir), run_sql(SQL_STATEMENTS[name], small_dir)
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_dir, as_if_large, name
):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql(SQL_STATEMENTS[name], odd_dir))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_sql(SQL_STATEMENTS[name], empty_dir)
    )
