"""Compare each job that has reference SQL against that query's result in DuckDB."""

from inspect import signature

import pytest

from almoner.catalog import JOBS, load_reference_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    assert all(row.row_count == 0 for row in rows)


@pytest.mark.parametrize(
    "name", [n for n in JOBS_WITH_SQL if "ids" in signature(JOBS[n]).parameters]
)
def test_id_filter_returns_matching_rows_of_full_result(spark, awkward_dir, name):
    all_rows = (
        connect_duckdb(awkward_dir).sql(load_reference_sql(JOBS[name])).fetchall()
    )
    filtered_df = JOBS[name](spark, awkward_dir, ids=[1, 1])
    assert_same_rows(
        collect_rows(filtered_df), [row for row in all_rows if row[0] == 1]
    )
