"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

import holdfast
from holdfast.cli import discover_jobs
from tests.support import assert_same_rows, run_statement

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(holdfast.__file__).parent.rglob("*.sql")
}
SQL_JOBS = sorted(SQL_STATEMENT_NAMES & set(discover_jobs()))
# On empty input, these jobs still return one row per column or column pair, while their SQL returns no rows.
FIXED_ROW_COUNTS = {"input_correlations": 231, "feature_drift": 14}


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("data", ["small_data", "odd_data", "damaged_data"])
def test_job_matches_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    expected = run_statement(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(discover_jobs()[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_handles_empty_tables(spark, empty_data, name):
    result_df = discover_jobs()[name](spark, empty_data)
    if name in FIXED_ROW_COUNTS:
        assert len(result_df.collect()) == FIXED_ROW_COUNTS[name]
    else:
        assert_same_rows(result_df, run_statement(empty_data, name))
