"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from oddsmith.jobs import all_jobs
from oddsmith.plans import (
    betting_sql,
    features_sql,
    forecasts_sql,
    history_sql,
    models_sql,
    names_sql,
    odds_sql,
    training_sql,
)
from oddsmith.streaming import final_tables_sql
from tests.support import assert_same_rows, rows_of, run_sql, run_cases_concurrently

SQL_MODULES = (
    history_sql,
    features_sql,
    names_sql,
    odds_sql,
    training_sql,
    models_sql,
    forecasts_sql,
    betting_sql,
    final_tables_sql,
)
SQL_BY_JOB = {
    name: vars(module)[name.upper()]
    for name in all_jobs()
    for module in SQL_MODULES
    if name.upper() in vars(module)
}


@pytest.fixture(scope="module")
def results(request, spark, messy_dir):
    return run_cases_concurrently(
        request, lambda job_name: rows_of(all_jobs()[job_name](spark, messy_dir))
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(messy_dir, results, name):
    actual = results[name].result()
    expected = run_sql(messy_dir, SQL_BY_JOB[name])
    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])
