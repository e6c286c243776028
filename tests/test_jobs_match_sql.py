"""Test that every job with a SQL equivalent matches DuckDB's result and uses a scalable query plan."""

import inspect

import pytest

from rankcast.plans.catalog import JOBS
from tests.support import assert_matches_sql, assert_scalable_plan

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_with_scalable_plan_on_sample_data(spark, small_data, name):
    result = JOBS[name](spark, small_data)
    assert_scalable_plan(result)
    assert_matches_sql(result, SQL_BY_JOB[name], small_data)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_many_tasks_and_different_time_zone(
    spark, awkward_data, many_tasks, settings, name
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_matches_sql(JOBS[name](spark, awkward_data), SQL_BY_JOB[name], awkward_data)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(JOBS[name](spark, empty_data), SQL_BY_JOB[name], empty_data)
