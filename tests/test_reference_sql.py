"""Every job that has reference SQL returns exactly that SQL's rows."""

import pytest

from registrar import jobs
from registrar.sql import reference_sql, reference_sql_names
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_sql(df, odd_dir, reference_sql(name))
