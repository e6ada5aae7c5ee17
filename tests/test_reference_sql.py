"""Each job with a reference statement returns the statement's rows."""

import pytest

from cauce import jobs
from cauce.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

QUERIES = reference_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, medium, name):
    df = getattr(jobs, name)(spark, medium)
    cols = df.columns
    con = duckdb_over(medium)
    assert_same_rows(rows_of_spark(df, cols), rows_of_duckdb(con, QUERIES[name], cols), name)
