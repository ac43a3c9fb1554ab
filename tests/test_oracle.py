"""Every job with a DuckDB statement returns the same multiset of rows as that statement."""

import pytest

from compare import diff, duck_rows, duckdb_connection, spark_rows
from starforge import jobs
from starforge.oracle import oracle_statements

STATEMENTS = oracle_statements()
SLOW = {"incremental_sales_load", "customer_scd2_merge", "stream_daily_revenue"}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_small(spark, sf0001, name):
    con = duckdb_connection(sf0001)
    result = diff(spark_rows(getattr(jobs, name)(spark, sf0001)), duck_rows(con, STATEMENTS[name]))
    assert not result, result


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if n not in SLOW))
def test_job_matches_statement_on_odd_rows(spark, odd_dir, name):
    """The odd tables carry NULLs, repeated rows and repeated keys."""
    con = duckdb_connection(odd_dir)
    result = diff(spark_rows(getattr(jobs, name)(spark, odd_dir)), duck_rows(con, STATEMENTS[name]))
    assert not result, result


def test_result_column_types(spark, sf0001):
    df = jobs.revenue_trend(spark, sf0001)
    types = dict(df.dtypes)
    assert types["gross_revenue"] == "decimal(25,2)"
    assert types["yoy_growth_pct"] == "decimal(38,2)"
    assert types["revenue_rank"] == "int"
    assert types["avg_unit_price"] == "double"
    cohorts = dict(jobs.cohort_retention(spark, sf0001).dtypes)
    assert cohorts["retention_rate"] == "decimal(10,2)"
    policy = dict(jobs.inventory_policy(spark, sf0001).dtypes)
    assert policy["inventory_turnover"] == "decimal(20,2)"
    assert policy["days_of_supply"] == "bigint"
