"""Invariants over whole job results: independence from partition counts, and identities that
must hold whatever the data."""

from decimal import Decimal

import pytest

from compare import diff, spark_rows
from starforge import jobs

PARTITION_SENSITIVE = ["revenue_trend", "cohort_retention", "pareto_customers", "inventory_policy",
                       "stock_value_pareto", "top_customers_by_region"]


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(getattr(jobs, name)(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(few, many)


def test_offset_zero_retention_is_complete(spark, odd_dir):
    rows = jobs.cohort_retention(spark, odd_dir).where("months_since_first = 0").collect()
    assert rows and all(r.retention_rate == Decimal("100.00") and r.active_customers == r.cohort_size
                        for r in rows)


def test_monthly_shares_sum_to_about_100(spark, sf0001):
    from pyspark.sql import functions as F
    sums = (jobs.revenue_trend(spark, sf0001).where(F.col("revenue_share_pct").isNotNull())
            .groupBy("calendar_year", "calendar_month").agg(F.sum("revenue_share_pct").alias("s")).collect())
    assert sums and all(abs(float(r.s) - 100.0) < 0.01 * 60 for r in sums)


def test_fact_keeps_every_staged_line(spark, odd_dir):
    staged = jobs.stg_sales(spark, odd_dir).count()
    fact = jobs.fct_sales(spark, odd_dir)
    keys = fact.select("sales_order_id", "line_item").distinct().count()
    assert fact.count() >= staged and keys == jobs.stg_sales(spark, odd_dir).select(
        "sales_order_id", "line_item").distinct().count()


def test_pareto_shares_rise_to_one(spark, odd_dir):
    rows = sorted(jobs.pareto_customers(spark, odd_dir).collect(), key=lambda r: r.revenue_rank)
    shares = [r.cumulative_share for r in rows]
    assert shares == sorted(shares) and abs(shares[-1] - 1.0) < 1e-12
    assert [r.revenue_rank for r in rows] == list(range(1, len(rows) + 1))
    core = [r.is_core for r in rows]
    assert core == sorted(core, reverse=True)  # a prefix of the ranking
