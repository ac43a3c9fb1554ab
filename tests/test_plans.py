"""Physical plans: filters reach the scan, no Cartesian products, no Python in the hot path,
and no window that gathers fact-sized data into a single partition."""

import contextlib
import io

import pytest

from starforge import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: _plan(getattr(jobs, name)(spark, sf0001)) for name in (
        "stg_sales", "revenue_trend", "cohort_retention", "inventory_policy", "pareto_customers",
        "top_customers_by_region", "fct_sales_point_in_time", "sales_velocity")}


def test_order_type_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.stg_sales(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("auart" in line for line in pushed)


def test_no_cartesian_or_python(plans):
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_global_ranking_has_no_single_partition_window(spark, sf0001):
    plan = _plan(jobs.inventory_policy(spark, sf0001))
    assert "SinglePartition" not in plan


def test_top_k_limits_before_the_shuffle(plans):
    assert "WindowGroupLimit" in plans["top_customers_by_region"]


def test_calendar_is_broadcast(plans):
    assert "BroadcastHashJoin" in plans["revenue_trend"]


@pytest.mark.parametrize("job", ["quality_report", "check_relationships"])
def test_foreign_keys_are_counted_before_they_are_looked_up(spark, sf0001, job):
    """Otherwise all rows of a frequent customer or material meet in one task of the join."""
    nodes = [line.lstrip(" :+-") for line in _plan(getattr(jobs, job)(spark, sf0001)).splitlines()]
    joins = [i for i, node in enumerate(nodes) if "Join LeftAnti" in node or "Join LeftOuter" in node]
    assert len(joins) >= 3
    for i in joins:
        child = next(n for n in nodes[i + 1:] if not n.startswith(("Sort ", "Exchange", "Project", "Filter")))
        assert child.startswith("HashAggregate"), nodes[i:i + 5]


def test_trailing_demand_prunes_fact_years(spark, sf0001):
    text = _plan(jobs.sales_velocity(spark, sf0001))
    scan = text.split("Scan parquet spark_catalog.erp_analytics.fct_sales", 2)[-1]
    assert "PartitionFilters: [isnotnull(order_year" in scan and ">= 2025" in scan
