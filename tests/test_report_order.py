"""Reports come sorted as their readers expect, NULLs where the descending order puts them."""

import pytest

from starforge import jobs


def falling(value) -> tuple:
    """Sort key of a descending order with NULL first."""
    return (value is not None, -value if value is not None else 0)


@pytest.mark.parametrize("report", [jobs.revenue_trend, jobs.revenue_trend_calendar])
def test_revenue_is_sorted_by_month_then_value(spark, sf0001, report):
    rows = [(r.calendar_year, r.calendar_month, r.gross_revenue) for r in report(spark, sf0001).collect()]
    assert len(rows) > 100
    assert rows == sorted(rows, key=lambda row: [falling(v) for v in row])


def test_stock_policy_is_sorted_by_value(spark, sf0001):
    values = [r.stock_value for r in jobs.inventory_policy(spark, sf0001).collect()]
    assert len(values) > 10
    assert values == sorted(values, key=falling)


def test_cohorts_are_sorted_by_month_and_offset(spark, sf0001):
    rows = [(r.cohort_month, r.months_since_first) for r in jobs.cohort_retention(spark, sf0001).collect()]
    assert len(rows) > 10
    assert rows == sorted(rows)
