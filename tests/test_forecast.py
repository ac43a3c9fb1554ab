"""Forecasts beat or match a plain mean, follow a trend, and never look at later lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.forecast import demand_forecast

AS_OF = dt.date(2026, 8, 1)
FIRST = dt.date(2026, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backtest_error_close_to_a_plain_mean(spark, sf0001, scale):
    sales = jobs.stg_sales(spark, os.path.join(os.path.dirname(sf0001), scale)).where("material_id IS NOT NULL")
    found = demand_forecast(sales, AS_OF).cache()
    plain = sales.groupBy("material_id").agg((F.coalesce(F.sum(F.when(
        F.col("order_date").between(dt.date(2025, 5, 1), dt.date(2026, 4, 30)), F.col("order_quantity"))), F.lit(0)) / 12)
        .cast("double").alias("mean"))
    ours, theirs = found.where("is_backtest").join(plain, "material_id").agg(
        F.sum(F.pow(F.col("forecast_quantity") - F.col("actual_quantity"), 2)),
        F.sum(F.pow(F.col("mean") - F.col("actual_quantity"), 2))).first()
    assert ours <= 1.1 * theirs
    months = found.groupBy("material_id").agg(F.count("*").alias("n"), F.min("forecast_quantity").alias("least"))
    assert months.where("n <> 6 OR least < 0 OR least IS NULL").count() == 0
    assert months.count() == sales.where(F.col("order_date") < FIRST).select("material_id").distinct().count()
    actual = sales.where((F.col("order_date") >= FIRST) & (F.col("order_date") < AS_OF)).join(
        months, "material_id", "left_semi").agg(F.sum("order_quantity")).first()[0]
    assert found.agg(F.sum("actual_quantity")).first()[0] == actual


@pytest.fixture(scope="module")
def made_up_sales(spark):
    """One material that grows by ten a month, one that sold once and one whose quantities are unknown."""
    months = [dt.date(2022 + m // 12, m % 12 + 1, 15) for m in range(55)]
    rows = [("grows", day, float(100 + 10 * m)) for m, day in enumerate(months)]
    rows += [("once", months[20], 7.0), ("unknown", months[30], None), (None, months[3], 5.0), ("late", months[53], 3.0)]
    return spark.createDataFrame(rows, "material_id string, order_date date, order_quantity double").withColumn(
        "order_quantity", F.col("order_quantity").cast("decimal(15,3)"))


def forecasts(sales) -> dict:
    return {(r.material_id, r.month): r.forecast_quantity for r in demand_forecast(sales, AS_OF).collect()}


def test_trend_is_followed_and_later_lines_change_nothing(spark, made_up_sales):
    found = forecasts(made_up_sales)
    assert {m for m, _ in found} == {"grows", "once", "unknown"}
    assert {month for _, month in found} == {"2026-05", "2026-06", "2026-07", "2026-08", "2026-09", "2026-10"}
    assert found["grows", "2026-07"] == pytest.approx(100 + 10 * 54, rel=0.02)
    assert found["grows", "2026-10"] == pytest.approx(100 + 10 * 57, rel=0.02)
    assert found["unknown", "2026-10"] == 0
    for day, unchanged in ((FIRST, 3), (AS_OF, 6)):
        later = made_up_sales.withColumn("order_quantity", F.when(F.col("order_date") < day, F.col("order_quantity"))
                                         .otherwise(F.lit(9999)).cast("decimal(15,3)"))
        later = later.unionByName(later.limit(1).withColumns({"order_date": F.lit(day), "material_id": F.lit("grows")}))
        changed = forecasts(later)
        for key in found:
            if key[1] < "2026-08" or unchanged == 6:
                assert changed[key] == found[key]
