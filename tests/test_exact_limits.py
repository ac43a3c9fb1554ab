"""Values that lie exactly on a limit or half, and products whose repeated rows differ."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions import measures
from starforge.plans import inventory, marts, sales_reports


def test_share_of_exactly_eighty_percent_ends_the_core(spark):
    sales = spark.createDataFrame([("M1", Decimal("1.28")), ("M2", Decimal("0.32"))], "material_id string, net_value decimal(15,2)")
    found = {r.material_id: r.is_core for r in sales_reports.pareto(sales, "material_id").collect()}
    assert found == {"M1": True, "M2": False}


def test_stock_classes_end_exactly(spark):
    values = [("a", "128.00"), ("b", "24.00"), ("c", "8.00")]
    stock = spark.createDataFrame([(m, "1", None, Decimal(v)) for m, v in values],
                                  "material_id string, plant string, storage_location string, stock_value decimal(15,2)")
    assert {r.material_id: r.value_class for r in inventory.stock_value_pareto(stock).collect()} == {
        "a": "A", "b": "B", "c": "C"}


def test_half_a_day_of_supply_rounds_up(spark):
    rows = spark.createDataFrame([(Decimal("147.000"), Decimal("28.000"), 3), (Decimal("-147.000"), Decimal("28.000"), 3),
                                  (Decimal("5.000"), None, 0), (Decimal("5.000"), Decimal("0.000"), 2)],
                                 "on_hand decimal(15,3), demand decimal(25,3), observations long")
    days = measures.days_of_supply("on_hand", "demand", "observations")
    assert [r[0] for r in rows.select(days).collect()] == [473, -473, 999, 999]


def test_least_whole_product_row_gives_the_attributes(spark, sf0001):
    products = jobs.dim_product(spark, sf0001)
    one = products.where("material_id IS NOT NULL").limit(1)
    # By type code the service comes first, by description the finished good would.
    repeats = one.withColumns({"material_type": F.lit("FERT"), "material_type_desc": F.lit("Finished Good")}).unionByName(
        one.withColumns({"material_type": F.lit("DIEN"), "material_type_desc": F.lit("Service")}))
    key = one.first().product_key
    sales = jobs.fct_sales(spark, sf0001).limit(1).withColumn("product_key", F.lit(key))
    customers = jobs.dim_customer(spark, sf0001)
    dates = jobs.dim_date(spark, sf0001).where(F.col("calendar_date") < dt.date(2020, 1, 2))
    found = marts.sales_enriched(sales, customers.limit(0), repeats, dates).collect()
    assert [r.material_type_desc for r in found] == ["Service"]
