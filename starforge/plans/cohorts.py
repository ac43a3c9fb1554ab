"""Customer acquisition and retention over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import month_offset, year_month
from starforge.functions.numeric import approx_distinct, count_percent
from starforge.operators.dimensional import bounded_broadcast


def dated_sales(sales: DataFrame, dates: DataFrame, calendar_rows: int) -> DataFrame:
    d = bounded_broadcast(dates.select("date_key", "year_month", "calendar_date"), calendar_rows)
    return sales.select("date_key", "customer_key").join(d, "date_key")


def first_purchase(sales: DataFrame, dates: DataFrame, calendar_rows: int) -> DataFrame:
    """Acquisition month and first purchase date per customer key; NULL keys form one group."""
    return dated_sales(sales, dates, calendar_rows).groupBy("customer_key").agg(
        F.min("year_month").alias("cohort_month"),
        F.min("calendar_date").alias("first_purchase_date"))


def cohort_retention(sales: DataFrame, dates: DataFrame, calendar_rows: int) -> DataFrame:
    """Share of each first-purchase cohort active n months later, with a rolling mean.

    One shuffle gathers each customer's distinct active months (at most one per
    calendar month, so the set is bounded by the calendar, not the data); the
    cohort is the least of them. A second, small aggregation counts customers
    per (cohort, offset). Cohort size is the offset-0 count, since every
    customer is active in its own cohort month.
    """
    months = (dated_sales(sales, dates, calendar_rows)
              .where(F.col("customer_key").isNotNull())
              .groupBy("customer_key")
              .agg(F.collect_set("year_month").alias("months")))
    cells = (months.select(F.array_min("months").alias("cohort_month"),
                           F.explode("months").alias("activity_month"))
             .withColumn("months_since_first", month_offset("activity_month", "cohort_month"))
             .groupBy("cohort_month", "months_since_first")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    by_cohort = Window.partitionBy("cohort_month")
    rolling = (Window.partitionBy("months_since_first").orderBy("cohort_month")
               .rowsBetween(-2, 0))
    out = (cells.where(F.col("months_since_first") >= 0)
           .withColumn("cohort_size",
                       F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers")))
                       .over(by_cohort))
           .withColumn("retention_rate", count_percent("active_customers", "cohort_size"))
           .withColumn("rolling_avg_retention", F.avg(F.col("retention_rate").cast("double")).over(rolling)))
    return (out.select("cohort_month", F.col("cohort_size").cast("bigint"), "months_since_first",
                       F.col("active_customers").cast("bigint"), "retention_rate",
                       "rolling_avg_retention")
            .orderBy("cohort_month", "months_since_first"))


def monthly_active_customers(stg_sales: DataFrame) -> DataFrame:
    """Distinct buying customers, orders, lines and value per order month."""
    return (stg_sales.withColumn("year_month", year_month("order_date"))
            .groupBy("year_month").agg(
                F.count_distinct("customer_id").alias("active_customers"),
                F.count_distinct("sales_order_id").alias("orders"),
                F.count(F.lit(1)).alias("lines"),
                F.sum("net_value").alias("net_value")))


def approx_monthly_active_customers(stg_sales: DataFrame) -> DataFrame:
    """HLL-sketch estimates of distinct customers and orders per order month."""
    return (stg_sales.withColumn("year_month", year_month("order_date"))
            .groupBy("year_month").agg(
                approx_distinct("customer_id").alias("approx_customers"),
                approx_distinct("sales_order_id").alias("approx_orders")))
