"""Purchasing reports over the staged purchase order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lead(df: DataFrame) -> F.Column:
    return F.datediff(F.col("delivery_date"), F.col("order_date"))


def purchase_spend_by_vendor(stg_purchase_orders: DataFrame) -> DataFrame:
    """Lines, orders, quantity and spend per vendor, order year and currency (never converted)."""
    return (stg_purchase_orders.withColumn("order_year", F.year("order_date"))
            .groupBy("vendor_id", "order_year", "currency").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct("po_number").alias("orders"),
                F.sum("order_quantity").alias("quantity"),
                F.sum("net_value").alias("spend")))


def purchase_lead_time_by_vendor(stg_purchase_orders: DataFrame) -> DataFrame:
    """Planned lead time statistics per vendor; lines missing a date are counted, not averaged."""
    lead = _lead(stg_purchase_orders)
    return (stg_purchase_orders.withColumn("__lead", lead).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("__lead").cast("double").alias("avg_lead_time_days"),
        F.min("__lead").alias("min_lead_time_days"),
        F.max("__lead").alias("max_lead_time_days"),
        F.count_if(F.col("__lead") < 0).alias("negative_lines"),
        F.count_if(F.col("__lead").isNull()).alias("missing_lead_lines")))


def negative_lead_time_lines(stg_purchase_orders: DataFrame) -> DataFrame:
    """Lines whose planned delivery date lies before the order date."""
    return (stg_purchase_orders.where(F.col("delivery_date") < F.col("order_date"))
            .select("po_number", "po_item", "vendor_id", "order_date", "delivery_date",
                    _lead(stg_purchase_orders).alias("lead_time_days")))
