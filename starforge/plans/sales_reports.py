"""Sales reports over the staged sales lines: backlog and Pareto concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import year_month
from starforge.functions.numeric import percent
from starforge.operators.ranking import cumulative_share_desc, starts_below


def open_order_backlog(stg_sales: DataFrame) -> DataFrame:
    """Open lines, orders and value per plant and order month."""
    open_lines = stg_sales.where(F.col("processing_status").isin("not_processed", "partially_processed"))
    return (open_lines.withColumn("year_month", year_month("order_date"))
            .groupBy("plant", "year_month").agg(
                F.count(F.lit(1)).alias("open_lines"),
                F.count_distinct("sales_order_id").alias("open_orders"),
                F.sum("net_value").alias("backlog_value")))


def pareto(stg_sales: DataFrame, entity: str, cutoff: int = 80) -> DataFrame:
    """Entities by descending revenue with cumulative share; ``is_core`` marks the shortest
    prefix reaching ``cutoff`` % of the revenue of all entities with positive revenue.

    The running total is computed in value ranges, never in a single partition.
    """
    rev = (stg_sales.where(F.col(entity).isNotNull()).groupBy(entity)
           .agg(F.sum("net_value").alias("revenue"))
           .where(F.col("revenue") > 0))
    ranked = cumulative_share_desc(rev, "revenue", [entity])
    return ranked.select(entity, "revenue", F.col("rank_position").alias("revenue_rank"),
                         F.col("share").alias("cumulative_share"),
                         starts_below("revenue", cutoff).alias("is_core"))


# Order types that staging removes: returns and credit memos.
RETURN_ORDER_TYPE = "ZRE"
CREDIT_ORDER_TYPE = "ZCR"


def returns_by_month(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Per order month: lines and value of sales, return and credit documents, and the return
    rate (return value x 100 / sales value, exact, half up).

    Lines pair header and item rows on the raw order number, as staging does;
    untyped headers count in none of the three classes.
    """
    auart = F.col("h.auart")
    is_return = auart == RETURN_ORDER_TYPE
    is_credit = auart == CREDIT_ORDER_TYPE
    is_sale = ~auart.isin(RETURN_ORDER_TYPE, CREDIT_ORDER_TYPE)
    lines = vbak.alias("h").join(vbap.alias("i"), F.col("h.vbeln") == F.col("i.vbeln"))
    value = F.col("i.netwr")
    out = lines.groupBy(year_month(F.col("h.erdat")).alias("year_month")).agg(
        F.count_if(is_sale).alias("sales_lines"),
        F.sum(F.when(is_sale, value)).alias("sales_value"),
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, value)).alias("return_value"),
        F.count_if(is_credit).alias("credit_lines"),
        F.sum(F.when(is_credit, value)).alias("credit_value"))
    return out.withColumn("return_rate_pct", percent(F.col("return_value"), F.col("sales_value")))
