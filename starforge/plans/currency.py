"""Revenue in one reporting currency, at the exchange rate of the order day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.revenue import SERIES, sales_star

REPORTING_CURRENCY = "EUR"
AVERAGE_RATE = "M"


def daily_rates(tcurr: DataFrame, first: dt.date, end: dt.date, target: str = REPORTING_CURRENCY) -> DataFrame:
    """(currency, calendar_date, rate) for each day from ``first`` to before ``end`` that has a rate.

    A rate holds until the next entry of its currency. Of several entries for one day the one
    loaded last counts, then the greatest. A currency has at most one row per day.
    """
    entries = tcurr.where((F.col("kurst") == AVERAGE_RATE) & (F.col("tcurr") == target) & (F.col("ukurs") > 0))
    rates = entries.groupBy(F.col("fcurr").alias("currency"), "gdatu").agg(
        F.max(F.struct("_loaded_at", "ukurs"))["ukurs"].alias("rate"))
    following = F.lead("gdatu").over(Window.partitionBy("currency").orderBy("gdatu"))
    start = F.greatest("gdatu", F.lit(first))
    last = F.date_sub(F.least(F.coalesce("following", F.lit(end)), F.lit(end)), 1)
    return (rates.withColumn("following", following).where(start <= last)
            .select("currency", F.explode(F.sequence(start, last)).alias("calendar_date"), "rate"))


def currency_conversion(sales: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame,
                        rates: DataFrame, calendar_rows: int, target: str = REPORTING_CURRENCY) -> DataFrame:
    """Monthly revenue per region, segment and product type in the reporting currency.

    Lines are summed per day and currency before rates are joined, so the join sees few rows
    and no currency can become a hot key. Lines without a rate are counted, not converted.
    """
    values = {"gross_revenue": "net_value", "fulfilled_revenue": "fulfilled_value", "backlog_value": "open_order_value"}
    groups = ["year_month", *SERIES]
    # 21 digits for a day's sum leave room for the eight decimals of a rate.
    daily = sales_star(sales, dates, customers, products, calendar_rows).groupBy(*groups, "calendar_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(v).cast("decimal(21,2)").alias(v) for v in values.values()])
    rate = F.when(F.col("currency") == target, F.lit(1).cast("decimal(15,8)")).otherwise(F.col("rate"))
    rated = daily.join(rates, ["currency", "calendar_date"], "left").withColumn("rate", rate)
    return rated.groupBy(*groups).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("lines"))), F.lit(0)).alias("unconverted_lines"),
        *[F.round(F.sum(F.col(v) * F.col("rate")), 2).cast("decimal(30,2)").alias(name) for name, v in values.items()])
