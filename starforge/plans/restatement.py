"""How reported revenue changes after the fact, as documents arrive late or are changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import utc_date, year_month

FIRST_REPORT = dt.date(2020, 2, 1)
LAST_REPORT = dt.date(2026, 8, 1)


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def known_versions(extract: DataFrame, key: list[str]) -> DataFrame:
    """The version of each document known at month starts: valid from ``known_from`` to before ``known_to``.

    Of the versions first known at the same month start, the one loaded last counts, among
    equals the greatest row. ``known_to`` is NULL for the latest version.
    """
    latest = F.max(F.struct("_loaded_at", F.struct(*extract.columns).alias("row")))["row"].alias("row")
    versions = extract.groupBy(*key, _next_month(utc_date("_loaded_at")).alias("known_from")).agg(latest)
    following = F.lead("known_from").over(Window.partitionBy(*key).orderBy("known_from"))
    return versions.select("row.*", "known_from", following.alias("known_to"))


def revenue_as_known(vbak: DataFrame, vbap: DataFrame, first: dt.date = FIRST_REPORT, last: dt.date = LAST_REPORT) -> DataFrame:
    """Lines and value per order month, as known at each month start after it, with the change since the one before.

    A line counts while its header's and its item's version are both current. Its value is
    added where that begins and taken off where it ends, so each line gives two rows at most
    and only the sums per month are carried forward.
    """
    headers = known_versions(vbak, ["vbeln"])
    headers = headers.where(~F.col("auart").isin("ZRE", "ZCR")).select(
        "vbeln", "erdat", F.col("known_from").alias("header_from"), F.col("known_to").alias("header_to"))
    items = known_versions(vbap, ["vbeln", "posnr"]).select("vbeln", "netwr", "known_from", "known_to")
    starts = F.greatest("header_from", "known_from", _next_month(F.col("erdat")), F.lit(first))
    lines = headers.join(items, "vbeln").select(
        year_month("erdat").alias("order_month"), F.coalesce("netwr", F.lit(0)).alias("value"),
        starts.alias("starts"), F.least("header_to", "known_to").alias("ends"))
    lines = lines.where((F.col("starts") <= F.lit(last)) & (F.col("ends").isNull() | (F.col("starts") < F.col("ends"))))
    changes = lines.select("order_month", F.explode(F.array(
        F.struct(F.col("starts").alias("known_at"), F.lit(1).alias("lines"), F.col("value").cast("decimal(16,2)").alias("value")),
        F.struct(F.col("ends").alias("known_at"), F.lit(-1).alias("lines"), (-F.col("value")).cast("decimal(16,2)").alias("value")),
    )).alias("step")).select("order_month", "step.*").where(F.col("known_at") <= F.lit(last))
    monthly = changes.groupBy("order_month", "known_at").agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    month_starts = monthly.groupBy("order_month").agg(F.min("known_at").alias("since")).select(
        "order_month", F.explode(F.sequence(F.col("since"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("known_at"))
    so_far = Window.partitionBy("order_month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce("value", F.lit(0))
    return month_starts.join(monthly, ["order_month", "known_at"], "left").select(
        "order_month", "known_at", F.sum(F.coalesce("lines", F.lit(0))).over(so_far).alias("lines"),
        F.sum(change).over(so_far).cast("decimal(25,2)").alias("net_value"), change.cast("decimal(25,2)").alias("change"))
