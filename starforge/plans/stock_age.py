"""Age of the stock on hand, if the oldest receipts are used up first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.inventory import DEFAULT_AS_OF, POSITION, signed_movements

# Greatest age in days of each band but the last.
AGE_BANDS = {"qty_to_90": 90, "qty_91_to_180": 180, "qty_181_to_365": 365}


def stock_age_fifo(mseg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quantity on hand by age band for each position with stock.

    What is on hand are the newest receipts, taken backwards until they add up to it.
    Movements are summed per posting day first, so a position's window holds a row per day
    however many movements it has.
    """
    daily = signed_movements(mseg, as_of).groupBy(*POSITION, "budat").agg(
        F.sum("qty").alias("net"), F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))).alias("received"))
    position = Window.partitionBy(*POSITION)
    newer = position.orderBy(F.desc("budat")).rowsBetween(Window.unboundedPreceding, -1)
    left = daily.select(*POSITION, "budat", "received", F.sum("net").over(position).alias("on_hand"),
                        F.coalesce(F.sum("received").over(newer), F.lit(0)).alias("newer"))
    left = left.where((F.col("received") > 0) & (F.col("on_hand") > F.col("newer"))).select(
        *POSITION, "budat", "on_hand", F.least(F.col("received"), F.col("on_hand") - F.col("newer")).alias("qty"),
        F.datediff(F.lit(as_of), "budat").alias("age"))
    bands, above = [], -1
    for name, most in AGE_BANDS.items():
        bands.append((name, (F.col("age") > above) & (F.col("age") <= most)))
        above = most
    bands.append((f"qty_over_{above}", F.col("age") > above))
    return left.groupBy(*POSITION).agg(
        F.first("on_hand").cast("decimal(15,3)").alias("quantity_on_hand"),
        *[F.sum(F.when(within, F.col("qty")).otherwise(F.lit(0))).cast("decimal(15,3)").alias(name) for name, within in bands],
        F.min("budat").alias("oldest_receipt_date"))
