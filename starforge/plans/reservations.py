"""Stock that is promised: open reservations against the stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.inventory import POSITION


def open_reservation_items(resb: DataFrame) -> DataFrame:
    """The latest state of each reservation item that still waits for a withdrawal, with its open quantity.

    Of several extracts of an item the one loaded last counts, among equals the greatest row.
    """
    item = F.max(F.struct("_loaded_at", F.struct(*resb.columns).alias("row"))).alias("latest")
    closed = F.coalesce("kzear", F.lit(False)) | F.coalesce("xloek", F.lit(False))
    return (resb.groupBy("rsnum", "rspos").agg(item).select("latest.row.*")
            .withColumn("open_quantity", F.col("bdmng") - F.coalesce("enmng", F.lit(0)))
            .where((F.col("open_quantity") > 0) & ~closed))


def inventory_reservations(resb: DataFrame, stock: DataFrame) -> DataFrame:
    """Reserved, present and available quantity of each stock position that has a reservation or stock.

    Both inputs are summed per position in one grouping, so positions found in only one of
    them need no outer join and a missing storage location matches itself.
    """
    reserved = open_reservation_items(resb).select(
        F.col("matnr").alias("material_id"), F.col("werks").alias("plant"), F.col("lgort").alias("storage_location"),
        F.lit(1).alias("items"), F.col("open_quantity").alias("reserved"), F.col("bdter").alias("required"))
    present = stock.select(*POSITION, F.lit(0).alias("items"), F.col("quantity_on_hand").alias("present"))
    sums = reserved.unionByName(present, allowMissingColumns=True).groupBy(*POSITION).agg(
        F.sum("items").alias("open_reservations"),
        F.coalesce(F.sum("reserved"), F.lit(0)).cast("decimal(25,3)").alias("quantity_reserved"),
        F.min("required").alias("earliest_requirement"),
        F.coalesce(F.sum("present"), F.lit(0)).cast("decimal(15,3)").alias("quantity_on_hand"))
    return sums.withColumn("quantity_available",
                           (F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("decimal(25,3)"))
