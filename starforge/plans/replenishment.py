"""Purchase proposals: what is free, expected and promised of each material against its reorder point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import measures
from starforge.operators.dimensional import latest_per_key
from starforge.plans import staging
from starforge.sources.raw import DOCUMENT_KEYS

OPEN_SALES = ("not_processed", "partially_processed")
OPEN_PURCHASES = ("created", "released")


def current_documents(extract: DataFrame, name: str) -> DataFrame:
    """The row of each document that was loaded last, among equals the greatest."""
    return latest_per_key(extract, DOCUMENT_KEYS[name], "_loaded_at")


def replenishment_plan(products: DataFrame, reservations: DataFrame, demand: DataFrame,
                       documents: dict[str, DataFrame]) -> DataFrame:
    """Per material of the product dimension: projected stock, reorder point and the quantity to buy.

    ``reservations`` has quantity_available per stock position, ``demand`` the order lines' mean and deviation per
    material, ``documents`` the extracts vbak, vbap, ekko and ekpo. All quantities are summed in one grouping
    by material, so materials found in only some of the inputs need no outer joins.
    """
    current = {name: current_documents(extract, name) for name, extract in documents.items()}
    sales = staging.stg_sales(current["vbak"], current["vbap"]).where(F.col("processing_status").isin(*OPEN_SALES))
    purchases = staging.stg_purchase_orders(current["ekko"], current["ekpo"]).where(F.col("po_status").isin(*OPEN_PURCHASES))
    parts = [reservations.select("material_id", F.col("quantity_available").alias("available_quantity")),
             sales.select("material_id", F.col("order_quantity").alias("open_sales_quantity")),
             purchases.select("material_id", F.col("order_quantity").alias("open_purchase_quantity"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = ["available_quantity", "open_sales_quantity", "open_purchase_quantity"]
    sums = rows.groupBy("material_id").agg(*[F.sum(c).alias(c) for c in names])
    reorder = demand.select("material_id", measures.reorder_point(
        "avg_monthly_qty", measures.default_zero("stddev_monthly_qty")).alias("reorder_point"))
    plan = (products.select("material_id").distinct().join(sums, "material_id", "left").join(reorder, "material_id", "left")
            .select("material_id", *[F.coalesce(c, F.lit(0)).cast("decimal(25,3)").alias(c) for c in names],
                    F.coalesce("reorder_point", F.lit(0)).cast("long").alias("reorder_point")))
    projected = F.col("available_quantity") + F.col("open_purchase_quantity") - F.col("open_sales_quantity")
    return plan.withColumn("projected_quantity", projected.cast("decimal(25,3)")).select(
        "material_id", *names, "projected_quantity", "reorder_point",
        F.greatest(F.col("reorder_point") - F.col("projected_quantity"), F.lit(0)).cast("decimal(25,3)").alias("proposed_quantity"))
