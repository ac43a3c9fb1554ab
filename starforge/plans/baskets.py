"""Materials that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Materials of one basket that a task pairs with as many others.
BLOCK_MATERIALS = 1000


def basket_pairs(baskets: DataFrame, block_materials: int = BLOCK_MATERIALS) -> DataFrame:
    """(material_a, material_b, orders_together) for all pairs of materials that share a basket.

    ``baskets`` holds distinct (sales_order_id, material_id). The pairs of a basket grow with the square of its
    size, so a large one is dealt into blocks of materials, and each two blocks meet under a key of their
    own: its pairs are made by many tasks. Most baskets have one block and are joined as they are. Pairs are
    counted where they arise, before they are shuffled.
    """
    sizes = baskets.groupBy("sales_order_id").agg(
        F.ceil(F.count(F.lit(1)) / block_materials).cast("int").alias("blocks"))
    dealt = (baskets.join(sizes, "sales_order_id")
             .withColumn("block", F.pmod(F.xxhash64("material_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("sales_order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "material_id"))
    a, b = dealt.alias("a"), dealt.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("sales_order_id", "low", "high")]
    # Two materials of one block meet only where that block meets itself.
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    return (a.join(b, [*same_cell, once, F.col("a.material_id") < F.col("b.material_id")])
            .groupBy(F.col("a.material_id").alias("material_a"), F.col("b.material_id").alias("material_b"))
            .agg(F.count(F.lit(1)).alias("orders_together")))


def products_bought_together(sales: DataFrame, block_materials: int = BLOCK_MATERIALS) -> DataFrame:
    """Support, confidence and lift of every pair of materials found in one order of ``stg_sales``.

    A basket is the set of materials of an order; repeated lines and quantities don't matter, and orders
    without a material are none.
    """
    baskets = sales.where(F.col("material_id").isNotNull()).select("sales_order_id", "material_id").distinct()
    orders = baskets.groupBy("material_id").agg(F.count(F.lit(1)).alias("orders"))
    number = baskets.agg(F.count_distinct("sales_order_id")).scalar()
    counted = (basket_pairs(baskets, block_materials)
               .join(orders.select(F.col("material_id").alias("material_a"), F.col("orders").alias("orders_a")), "material_a")
               .join(orders.select(F.col("material_id").alias("material_b"), F.col("orders").alias("orders_b")), "material_b")
               .withColumn("baskets", number))
    together = F.col("orders_together").cast("double")
    return counted.select(
        "material_a", "material_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("baskets")).alias("support"), (together / F.col("orders_a")).alias("confidence_a_b"),
        (together / F.col("orders_b")).alias("confidence_b_a"),
        (together * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
