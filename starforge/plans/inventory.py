"""Stock positions from movement history, and the inventory policy built on them.

Movements are deduplicated (exact repeats count once) and signed by their
debit/credit indicator: ``S`` adds stock, ``H`` removes it; other indicators
are ignored. A stock position is (material, plant, storage location), with a
NULL location as a position of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import measures
from starforge.functions.calendar import year_month
from starforge.functions.decode import stock_movement_class
from starforge.functions.keys import surrogate_key
from starforge.operators.conform import trailing_months
from starforge.operators.dimensional import bounded_broadcast, snapshot_at
from starforge.operators.ranking import cumulative_share_desc, percent_rank_desc, starts_below

POSITION = ["material_id", "plant", "storage_location"]
DEFAULT_AS_OF = dt.date(2026, 8, 1)

def signed_movements(mseg: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    """Counted movement lines with signed quantity and value, deduplicated on the whole row."""
    m = mseg.where(F.col("shkzg").isin("S", "H"))
    if up_to is not None:
        m = m.where(F.col("budat") <= F.lit(up_to))
    sign = F.when(F.col("shkzg") == "S", F.lit(1)).otherwise(F.lit(-1))
    return m.distinct().select(
        F.col("matnr").alias("material_id"), F.col("werks").alias("plant"),
        F.col("lgort").alias("storage_location"), F.col("budat"), F.col("shkzg"),
        (F.col("menge") * sign).alias("qty"),
        (F.coalesce(F.col("dmbtr"), F.lit(0)) * sign).alias("value"),
        F.col("menge"))


def fct_inventory(mseg: DataFrame, products: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stock snapshot per position on ``as_of``: signed sums of all movements up to that day.

    ``product_key`` is set when the material occurs in the product dimension.
    The aggregation combines map-side, so a hot material costs no more shuffle
    than any other.
    """
    pos = signed_movements(mseg, as_of).groupBy(*POSITION).agg(
        F.sum("qty").alias("qoh"), F.sum("value").alias("val"), F.max("budat").alias("last_movement_date"))
    known = products.select(F.col("material_id").alias("__mid")).distinct()
    return (pos.join(known, pos["material_id"] == known["__mid"], "left")
            .select(
                F.when(F.col("__mid").isNotNull(), surrogate_key("material_id")).alias("product_key"),
                *POSITION,
                F.lit(as_of).alias("snapshot_date"),
                F.col("qoh").cast("decimal(15,3)").alias("quantity_on_hand"),
                F.lit(0).cast("decimal(15,3)").alias("quantity_reserved"),
                F.col("qoh").cast("decimal(15,3)").alias("quantity_available"),
                F.col("val").cast("decimal(15,2)").alias("stock_value"),
                "last_movement_date"))


def inventory_daily(mseg: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily balance per position for each day in [start, end] from its first movement on.

    Per position and movement day, one window gives the running balance and
    the next movement day; the balance holds from its day until the day before
    the next one. Each such interval, clipped to the range, expands to its
    days, so days without movement carry the previous balance and only the
    range's own days are produced. No join is needed, and a position's window
    holds at most one row per posting day.
    """
    daily = (signed_movements(mseg, end)
             .groupBy(*POSITION, "budat").agg(F.sum("qty").alias("dq"), F.sum("value").alias("dv")))
    w = Window.partitionBy(*POSITION).orderBy("budat")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    held = daily.select(
        *POSITION, "budat",
        F.sum("dq").over(running).alias("qoh"), F.sum("dv").over(running).alias("val"),
        F.coalesce(F.date_sub(F.lead("budat").over(w), 1), F.lit(end)).alias("held_to"))
    first = F.greatest(F.col("budat"), F.lit(start))
    last = F.least(F.col("held_to"), F.lit(end))
    return (held.where(first <= last)
            .select(*POSITION, F.explode(F.sequence(first, last)).alias("snapshot_date"),
                    F.col("qoh").cast("decimal(15,3)").alias("quantity_on_hand"),
                    F.col("val").cast("decimal(15,2)").alias("stock_value"),
                    F.col("budat").alias("last_movement_date")))


def monthly_stock_movements(mseg: DataFrame) -> DataFrame:
    """Receipts, issues and net change per material, plant and posting month."""
    mv = signed_movements(mseg).withColumn("year_month", year_month("budat"))
    receipts = F.sum(F.when(F.col("shkzg") == "S", F.col("menge")).otherwise(F.lit(0)))
    issues = F.sum(F.when(F.col("shkzg") == "H", F.col("menge")).otherwise(F.lit(0)))
    agg = mv.groupBy("material_id", "plant", "year_month").agg(
        receipts.cast("decimal(23,3)").alias("receipts_qty"),
        issues.cast("decimal(23,3)").alias("issues_qty"),
        F.count(F.lit(1)).alias("movements"))
    return agg.select("material_id", "plant", "year_month", "receipts_qty", "issues_qty",
                      (F.col("receipts_qty") - F.col("issues_qty")).cast("decimal(23,3)").alias("net_qty"),
                      "movements")


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from ``day``'s month."""
    y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(y, m + 1, 1)


def _trailing_lines(sales: DataFrame, dates: DataFrame, products: DataFrame, as_of: dt.date,
                    calendar_rows: int, months: int = 12) -> DataFrame:
    d = bounded_broadcast(trailing_months(dates.select("date_key", "calendar_date", "year_month"),
                                          "calendar_date", as_of, months), calendar_rows)
    p = products.select("product_key", "material_id")
    if "order_year" in sales.columns:
        # Implied by the calendar bound; lets a year-partitioned fact skip older partitions.
        sales = sales.where(F.col("order_year") >= F.lit(add_months(as_of, -months).year))
    return sales.select("date_key", "product_key", "order_quantity").join(d, "date_key").join(p, "product_key")


def sales_velocity(sales: DataFrame, dates: DataFrame, products: DataFrame, calendar_rows: int,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per product over the trailing twelve months: active months and line-level demand statistics."""
    return line_demand(sales, dates, products, calendar_rows, as_of).drop("observations")


def line_demand(sales: DataFrame, dates: DataFrame, products: DataFrame, calendar_rows: int,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``sales_velocity`` with the number of quantities that its mean is over."""
    lines = _trailing_lines(sales, dates, products, as_of, calendar_rows)
    return lines.groupBy("product_key", "material_id").agg(
        F.count_distinct("year_month").alias("active_months"),
        F.count("order_quantity").alias("observations"),
        F.sum("order_quantity").alias("total_qty_sold_12m"),
        F.avg(F.col("order_quantity").cast("double")).alias("avg_monthly_qty"),
        F.stddev_samp(F.col("order_quantity").cast("double")).alias("stddev_monthly_qty"))


def monthly_demand(sales: DataFrame, dates: DataFrame, products: DataFrame, calendar_rows: int,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per material: mean and deviation of monthly sold quantity (months without sales absent)."""
    lines = _trailing_lines(sales, dates, products, as_of, calendar_rows)
    per_month = lines.groupBy("material_id", "year_month").agg(F.sum("order_quantity").alias("mq"))
    return per_month.groupBy("material_id").agg(
        F.sum("mq").alias("total_qty_sold_12m"), F.count("mq").alias("observations"),
        F.avg(F.col("mq").cast("double")).alias("avg_monthly_qty"),
        F.stddev_samp(F.col("mq").cast("double")).alias("stddev_monthly_qty"))


POLICY_COLUMNS = [
    "material_id", "material_type_desc", "product_category", "plant", "quantity_on_hand",
    "stock_value", "days_since_movement", "avg_monthly_demand", "demand_variability",
    "inventory_turnover", "days_of_supply", "safety_stock", "reorder_point", "stock_movement_class",
    "value_percentile", "abc_class", "action_recommendation",
]


def stock_action(critical_first: bool = False) -> Column:
    """Recommended action; the first matching rule wins."""
    dead = F.col("stock_movement_class") == "Dead Stock"
    excess = F.col("days_of_supply") > 180
    below_rop = F.col("quantity_on_hand") <= F.col("reorder_point")
    critical = F.col("quantity_on_hand") <= F.col("safety_stock")
    rules = [(dead, "Write-off candidate"), (excess, "Excess - reduce orders"),
             (below_rop, "Below ROP - reorder"), (critical, "Critical - expedite")]
    if critical_first:
        rules = [rules[0], rules[3], rules[1], rules[2]]
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Healthy")


def abc_class(pct: Column, cuts: tuple[float, float] = (0.2, 0.5)) -> Column:
    return F.when(pct <= cuts[0], "A").when(pct <= cuts[1], "B").otherwise("C")


def inventory_policy(inventory: DataFrame, products: DataFrame, demand: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, critical_first: bool = False) -> DataFrame:
    """Turnover, cover, safety stock, reorder point, classes and action per stock row.

    ``demand`` has one row per material with total_qty_sold_12m (n),
    avg_monthly_qty (m), stddev_monthly_qty (s) and observations, the number of quantities in the mean. The ABC
    percentile is a global rank computed in value ranges rather than in one partition, before demand is joined.
    """
    stock = (snapshot_at(inventory, as_of)
             .select("product_key", "plant", "quantity_on_hand", "stock_value", "last_movement_date"))
    prod = products.select("product_key", "material_id", "material_type_desc", "product_category")
    dm = demand.select("material_id", F.col("total_qty_sold_12m").alias("n"), "observations",
                       F.col("avg_monthly_qty").alias("m"), F.col("stddev_monthly_qty").alias("s"))
    ranked = percent_rank_desc(stock.join(prod, "product_key"), "stock_value", "value_percentile")
    rows = ranked.join(dm, "material_id", "left").select(
        "material_id", "material_type_desc", "product_category", "plant", "quantity_on_hand",
        "stock_value", "value_percentile",
        measures.days_since("last_movement_date", as_of).alias("days_since_movement"),
        measures.default_zero("m").alias("avg_monthly_demand"),
        measures.default_zero("s").alias("demand_variability"),
        measures.inventory_turnover("n", "quantity_on_hand").alias("inventory_turnover"),
        measures.days_of_supply("quantity_on_hand", "n", "observations").alias("days_of_supply"),
        measures.safety_stock("s").alias("safety_stock"),
        measures.reorder_point("m", "s").alias("reorder_point"),
    ).withColumn("stock_movement_class", stock_movement_class("days_since_movement"))
    out = (rows.withColumn("abc_class", abc_class(F.col("value_percentile")))
           .withColumn("action_recommendation", stock_action(critical_first)))
    return out.select(*POLICY_COLUMNS).orderBy(F.desc_nulls_first("stock_value"))


def stock_value_pareto(inventory: DataFrame) -> DataFrame:
    """ABC classes by cumulative share of positive stock value (A to 80%, B to 95%)."""
    pos = inventory.where(F.col("stock_value") > 0).select(*POSITION, "stock_value")
    ranked = cumulative_share_desc(pos, "stock_value", POSITION)
    return ranked.select(
        *POSITION, "stock_value", F.col("share").alias("cumulative_share"),
        F.when(starts_below("stock_value", 80), "A").when(starts_below("stock_value", 95), "B").otherwise("C").alias("value_class"))


def dead_stock_report(inventory: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Positions with stock on hand that have not moved for more than a year."""
    days = measures.days_since("last_movement_date", as_of)
    return (inventory.where((F.col("quantity_on_hand") > 0) & (days > 365))
            .select(*POSITION, "quantity_on_hand", "stock_value", days.alias("days_since_movement")))


def negative_stock_check(inventory: DataFrame) -> DataFrame:
    """Positions whose balance is below zero."""
    return inventory.where(F.col("quantity_on_hand") < 0).select(
        *POSITION, "quantity_on_hand", "stock_value", "last_movement_date")


def stock_value_by_plant(inventory: DataFrame) -> DataFrame:
    """Positions, materials, quantity and value per plant."""
    return inventory.groupBy("plant").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("material_id").alias("materials"),
        F.sum("quantity_on_hand").cast("decimal(25,3)").alias("quantity_on_hand"),
        F.sum("stock_value").cast("decimal(25,2)").alias("stock_value"),
        F.count_if(F.col("quantity_on_hand") < 0).alias("negative_positions"))


QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.2, 0.5, 0.8, 0.9, 0.95, 0.99)


def approx_stock_value_quantiles(inventory: DataFrame,
                                 probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate stock value quantiles with a mergeable sketch: no global sort."""
    qs = inventory.where(F.col("stock_value").isNotNull()).agg(
        F.percentile_approx("stock_value", list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return qs.select(F.posexplode("q").alias("i", "v")).select(
        probs[F.col("i")].alias("probability"), F.col("v").cast("decimal(15,2)").alias("stock_value"))
