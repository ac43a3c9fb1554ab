"""The declared data checks of the warehouse, and reports built from them.

Fifty checks guard the three layers: keys of the raw extracts, required and
unique columns of the staging models and marts, the accepted material types,
the facts' foreign keys, and two business rules on the sales fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.decode import ACCEPTED_MATERIAL_TYPES
from starforge.operators import quality as q
from starforge.operators.dimensional import missing_parents

# Declared checks per table: columns that must be set and unique, columns that must be set.
SOURCE_NOT_NULL_UNIQUE = [("kna1", "kunnr"), ("mara", "matnr"), ("vbak", "vbeln"), ("lfa1", "lifnr"),
                          ("ekko", "ebeln")]
SOURCE_NOT_NULL = [("vbap", "vbeln")]
MODEL_NOT_NULL_UNIQUE = [
    ("stg_customers", "customer_id"), ("stg_materials", "material_id"), ("stg_vendors", "vendor_id"),
    ("dim_customer", "customer_key"), ("dim_date", "date_key"), ("dim_date", "calendar_date"),
    ("dim_product", "product_key"), ("dim_product", "material_id"), ("dim_vendor", "vendor_key"),
    ("dim_vendor", "vendor_id"), ("fct_sales", "sales_key"), ("fct_purchase_orders", "purchase_key"),
]
MODEL_NOT_NULL = [
    ("stg_customers", "customer_name"), ("stg_customers", "country_code"),
    ("stg_materials", "material_type"), ("stg_sales", "sales_order_id"), ("stg_sales", "customer_id"),
    ("stg_sales", "net_value"), ("stg_purchase_orders", "po_number"), ("dim_customer", "customer_id"),
    ("fct_sales", "net_value"),
]
ACCEPTED_VALUES = [("stg_materials", "material_type", ACCEPTED_MATERIAL_TYPES)]
RELATIONSHIPS = [("fct_sales", "customer_key", "dim_customer", "customer_key"),
                 ("fct_sales", "product_key", "dim_product", "product_key"),
                 ("fct_purchase_orders", "vendor_key", "dim_vendor", "vendor_key")]
# Accepted ranges of the fact measures, both ends inclusive.
VALUE_RANGES = [("fct_sales", "order_quantity", 0, 1_000_000, "sales_key"),
                ("fct_sales", "net_value", 0, 100_000_000, "sales_key"),
                ("fct_purchase_orders", "order_quantity", 0, 1_000_000, "purchase_key"),
                ("fct_purchase_orders", "planned_lead_time_days", 0, 365, "purchase_key")]

Tables = dict[str, DataFrame]


def _key_checks(tables: Tables, not_null_unique, not_null) -> list[DataFrame]:
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c in not_null_unique:
        by_table.setdefault(t, []).append((c, "nn+u"))
    for t, c in not_null:
        by_table.setdefault(t, []).append((c, "nn"))
    for t, cols in by_table.items():
        parts.append(q.not_null_failures(tables[t], t, [c for c, _ in cols]))
        parts += [q.unique_failures(tables[t], t, c) for c, kind in cols if kind == "nn+u"]
    return parts


def check_source_keys(raw: Tables) -> DataFrame:
    """Declared keys of the raw extracts: present and unique (11 checks)."""
    return q.with_passed(q.union_all(_key_checks(raw, SOURCE_NOT_NULL_UNIQUE, SOURCE_NOT_NULL)))


def check_orphan_sales(sales: DataFrame, customers: DataFrame,
                       columns: Sequence[str] = ("sales_key", "sales_order_id", "customer_key")) -> DataFrame:
    """Sales rows whose customer key is set but unknown to the customer dimension."""
    return missing_parents(sales, "customer_key", customers, "customer_key").select(*columns)


def check_non_negative_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with a negative net value; zero and NULL pass."""
    return sales.where(F.col("net_value") < 0).select("sales_key", "sales_order_id", "net_value")


def check_accepted_material_types(stg_materials: DataFrame) -> DataFrame:
    return q.check_accepted_values(stg_materials, "material_type", ACCEPTED_MATERIAL_TYPES)


def quality_report(raw: Tables, models: Tables) -> DataFrame:
    """All fifty checks: (table_name, column_name, check_name, failures, passed).

    Every check runs even when others fail; the report is one DataFrame, and
    ``operators.quality.assert_passed`` turns failures into a failed job.
    """
    tables = {**raw, **models}
    parts = _key_checks(tables, SOURCE_NOT_NULL_UNIQUE + MODEL_NOT_NULL_UNIQUE,
                        SOURCE_NOT_NULL + MODEL_NOT_NULL)
    for t, c, values in ACCEPTED_VALUES:
        parts.append(q.count_as_check(q.check_accepted_values(tables[t], c, values), t, c, "accepted_values"))
    for child, col, parent, field in RELATIONSHIPS:
        keys = q.value_counts(tables[child], col)
        parts.append(q.count_as_check(q.check_relationship(keys, col, tables[parent], field),
                                      child, col, "relationships", rows="occurrences"))
    sales = tables["fct_sales"]
    orphans = check_orphan_sales(q.value_counts(sales, "customer_key"), tables["dim_customer"],
                                 ["customer_key", "occurrences"])
    parts.append(q.count_as_check(orphans, "fct_sales", None, "assert_no_orphan_sales", rows="occurrences"))
    parts.append(q.count_as_check(check_non_negative_sales(sales), "fct_sales", None,
                                  "assert_positive_net_value"))
    return q.with_passed(q.union_all(parts))


def _as_text(c: F.Column, dtype: str) -> F.Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def check_unique(tables: Tables) -> DataFrame:
    """Every repeated value of each column declared unique: (table, column, value, occurrences)."""
    parts = []
    for t, c in SOURCE_NOT_NULL_UNIQUE + MODEL_NOT_NULL_UNIQUE:
        df = tables[t]
        dtype = dict(df.dtypes)[c]
        parts.append(q.check_unique(df, c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            _as_text(F.col(c), dtype).alias("value"), F.col("occurrences").cast("long")))
    return q.union_all(parts)


def check_relationships(tables: Tables) -> DataFrame:
    """Fact keys without a parent: (relation, key_value, child_rows)."""
    parts = []
    for child, col, parent, field in RELATIONSHIPS:
        v = q.check_relationship(q.value_counts(tables[child], col), col, tables[parent], field)
        parts.append(v.select(F.lit(f"{child}.{col}").alias("relation"), F.col(col).alias("key_value"),
                              F.col("occurrences").alias("child_rows")))
    return q.union_all(parts)


def check_value_ranges(tables: Tables) -> DataFrame:
    """One row per fact row and range it breaks, the value rendered as text with its scale."""
    parts = []
    for t, c, low, high, key in VALUE_RANGES:
        v = q.check_range(tables[t], c, low, high)
        parts.append(v.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(key).alias("row_key"), F.col(c).cast("string").alias("value")))
    return q.union_all(parts)


# Reason codes of the sales line validation, in the order the rules are listed.
SALES_LINE_RULES: list[tuple[str, Callable[[], F.Column]]] = [
    ("missing_order", lambda: F.col("sales_order_id").isNull()),
    ("missing_value", lambda: F.col("net_value").isNull()),
    ("negative_value", lambda: F.col("net_value") < 0),
    ("unknown_customer", lambda: F.col("customer_key").isNull()),
    ("unknown_product", lambda: F.col("product_key").isNull()),
    ("outside_calendar", lambda: F.col("date_key").isNull()),
    ("duplicate_key", lambda: F.col("__key_rows") > 1),
]


def sales_line_reasons(sales: DataFrame) -> DataFrame:
    """Every fact row with ``reasons``: the sorted distinct codes of the rules it breaks.

    Repeated keys are counted with a grouped count joined back on the key; a
    key's repeats come from customer versions and repeated extract rows, so
    the count is per key, never per table.
    """
    counts = (sales.groupBy("sales_key").agg(F.count(F.lit(1)).alias("__key_rows")))
    j = sales.join(counts, sales["sales_key"].eqNullSafe(counts["sales_key"]), "left").drop(counts["sales_key"])
    codes = F.array(*[F.when(rule(), F.lit(code)) for code, rule in SALES_LINE_RULES])
    return j.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(codes)))).drop("__key_rows")


def row_count_anomaly(spark: SparkSession, stg_sales: DataFrame, start: dt.date = dt.date(2020, 1, 1),
                      end: dt.date = dt.date(2026, 7, 31), window_days: int = 28, z: float = 3.0) -> DataFrame:
    """Days whose number of sales lines deviates over ``z`` deviations from the previous four weeks."""
    daily = stg_sales.groupBy(F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return q.daily_count_anomalies(spark, daily, "day", start, end, window_days, z,
                                   first_day=start + dt.timedelta(days=window_days))
