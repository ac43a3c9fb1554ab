"""Mart models: dimensions with hashed surrogate keys and the two line facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import calendar as cal
from starforge.functions import measures
from starforge.functions.decode import (
    customer_segment, hierarchy_levels, material_type_desc, sales_region, sourcing_region,
    vendor_segment, weight_category,
)
from starforge.functions.keys import date_surrogate_key, surrogate_key
from starforge.operators.dimensional import (
    first_per_key, lookup_key, point_in_time_lookup, scd2_intervals, version_numbers,
)

DEFAULT_AS_OF = dt.date(2026, 8, 1)
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)  # excluded

CUSTOMER_ATTRIBUTES = ["customer_name", "customer_name_2", "country_code", "region_code", "city",
                       "postal_code", "street", "account_group", "industry_code", "language_key"]


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension: one row per staged customer row, versioned by created date.

    Versions are numbered per customer by ``created_date`` (NULL last); the key
    hashes (customer_id, version_number). Ties are numbered in a repeatable order.
    """
    versioned = version_numbers(stg_customers, "customer_id", "created_date",
                                tie_breakers=CUSTOMER_ATTRIBUTES)
    dated = scd2_intervals(versioned, "customer_id", "created_date")
    return dated.select(
        surrogate_key("customer_id", "version_number").alias("customer_key"),
        "customer_id", *CUSTOMER_ATTRIBUTES,
        "valid_from", "valid_to", "is_current",
        customer_segment("account_group").alias("customer_segment"),
        sales_region("country_code").alias("sales_region"),
        "_loaded_at",
    )


def dim_product(stg_materials: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension: type description, three-level hierarchy, weight band and age."""
    category, subcategory, line = hierarchy_levels("product_hierarchy", (5, 10))
    return stg_materials.select(
        surrogate_key("material_id").alias("product_key"),
        "material_id", "material_type", "industry_sector", "material_group",
        "base_unit_of_measure", "order_unit", "weight_unit", "net_weight", "gross_weight",
        "division", "product_hierarchy",
        material_type_desc("material_type").alias("material_type_desc"),
        category.alias("product_category"), subcategory.alias("product_subcategory"),
        line.alias("product_line"),
        weight_category("net_weight").alias("weight_category"),
        "created_date", "last_changed_date",
        measures.days_since("created_date", as_of).alias("days_since_creation"),
        "_loaded_at",
    )


def dim_vendor(stg_vendors: DataFrame) -> DataFrame:
    """Vendor dimension with segment and sourcing region."""
    return stg_vendors.select(
        surrogate_key("vendor_id").alias("vendor_key"),
        "vendor_id", "vendor_name", "vendor_name_2", "country_code", "region_code", "city",
        "postal_code", "account_group", "industry_code",
        vendor_segment("account_group").alias("vendor_segment"),
        sourcing_region("country_code").alias("sourcing_region"),
        "created_date", "_loaded_at",
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``calendar_date`` per day in [start, end)."""
    days = (end - start).days
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))


def calendar_row_bound(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return max((end - start).days, 0)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             as_of: dt.date = DEFAULT_AS_OF, fiscal_start_month: int = 10) -> DataFrame:
    """Calendar with ISO week, Sunday-0 weekday, fiscal periods (October start) and flags."""
    d = F.col("calendar_date")
    return date_spine(spark, start, end).select(
        d,
        date_surrogate_key(d).alias("date_key"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.weekofyear(d).alias("calendar_week"),
        F.dayofyear(d).alias("day_of_year"),
        cal.day_of_week_sunday0(d).alias("day_of_week"),
        cal.year_month(d).alias("year_month"),
        cal.padded_name(d, "MMMM").alias("month_name"),
        cal.padded_name(d, "EEEE").alias("day_name"),
        cal.fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
        cal.fiscal_month(d, fiscal_start_month).alias("fiscal_month"),
        cal.fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"),
        cal.is_business_day(d).alias("is_business_day"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == F.lit(as_of)).alias("is_today"),
        F.datediff(F.lit(as_of), d).alias("days_ago"),
    )


def _sales_measures() -> list[F.Column]:
    return [
        F.col("order_quantity"), F.col("net_value"),
        measures.unit_price("net_value", "order_quantity").alias("unit_price"),
        F.col("currency"),
        measures.fulfilled_value("processing_status", "net_value").alias("fulfilled_value"),
        measures.open_order_value("processing_status", "net_value").alias("open_order_value"),
        F.col("_loaded_at"),
    ]


# Storage column of the sales fact: the order year (NULL without an order date). The stored
# fact is partitioned by it so that time-bounded reads skip older years; years keep the
# partition count small even for decades of history.
SALES_PARTITION = "order_year"


def order_year() -> F.Column:
    return F.year("order_date").alias(SALES_PARTITION)


SALES_DEGENERATE = ["sales_order_id", "line_item", "order_type", "sales_org", "distribution_channel",
                    "division", "plant", "storage_location", "processing_status"]


def _finish_sales(joined: DataFrame, partition_column: bool = False) -> DataFrame:
    extra = [order_year()] if partition_column else []
    return joined.select(
        surrogate_key("sales_order_id", "line_item").alias("sales_key"),
        "customer_key", "product_key", "date_key", *SALES_DEGENERATE, *_sales_measures(), *extra)


def fct_sales(stg_sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame,
              calendar_rows: int | None = None, partition_column: bool = False) -> DataFrame:
    """Sales line fact: every customer version and product row with the line's business key.

    Lines without a match keep NULL keys. The line is dated by ``order_date``.
    With ``partition_column`` the storage column ``order_year`` is appended.
    """
    bound = calendar_rows if calendar_rows is not None else calendar_row_bound()
    j = lookup_key(stg_sales, customers, "customer_id", "customer_id", ["customer_key"])
    j = lookup_key(j, products, "material_id", "material_id", ["product_key"])
    j = lookup_key(j, dates, "order_date", "calendar_date", ["date_key"], row_bound=bound)
    return _finish_sales(j, partition_column)


def fct_sales_point_in_time(stg_sales: DataFrame, customers: DataFrame, products: DataFrame,
                            dates: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Sales line fact joined to the customer version valid on the order date."""
    bound = calendar_rows if calendar_rows is not None else calendar_row_bound()
    j = point_in_time_lookup(stg_sales, customers, "customer_id", "customer_id", "order_date",
                             "valid_from", "valid_to", ["customer_key"])
    j = lookup_key(j, products, "material_id", "material_id", ["product_key"])
    j = lookup_key(j, dates, "order_date", "calendar_date", ["date_key"], row_bound=bound)
    return _finish_sales(j)


def fct_purchase_orders(stg_purchase_orders: DataFrame, vendors: DataFrame, products: DataFrame,
                        dates: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Purchase line fact with vendor, product and order-date keys and planned lead time."""
    bound = calendar_rows if calendar_rows is not None else calendar_row_bound()
    j = lookup_key(stg_purchase_orders, vendors, "vendor_id", "vendor_id", ["vendor_key"])
    j = lookup_key(j, products, "material_id", "material_id", ["product_key"])
    j = lookup_key(j, dates.select(F.col("calendar_date"), F.col("date_key").alias("order_date_key")),
                   "order_date", "calendar_date", ["order_date_key"], row_bound=bound)
    return j.select(
        surrogate_key("po_number", "po_item").alias("purchase_key"),
        "vendor_key", "product_key", "order_date_key", "po_number", "po_item", "document_type",
        "purchasing_org", "purchasing_group", "plant", "storage_location", "po_status",
        "order_quantity", "net_price", "net_value", "currency", "delivery_date", "order_date",
        measures.lead_time_days("delivery_date", "order_date").alias("planned_lead_time_days"),
        "_loaded_at",
    )


def dim_geography(stg_customers: DataFrame, stg_vendors: DataFrame) -> DataFrame:
    """Distinct (country, region, city) of customers and vendors; NULL is a value of its own."""
    cols = ["country_code", "region_code", "city"]
    places = stg_customers.select(*cols).unionByName(stg_vendors.select(*cols)).distinct()
    return places.select(surrogate_key(*cols).alias("geography_key"), *cols)


def sales_enriched(sales: DataFrame, customers: DataFrame, products: DataFrame,
                   dates: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Sales lines widened with customer, product and calendar attributes; every line is kept.

    Product rows can share a key and differ. The least of them, comparing all columns in order with
    NULLs first, gives the attributes, so they never multiply a line.
    """
    bound = calendar_rows if calendar_rows is not None else calendar_row_bound()
    cust = customers.select("customer_key", "customer_id", "customer_name", "customer_segment",
                            "sales_region")
    prod = first_per_key(products, "product_key").select(
        "product_key", "material_id", "material_type_desc", "product_category", "weight_category")
    cal_ = dates.select("date_key", "calendar_date", "year_month", "fiscal_year", "fiscal_quarter")
    j = lookup_key(sales, cust, "customer_key", "customer_key",
                   ["customer_id", "customer_name", "customer_segment", "sales_region"])
    j = lookup_key(j, prod, "product_key", "product_key",
                   ["material_id", "material_type_desc", "product_category", "weight_category"])
    j = lookup_key(j, cal_, "date_key", "date_key",
                   ["calendar_date", "year_month", "fiscal_year", "fiscal_quarter"], row_bound=bound)
    return j.select(
        "sales_key", "sales_order_id", "line_item", "calendar_date", "year_month", "fiscal_year",
        "fiscal_quarter", "customer_id", "customer_name", "customer_segment", "sales_region",
        "material_id", "material_type_desc", "product_category", "weight_category",
        "processing_status", "order_quantity", "net_value", "fulfilled_value", "open_order_value",
        "currency")
