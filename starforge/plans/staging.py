"""Staging models: typed, renamed and filtered views of the raw extracts.

Each model is one projection over its extract. Flag filters run on raw
columns before the projection so they reach the Parquet scan. Text columns are
cut to their staged widths in characters; nothing is trimmed or re-cased, and
repeated rows are kept as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.decode import purchase_status, sales_status
from starforge.operators.conform import (
    audit_stamp, cast_rename, drop_flagged, exclude_codes, keep_blank, text, typed_columns,
)
from starforge.operators.dimensional import header_item_join

DEFAULT_LOAD_TIME = dt.datetime(2026, 8, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

CUSTOMER_COLUMNS = [
    ("kunnr", "customer_id", text(10)),
    ("name1", "customer_name", text(100)),
    ("name2", "customer_name_2", text(100)),
    ("land1", "country_code", text(3)),
    ("regio", "region_code", text(3)),
    ("ort01", "city", text(35)),
    ("pstlz", "postal_code", text(10)),
    ("stras", "street", text(60)),
    ("ktokd", "account_group", text(4)),
    ("brsch", "industry_code", text(4)),
    ("spras", "language_key", text(2)),
    ("erdat", "created_date", "date"),
    ("loevm", "is_blocked", "boolean"),
]

MATERIAL_COLUMNS = [
    ("matnr", "material_id", text(18)),
    ("mtart", "material_type", text(4)),
    ("mbrsh", "industry_sector", text(1)),
    ("matkl", "material_group", text(9)),
    ("meins", "base_unit_of_measure", text(3)),
    ("bstme", "order_unit", text(3)),
    ("gewei", "weight_unit", text(3)),
    ("ntgew", "net_weight", "decimal(13,3)"),
    ("brgew", "gross_weight", "decimal(13,3)"),
    ("spart", "division", text(2)),
    ("prdha", "product_hierarchy", text(18)),
    ("ersda", "created_date", "date"),
    ("laeda", "last_changed_date", "date"),
    ("lvorm", "is_flagged_for_deletion", "boolean"),
]

VENDOR_COLUMNS = [
    ("lifnr", "vendor_id", text(10)),
    ("name1", "vendor_name", text(100)),
    ("name2", "vendor_name_2", text(100)),
    ("land1", "country_code", text(3)),
    ("regio", "region_code", text(3)),
    ("ort01", "city", text(35)),
    ("pstlz", "postal_code", text(10)),
    ("ktokk", "account_group", text(4)),
    ("brsch", "industry_code", text(4)),
    ("erdat", "created_date", "date"),
    ("loevm", "is_blocked", "boolean"),
    ("sperr", "is_posting_blocked", "boolean"),
]

SALES_HEADER_COLUMNS = [
    ("vbeln", "sales_order_id", text(10)),
]
SALES_ITEM_KEY = [("posnr", "line_item", text(6))]
SALES_HEADER_ATTRS = [
    ("auart", "order_type", text(4)),
    ("vkorg", "sales_org", text(4)),
    ("vtweg", "distribution_channel", text(2)),
    ("spart", "division", text(2)),
    ("kunnr", "customer_id", text(10)),
]
SALES_ITEM_MATERIAL = [("matnr", "material_id", text(18))]
SALES_HEADER_DATES = [("erdat", "order_date", "date"), ("audat", "document_date", "date")]
SALES_ITEM_MEASURES = [
    ("kwmeng", "order_quantity", "decimal(15,3)"),
    ("vrkme", "sales_unit", text(3)),
    ("netwr", "net_value", "decimal(15,2)"),
    ("waerk", "currency", text(5)),
    ("werks", "plant", text(4)),
    ("lgort", "storage_location", text(4)),
]

# Sales document types that are not sales: returns and credit memos.
NON_SALES_ORDER_TYPES = ("ZRE", "ZCR")

PURCHASE_HEADER_KEY = [("ebeln", "po_number", text(10))]
PURCHASE_ITEM_KEY = [("ebelp", "po_item", text(5))]
PURCHASE_HEADER_ATTRS = [
    ("bsart", "document_type", text(4)),
    ("ekorg", "purchasing_org", text(4)),
    ("ekgrp", "purchasing_group", text(3)),
    ("lifnr", "vendor_id", text(10)),
]
PURCHASE_ITEM_MATERIAL = [("matnr", "material_id", text(18))]
PURCHASE_DATES_H = [("bedat", "order_date", "date")]
PURCHASE_DATES_I = [("eindt", "delivery_date", "date")]
PURCHASE_ITEM_MEASURES = [
    ("menge", "order_quantity", "decimal(13,3)"),
    ("meins", "unit_of_measure", text(3)),
    ("netpr", "net_price", "decimal(13,2)"),
    ("netwr", "net_value", "decimal(13,2)"),
    ("waers", "currency", text(5)),
    ("werks", "plant", text(4)),
    ("lgort", "storage_location", text(4)),
]


def stg_customers(kna1: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed customers that are not blocked (a NULL blocked flag drops the row too)."""
    return audit_stamp(cast_rename(drop_flagged(kna1, "loevm"), CUSTOMER_COLUMNS), load_time)


def stg_materials(mara: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed materials not flagged for deletion."""
    return audit_stamp(cast_rename(drop_flagged(mara, "lvorm"), MATERIAL_COLUMNS), load_time)


def stg_vendors(lfa1: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed vendors that are not blocked; posting-blocked vendors stay."""
    return audit_stamp(cast_rename(drop_flagged(lfa1, "loevm"), VENDOR_COLUMNS), load_time)


# Columns of a joined header (``h``) and item (``i``), in the order of the staged lines.
SALES_LINE = [("h", SALES_HEADER_COLUMNS), ("i", SALES_ITEM_KEY), ("h", SALES_HEADER_ATTRS), ("i", SALES_ITEM_MATERIAL),
              ("h", SALES_HEADER_DATES), ("i", SALES_ITEM_MEASURES)]
PURCHASE_LINE = [("h", PURCHASE_HEADER_KEY), ("i", PURCHASE_ITEM_KEY), ("h", PURCHASE_HEADER_ATTRS),
                 ("i", PURCHASE_ITEM_MATERIAL), ("h", PURCHASE_DATES_H), ("i", PURCHASE_DATES_I),
                 ("i", PURCHASE_ITEM_MEASURES)]


def sales_line_columns(load_col: F.Column) -> list[F.Column]:
    """Projection of a joined sales header (``h``) and item (``i``) to a staged sales line."""
    return ([c for side, columns in SALES_LINE for c in typed_columns(columns, side)]
            + [sales_status(F.col("h.gbstk")).alias("processing_status"), load_col.alias("_loaded_at")])


def stg_sales(vbak: DataFrame, vbap: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Sales lines: headers joined to items on the raw order number, without returns and credits."""
    headers = exclude_codes(vbak, "auart", NON_SALES_ORDER_TYPES)
    return header_item_join(headers, vbap, "vbeln").select(
        *sales_line_columns(F.lit(load_time).cast("timestamp")))


def stg_purchase_orders(ekko: DataFrame, ekpo: DataFrame,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Purchase lines of headers without a deletion indicator, with decoded status."""
    headers = keep_blank(ekko, "loekz")
    cols = ([c for side, columns in PURCHASE_LINE for c in typed_columns(columns, side)]
            + [purchase_status(F.col("h.statu")).alias("po_status"),
               F.lit(load_time).cast("timestamp").alias("_loaded_at")])
    return header_item_join(headers, ekpo, "ebeln").select(*cols)
