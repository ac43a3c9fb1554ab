"""Code decodes and banding used by the staging models and dimensions.

Every decode is an exact, case-sensitive match on the raw code; anything else,
NULL included, falls to the default. They compile to ``CASE WHEN`` chains, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Sequence[tuple[str | Sequence[str], str]], default: str) -> Column:
    """First matching entry wins; an entry's codes may be one code or a list of codes."""
    c = _col(c)
    out = None
    for codes, label in mapping:
        cond = c.isin(list(codes)) if not isinstance(codes, str) else (c == F.lit(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


# Sales header status (gbstk) to processing status.
SALES_STATUS = [("C", "completed"), ("B", "partially_processed"), ("A", "not_processed")]
# Purchase header status (statu) to purchase order status.
PURCHASE_STATUS = [("5", "released"), ("9", "completed"), ("1", "created")]
# Customer account group to customer segment.
CUSTOMER_SEGMENTS = [("0001", "Domestic"), ("0002", "International"),
                     ("0003", "Intercompany"), ("0004", "One-Time")]
# Vendor account group to vendor segment.
VENDOR_SEGMENTS = [("0001", "Domestic Vendor"), ("0002", "International Vendor"),
                   ("0003", "Intercompany"), ("0004", "One-Time Vendor")]
# Customer country to sales region.
SALES_REGIONS = [(("DE", "GB", "FR", "TR"), "EMEA"), (("US", "CA", "BR"), "Americas"),
                 (("CN", "JP", "AU"), "APAC")]
# Vendor country to sourcing region (differs from the sales map: MX and IN, not BR and AU).
SOURCING_REGIONS = [(("DE", "GB", "FR", "TR"), "EMEA"), (("US", "CA", "MX"), "Americas"),
                    (("CN", "JP", "IN"), "APAC")]
# Material type code to description; these six codes are also the accepted types.
MATERIAL_TYPES = [("FERT", "Finished Good"), ("HALB", "Semi-Finished"), ("ROH", "Raw Material"),
                  ("HIBE", "Operating Supply"), ("DIEN", "Service"), ("NLAG", "Non-Stock")]
ACCEPTED_MATERIAL_TYPES = tuple(code for code, _ in MATERIAL_TYPES)


def sales_status(c: str | Column) -> Column:
    return decode(c, SALES_STATUS, "unknown")


def purchase_status(c: str | Column) -> Column:
    return decode(c, PURCHASE_STATUS, "other")


def customer_segment(c: str | Column) -> Column:
    return decode(c, CUSTOMER_SEGMENTS, "Other")


def vendor_segment(c: str | Column) -> Column:
    return decode(c, VENDOR_SEGMENTS, "Other")


def sales_region(c: str | Column) -> Column:
    return decode(c, SALES_REGIONS, "Other")


def sourcing_region(c: str | Column) -> Column:
    return decode(c, SOURCING_REGIONS, "Other")


def material_type_desc(c: str | Column) -> Column:
    return decode(c, MATERIAL_TYPES, "Other")


def weight_category(net_weight: str | Column) -> Column:
    """Weight band of a net weight: Unknown, Light (<=1), Medium (<=10), Heavy (<=100), Very Heavy."""
    w = _col(net_weight)
    return (F.when(w.isNull(), "Unknown").when(w <= 1, "Light").when(w <= 10, "Medium")
            .when(w <= 100, "Heavy").otherwise("Very Heavy"))


def stock_movement_class(days: str | Column) -> Column:
    """Movement class by days since the last movement; NULL days count as fast moving."""
    d = _col(days)
    return (F.when(d > 365, "Dead Stock").when(d > 180, "Slow Moving")
            .when(d > 90, "Moderate").otherwise("Fast Moving"))


def hierarchy_levels(c: str | Column, widths: Sequence[int] = (5, 10)) -> list[Column]:
    """Prefixes of a fixed-width hierarchy code, shortest first, then the whole code."""
    c = _col(c)
    return [F.substring(c, 1, w) for w in widths] + [c]
