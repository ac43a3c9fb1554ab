"""The staging models as views in the catalog, for anyone who queries the warehouse with SQL.

The extracts become external tables of a raw schema, with their declared columns, and each staging model a
persistent view over them. The views are written from the same column lists as the DataFrame models.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starforge.functions.decode import PURCHASE_STATUS, SALES_STATUS
from starforge.operators.conform import ColumnSpec
from starforge.plans import staging
from starforge.sources.catalog import Warehouse
from starforge.sources.raw import RAW_SCHEMAS, WAREHOUSE_SOURCES, source_path


def _typed(columns: Sequence[ColumnSpec], side: str) -> list[str]:
    return [f"substring(CAST({side}.{source} AS STRING), 1, {spec[1]}) AS {target}" if isinstance(spec, tuple)
            else f"CAST({side}.{source} AS {spec}) AS {target}" for source, target, spec in columns]


def _decoded(column: str, labels: Sequence[tuple[str, str]], default: str, target: str) -> str:
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in labels)
    return f"CASE {column} {cases} ELSE '{default}' END AS {target}"


def staging_queries(raw_schema: str, load_time: dt.datetime) -> dict[str, str]:
    """The SQL of each staging model over the raw tables."""
    loaded_at = f"timestamp_micros({round(load_time.timestamp() * 1_000_000)}) AS _loaded_at"

    def master(table: str, columns: Sequence[ColumnSpec], flag: str) -> str:
        return f"SELECT {', '.join([*_typed(columns, 'm'), loaded_at])} FROM {raw_schema}.{table} m WHERE NOT m.{flag}"

    def lines(headers: str, items: str, key: str, columns, status: str, kept: str) -> str:
        chosen = [c for side, part in columns for c in _typed(part, side)] + [status, loaded_at]
        return (f"SELECT {', '.join(chosen)} FROM {raw_schema}.{headers} h JOIN {raw_schema}.{items} i "
                f"ON h.{key} = i.{key} WHERE {kept}")

    returns = ", ".join(f"'{code}'" for code in staging.NON_SALES_ORDER_TYPES)
    return {
        "stg_customers": master("kna1", staging.CUSTOMER_COLUMNS, "loevm"),
        "stg_materials": master("mara", staging.MATERIAL_COLUMNS, "lvorm"),
        "stg_vendors": master("lfa1", staging.VENDOR_COLUMNS, "loevm"),
        "stg_sales": lines("vbak", "vbap", "vbeln", staging.SALES_LINE,
                           _decoded("h.gbstk", SALES_STATUS, "unknown", "processing_status"),
                           f"h.auart NOT IN ({returns})"),
        "stg_purchase_orders": lines("ekko", "ekpo", "ebeln", staging.PURCHASE_LINE,
                                     _decoded("h.statu", PURCHASE_STATUS, "other", "po_status"),
                                     "h.loekz IS NULL OR h.loekz = ''"),
    }


def publish_staging_views(spark: SparkSession, source_dir: str, warehouse: Warehouse, load_time: dt.datetime) -> None:
    """Register the extracts in ``<base>_raw`` and the staging models in ``<base>_staging``."""
    raw_schema = f"{warehouse.base}_raw"
    for name in WAREHOUSE_SOURCES:
        warehouse.register_files(name, source_path(source_dir, name), RAW_SCHEMAS[name], schema=raw_schema)
    for name, query in staging_queries(raw_schema, load_time).items():
        warehouse.publish_view(name, query, schema=warehouse.staging_schema)
