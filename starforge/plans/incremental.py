"""Incremental loads: sales lines upserted by load time, and a merged type-2 customer history.

Both read only rows loaded after the last committed watermark, merge them into
keyed tables (see ``operators.keyed_tables``) and commit these together with the new
watermark. Every merge keeps the latest version per key over stored and new rows, so
the final tables do not depend on how the loads were split into batches, and a
replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.conform import typed_columns
from starforge.operators.dimensional import latest_per_key
from starforge.operators.keyed_tables import Change, KeyedStore
from starforge.plans import staging
from starforge.sources.raw import RAW_SCHEMAS

SALES_LINE_COLUMNS = ["sales_order_id", "line_item", "order_type", "sales_org", "distribution_channel",
                      "division", "customer_id", "material_id", "order_date", "document_date",
                      "order_quantity", "sales_unit", "net_value", "currency", "plant",
                      "storage_location", "processing_status", "_loaded_at"]
HEADERS, LINES = "sales_headers", "sales_lines"
HEADER_KEY, LINE_KEY = ["vbeln"], ["vbeln", "posnr"]
# Batches that a bucket gathers before its superseded rows are dropped.
MERGED_AFTER = 16


def line_table_schema() -> T.StructType:
    item = RAW_SCHEMAS["vbap"]
    derived = [T.StructField(c, T.StringType()) for c in ("sales_order_id", "line_item", "order_type",
                                                         "sales_org", "distribution_channel", "division",
                                                         "customer_id", "material_id")]
    return T.StructType(list(item.fields) + [
        T.StructField("is_sales_line", T.BooleanType()),
        *derived,
        T.StructField("order_date", T.DateType()), T.StructField("document_date", T.DateType()),
        T.StructField("order_quantity", T.DecimalType(15, 3)), T.StructField("sales_unit", T.StringType()),
        T.StructField("net_value", T.DecimalType(15, 2)), T.StructField("currency", T.StringType()),
        T.StructField("plant", T.StringType()), T.StructField("storage_location", T.StringType()),
        T.StructField("processing_status", T.StringType()), T.StructField("line_loaded_at", T.TimestampType()),
    ])


def derive_lines(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Latest items with their latest header; lines of returns, credits, untyped or missing
    headers are kept but marked ``is_sales_line = false``."""
    h = headers.alias("h")
    i = items.alias("i")
    joined = i.join(h, F.col("i.vbeln") == F.col("h.vbeln"), "left")
    is_line = (F.col("h.vbeln").isNotNull()
               & ~F.coalesce(F.col("h.auart").isin(list(staging.NON_SALES_ORDER_TYPES)), F.lit(True)))
    line_cols = staging.sales_line_columns(F.lit(None))[:-1]
    out = joined.select(
        *[F.col(f"i.{c}") for c in RAW_SCHEMAS["vbap"].fieldNames()],
        is_line.alias("is_sales_line"),
        *line_cols,
        F.greatest(F.col("h._loaded_at"), F.col("i._loaded_at")).alias("line_loaded_at"))
    return out.select(*line_table_schema().fieldNames())


def _upsert_versions(change: Change, table: str, rows: DataFrame, schema: T.StructType, keys: list[str],
                     touched: list[int]) -> None:
    """Add row versions to the touched buckets, merging these once they hold ``MERGED_AFTER`` parts."""
    stored = change.tables.get(table, {})
    rows = rows.select(*schema.fieldNames())
    if max(len(stored.get(str(b), [])) for b in touched) < MERGED_AFTER:
        change.append(table, rows, ["vbeln"])
    else:
        merged = latest_per_key(change.read(table, schema, touched).unionByName(rows), keys, "_loaded_at")
        change.replace(table, merged, ["vbeln"], touched)


def merge_sales_batch(change: Change, vbak_batch: DataFrame, vbap_batch: DataFrame) -> list[int]:
    """Merge one batch of header and item rows into the keyed tables; returns the buckets it touched.

    Order numbers spread a batch over all buckets, so only its own rows are written; they replace the
    earlier versions of their keys in ``latest_lines``.
    """
    keys = vbak_batch.select("vbeln").unionByName(vbap_batch.select("vbeln"))
    touched = change.touched(keys, ["vbeln"])
    if touched:
        _upsert_versions(change, HEADERS, vbak_batch, RAW_SCHEMAS["vbak"], HEADER_KEY, touched)
        _upsert_versions(change, LINES, vbap_batch, RAW_SCHEMAS["vbap"], LINE_KEY, touched)
    return touched


def latest_lines(change: Change, buckets: list[int] | None = None) -> DataFrame:
    """The lines of the given buckets, or of all, each from the latest versions of its item and header."""
    # Dealt by order once, for the choice of versions and the join alike.
    headers = change.read(HEADERS, RAW_SCHEMAS["vbak"], buckets).repartition("vbeln")
    items = change.read(LINES, RAW_SCHEMAS["vbap"], buckets).repartition("vbeln")
    return derive_lines(latest_per_key(items, LINE_KEY, "_loaded_at"), latest_per_key(headers, HEADER_KEY, "_loaded_at"))


def _after(watermark: dt.datetime | None, up_to: dt.datetime) -> Column:
    loaded = F.col("_loaded_at") <= F.lit(up_to)
    return loaded if watermark is None else loaded & (F.col("_loaded_at") > F.lit(watermark))


def load_sales_increment(vbak: DataFrame, vbap: DataFrame, store: KeyedStore, up_to: dt.datetime) -> None:
    """Merge rows loaded after the committed watermark and up to ``up_to``."""
    change = store.change()
    new = _after(change.before.loaded_until, up_to)
    merge_sales_batch(change, vbak.where(new), vbap.where(new))
    change.commit(watermark=up_to)


def sales_lines(store: KeyedStore) -> DataFrame:
    """The current keyed sales line table: one row per (sales_order_id, line_item)."""
    return latest_lines(store.change()).where(F.col("is_sales_line")).select(
        *[c for c in SALES_LINE_COLUMNS if c != "_loaded_at"], F.col("line_loaded_at").alias("_loaded_at"))


def load_boundaries(df: DataFrame, column: str = "_loaded_at", unit: str = "year") -> list[dt.datetime]:
    """Batch upper bounds at the end of each ``unit`` that has rows (a handful of values)."""
    ends = (df.select(F.date_trunc(unit, F.col(column)).alias("p")).distinct()
            .select(F.col("p")).collect())
    starts = sorted(r.p for r in ends if r.p is not None)
    bounds = []
    for s in starts:
        nxt = s.replace(year=s.year + 1) if unit == "year" else s + dt.timedelta(days=1)
        bounds.append(nxt - dt.timedelta(microseconds=1))
    return bounds


# -- type-2 customer history ------------------------------------------------------------------

TRACKED = ["customer_name", "customer_name_2", "country_code", "region_code", "city", "postal_code",
           "street", "account_group", "industry_code", "language_key"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("erdat", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TRACKED]
    + [T.StructField("_loaded_at", T.TimestampType())])


DIMENSION_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("version_number", T.IntegerType()),
     T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
     T.StructField("is_current", T.BooleanType())] + [T.StructField(c, T.StringType()) for c in TRACKED])
CUSTOMER_ROWS, CUSTOMER_VERSIONS = "customer_rows", "customer_versions"


def staged_customer_rows(kna1_batch: DataFrame) -> DataFrame:
    """Unblocked customer rows with a created date, text cut to staged widths."""
    cols = [c for c in staging.CUSTOMER_COLUMNS if c[1] in ["customer_id", *TRACKED]]
    return (kna1_batch.where((F.col("loevm") == F.lit(False)) & F.col("erdat").isNotNull())
            .select(*typed_columns(cols), F.col("erdat"), F.col("_loaded_at"))
            .select(*HISTORY_SCHEMA.fieldNames()))


def versions_from_history(history: DataFrame) -> DataFrame:
    """Compress each customer's dated rows into versions: a row opens a version only when its
    tracked attributes differ (NULL equal to NULL) from the row before it."""
    w = Window.partitionBy("customer_id").orderBy("erdat")
    changed = None
    for c in TRACKED:
        diff = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = diff if changed is None else changed | diff
    opens = F.when(F.lag("erdat").over(w).isNull(), F.lit(True)).otherwise(changed)
    openings = history.withColumn("__opens", opens).where("__opens")
    vw = Window.partitionBy("customer_id").orderBy("erdat")
    nxt = F.lead("erdat").over(vw)
    return openings.select(
        "customer_id", F.row_number().over(vw).cast("int").alias("version_number"),
        F.col("erdat").alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit("9999-12-31").cast("date")).alias("valid_to"),
        nxt.isNull().alias("is_current"), *TRACKED)


def load_customer_increment(kna1: DataFrame, store: KeyedStore, up_to: dt.datetime) -> None:
    """Merge customer rows loaded after the committed watermark and up to ``up_to``."""
    change = store.change()
    rows = staged_customer_rows(kna1.where(_after(change.before.loaded_until, up_to)))
    touched = change.touched(rows, ["customer_id"])
    if touched:
        # Per customer and day only the latest load counts; ties resolve repeatably.
        history = latest_per_key(change.read(CUSTOMER_ROWS, HISTORY_SCHEMA, touched).unionByName(rows),
                                 ["customer_id", "erdat"], "_loaded_at")
        change.replace(CUSTOMER_ROWS, history, ["customer_id"], touched)
        merged = change.read(CUSTOMER_ROWS, HISTORY_SCHEMA, touched)
        change.replace(CUSTOMER_VERSIONS, versions_from_history(merged), ["customer_id"], touched)
    change.commit(watermark=up_to)


def customer_history(store: KeyedStore) -> DataFrame:
    return store.read(CUSTOMER_VERSIONS, DIMENSION_SCHEMA)
