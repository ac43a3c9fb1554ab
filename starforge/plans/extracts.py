"""Reports on the raw extracts themselves: completeness, repeats, freshness and latest versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import utc_date
from starforge.operators.dimensional import latest_per_key
from starforge.operators.quality import union_all
from starforge.sources.raw import DOCUMENT_KEYS


def orphan_sales_items(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Item keys whose order number never arrived in the header extract."""
    headers = vbak.select("vbeln").distinct()
    return (vbap.join(headers, "vbeln", "left_anti")
            .groupBy("vbeln", "posnr")
            .agg(F.count(F.lit(1)).alias("item_rows"), F.max("_loaded_at").alias("last_loaded_at")))


def headers_without_items(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Order numbers with header rows but no item row at all."""
    items = vbap.select("vbeln").distinct()
    return (vbak.join(items, "vbeln", "left_anti")
            .groupBy("vbeln")
            .agg(F.count(F.lit(1)).alias("header_rows"), F.min("erdat").alias("first_order_date")))


def latest_sales_headers(vbak: DataFrame) -> DataFrame:
    """The latest extracted version of each sales header."""
    return latest_per_key(vbak, ["vbeln"], "_loaded_at")


def duplicate_extract_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct document keys of every extract.

    Grouping treats NULL as equal to NULL, as a whole-row comparison must.
    """
    parts = []
    for name, df in raw.items():
        keys = list(DOCUMENT_KEYS[name])
        # Group whole rows, then their keys: the counts roll up without any join.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(*keys).agg(F.sum("__n").alias("__rows"),
                                             F.count(F.lit(1)).alias("__distinct"))
        totals = per_key.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("row_count"),
                             F.coalesce(F.sum("__distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
                             F.count(F.lit(1)).alias("distinct_keys"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_keys",
            (F.col("distinct_rows") - F.col("distinct_keys")).alias("key_repeats")))
    return union_all(parts)


def source_freshness(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and the range of loader timestamps of every extract."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"), F.min("_loaded_at").alias("min_loaded_at"),
               F.max("_loaded_at").alias("max_loaded_at"))
        .select(F.lit(name).alias("source_table"), "row_count", "min_loaded_at", "max_loaded_at")
        for name, df in raw.items()])


# Business date of each extract that carries one: when the record happened, as opposed to
# when the loader wrote it.
BUSINESS_DATES = {"kna1": "erdat", "mara": "laeda", "lfa1": "erdat", "vbak": "erdat", "ekko": "bedat",
                  "mseg": "budat"}


def load_latency_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """How long after its business date each row was loaded (UTC load day minus business date).

    Per extract: rows, rows with a business date, rows loaded before it, on the
    same day, within two days, and more than 7, 30 and 365 days late, with the
    mean and greatest latency. An incremental load must look back at least as
    far as the late rows reach.
    """
    parts = []
    for name, day_col in BUSINESS_DATES.items():
        lat = F.datediff(utc_date(F.col("_loaded_at")), F.col(day_col))
        parts.append(raw[name].select(lat.alias("d")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("d").alias("dated_rows"),
            F.count_if(F.col("d") < 0).alias("early_rows"),
            F.count_if(F.col("d") == 0).alias("same_day_rows"),
            F.count_if(F.col("d").between(1, 2)).alias("within_2_days_rows"),
            F.count_if(F.col("d") > 7).alias("late_7_days_rows"),
            F.count_if(F.col("d") > 30).alias("late_30_days_rows"),
            F.count_if(F.col("d") > 365).alias("late_365_days_rows"),
            F.avg(F.col("d").cast("double")).alias("mean_latency_days"),
            F.max("d").alias("max_latency_days"),
        ).select(F.lit(name).alias("source_table"), F.lit(day_col).alias("business_date_column"), "*"))
    return union_all(parts)
