"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

Every job reads the raw tables (or marts that Spark built from them in this
session) and returns its result as a DataFrame; jobs whose purpose is to
write a table do so before returning a DataFrame over what they wrote. Marts
live in the session's warehouse folder unless a ``Warehouse`` says otherwise.

Parameters that make results depend on the clock are fixed explicitly:
load time 2026-08-01 00:00:00 UTC, as-of day 2026-08-01, calendar
2020-01-01 to 2026-12-31 (end excluded).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keyed_tables import KeyedStore
from starforge.plans import (
    baskets, cohorts, currency, extracts, forecast, incremental, inventory, marts, purchasing, quality_checks,
    replenishment, reservations, restatement, revenue, sales_reports, stock_age, stock_snapshots,
)
from starforge.plans.warehouse import STAGING_MODELS, BuildSettings, BuiltWarehouse, build_marts, build_report, ensure_marts
from starforge.session import size_shuffles
from starforge.sources.catalog import Warehouse, scratch_path
from starforge.sources.raw import ALL_SOURCES, WAREHOUSE_SOURCES, source_scan, source_stream
from starforge.streaming import movements as movement_streams
from starforge.streaming import sales as sales_streams

SETTINGS = BuildSettings()
AS_OF = SETTINGS.as_of
# Days of the daily stock balance report, both inclusive.
DAILY_BALANCE_RANGE = (dt.date(2026, 7, 1), dt.date(2026, 7, 31))
QUARTER_ENDS = (dt.date(2025, 9, 30), dt.date(2025, 12, 31), dt.date(2026, 3, 31), dt.date(2026, 6, 30))


def _raw(spark: SparkSession, source_dir: str, names=WAREHOUSE_SOURCES) -> dict[str, DataFrame]:
    return {n: source_scan(spark, source_dir, n) for n in names}


def _build(spark: SparkSession, source_dir: str) -> BuiltWarehouse:
    """A new build, for jobs whose purpose is to write a model."""
    return BuiltWarehouse(spark, source_dir, Warehouse(spark), SETTINGS)


def _marts(spark: SparkSession, source_dir: str):
    return ensure_marts(spark, source_dir, Warehouse(spark), SETTINGS)


# -- staging models -------------------------------------------------------------------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).staged("stg_customers")


def stg_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).staged("stg_materials")


def stg_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).staged("stg_vendors")


def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).staged("stg_sales")


def stg_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).staged("stg_purchase_orders")


# -- warehouse build and marts ----------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all marts from the raw extracts and report the rows of each model."""
    built = build_marts(spark, source_dir, Warehouse(spark), SETTINGS)
    return build_report(spark, built, source_dir)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("dim_product")


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("dim_vendor")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("dim_date")


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("fct_sales").drop(marts.SALES_PARTITION)


def fct_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).mart("fct_purchase_orders")


def fct_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _marts(spark, source_dir)
    df = marts.fct_sales_point_in_time(b.staged("stg_sales"), b.mart("dim_customer"),
                                       b.mart("dim_product"), b.mart("dim_date"), SETTINGS.calendar_rows)
    return b.warehouse.materialize_table(df, "fct_sales_point_in_time")


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    df = marts.dim_geography(b.staged("stg_customers"), b.staged("stg_vendors"))
    return Warehouse(spark).materialize_table(df, "dim_geography")


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _marts(spark, source_dir)
    df = marts.sales_enriched(b.mart("fct_sales"), b.mart("dim_customer"), b.mart("dim_product"),
                              b.mart("dim_date"), SETTINGS.calendar_rows)
    return b.warehouse.materialize_table(df, "sales_enriched", schema=b.warehouse.base + "_intermediate")


# -- revenue and customers -------------------------------------------------------------------

def _star_inputs(spark: SparkSession, source_dir: str):
    b = _marts(spark, source_dir)
    return b.mart("fct_sales"), b.mart("dim_date"), b.mart("dim_customer"), b.mart("dim_product")


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_trend(*_star_inputs(spark, source_dir), SETTINGS.calendar_rows)


def revenue_trend_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_trend_calendar(*_star_inputs(spark, source_dir), SETTINGS.calendar_rows)


def approx_revenue_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.approx_revenue_distinct_counts(*_star_inputs(spark, source_dir), SETTINGS.calendar_rows)


def currency_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    rates = currency.daily_rates(source_scan(spark, source_dir, "tcurr"), SETTINGS.calendar_start, SETTINGS.calendar_end)
    return currency.currency_conversion(*_star_inputs(spark, source_dir), rates, SETTINGS.calendar_rows)


def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement.revenue_as_known(source_scan(spark, source_dir, "vbak"), source_scan(spark, source_dir, "vbap"))


def fiscal_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s, d, c, _ = _star_inputs(spark, source_dir)
    return revenue.fiscal_revenue_summary(s, d, c, SETTINGS.calendar_rows)


def top_customers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    s, d, c, _ = _star_inputs(spark, source_dir)
    return revenue.top_customers_by_region(s, d, c, SETTINGS.calendar_rows)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s, d, _, _ = _star_inputs(spark, source_dir)
    return cohorts.cohort_retention(s, d, SETTINGS.calendar_rows)


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    s, d, _, _ = _star_inputs(spark, source_dir)
    return cohorts.first_purchase(s, d, SETTINGS.calendar_rows)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.monthly_active_customers(stg_sales(spark, source_dir))


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.approx_monthly_active_customers(stg_sales(spark, source_dir))


def pareto_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.pareto(stg_sales(spark, source_dir), "material_id")


def pareto_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.pareto(stg_sales(spark, source_dir), "customer_id")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(stg_sales(spark, source_dir))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.open_order_backlog(stg_sales(spark, source_dir))


def returns_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, ("vbak", "vbap"))
    return sales_reports.returns_by_month(raw["vbak"], raw["vbap"])


# -- purchasing ------------------------------------------------------------------------------

def purchase_spend_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_spend_by_vendor(stg_purchase_orders(spark, source_dir))


def purchase_lead_time_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_lead_time_by_vendor(stg_purchase_orders(spark, source_dir))


def negative_lead_time_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.negative_lead_time_lines(stg_purchase_orders(spark, source_dir))


# -- inventory -------------------------------------------------------------------------------

def _inventory(spark: SparkSession, source_dir: str, rewrite: bool = False) -> tuple[DataFrame, object]:
    """Today's stock snapshot from the partitioned inventory mart.

    The day's partition is (re)written from the movements unless this session
    already wrote it for the same source folder and day.
    """
    b = _build(spark, source_dir) if rewrite else _marts(spark, source_dir)
    stored = b.stored("fct_inventory", lambda: inventory.fct_inventory(
        source_scan(spark, source_dir, "mseg"), b.mart("dim_product"), AS_OF),
        partition_by=["snapshot_date"], replace_partitions=True)
    return stored.where(F.col("snapshot_date") == F.lit(AS_OF)), b


INVENTORY_COLUMNS = ["product_key", "material_id", "plant", "storage_location", "snapshot_date",
                     "quantity_on_hand", "quantity_reserved", "quantity_available", "stock_value",
                     "last_movement_date"]


def fct_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    inv, _ = _inventory(spark, source_dir, rewrite=True)
    return inv.select(*INVENTORY_COLUMNS)


def inventory_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reservations.inventory_reservations(source_scan(spark, source_dir, "resb"), _inventory(spark, source_dir)[0])


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.replenishment_plan(
        _marts(spark, source_dir).mart("dim_product"), inventory_reservations(spark, source_dir),
        sales_velocity(spark, source_dir), _raw(spark, source_dir, ("vbak", "vbap", "ekko", "ekpo")))


def stock_age_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_age.stock_age_fifo(source_scan(spark, source_dir, "mseg"), AS_OF)


def inventory_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    mseg = source_scan(spark, source_dir, "mseg")
    df = inventory.inventory_daily(mseg, *DAILY_BALANCE_RANGE)
    stored = Warehouse(spark).materialize_table(df, "inventory_daily", partition_by=["snapshot_date"],
                                                rebalance=True)
    return stored.select("material_id", "plant", "storage_location", "snapshot_date", "quantity_on_hand",
                         "stock_value", "last_movement_date")


def sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    s, d, _, p = _star_inputs(spark, source_dir)
    return inventory.sales_velocity(s, d, p, SETTINGS.calendar_rows, AS_OF)


def _policy(spark: SparkSession, source_dir: str, monthly: bool = False,
            critical_first: bool = False) -> DataFrame:
    inv, b = _inventory(spark, source_dir)
    s, d, p = b.mart("fct_sales"), b.mart("dim_date"), b.mart("dim_product")
    demand = (inventory.monthly_demand(s, d, p, SETTINGS.calendar_rows, AS_OF) if monthly
              else inventory.line_demand(s, d, p, SETTINGS.calendar_rows, AS_OF))
    return inventory.inventory_policy(inv, p, demand, AS_OF, critical_first=critical_first)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.demand_forecast(stg_sales(spark, source_dir), AS_OF)


def inventory_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _policy(spark, source_dir)


def inventory_policy_monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return _policy(spark, source_dir, monthly=True)


def inventory_policy_critical_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return _policy(spark, source_dir, critical_first=True)


def stock_value_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stock_value_pareto(_inventory(spark, source_dir)[0])


def dead_stock_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.dead_stock_report(_inventory(spark, source_dir)[0], AS_OF)


def negative_stock_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.negative_stock_check(_inventory(spark, source_dir)[0])


def stock_value_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stock_value_by_plant(_inventory(spark, source_dir)[0])


def approx_stock_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.approx_stock_value_quantiles(_inventory(spark, source_dir)[0])


def monthly_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.monthly_stock_movements(source_scan(spark, source_dir, "mseg"))


# -- extract reports -------------------------------------------------------------------------

def orphan_sales_items(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, ("vbak", "vbap"))
    return extracts.orphan_sales_items(raw["vbak"], raw["vbap"])


def headers_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, ("vbak", "vbap"))
    return extracts.headers_without_items(raw["vbak"], raw["vbap"])


def latest_sales_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.latest_sales_headers(source_scan(spark, source_dir, "vbak"))


def duplicate_extract_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.duplicate_extract_rows(_raw(spark, source_dir, ALL_SOURCES))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.source_freshness(_raw(spark, source_dir, ALL_SOURCES))


def load_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.load_latency_report(_raw(spark, source_dir, ALL_SOURCES))


# -- data checks -----------------------------------------------------------------------------

def _check_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    b = _marts(spark, source_dir)
    tables = dict(_raw(spark, source_dir))
    tables.update({m: b.staged(m) for m in STAGING_MODELS})
    tables.update({m: b.mart(m) for m in ("dim_customer", "dim_product", "dim_vendor", "dim_date",
                                          "fct_sales", "fct_purchase_orders")})
    return tables


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _check_tables(spark, source_dir)
    raw = {n: t[n] for n in WAREHOUSE_SOURCES}
    models = {n: v for n, v in t.items() if n not in raw}
    return quality_checks.quality_report(raw, models)


def check_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_source_keys(_raw(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_unique(_check_tables(spark, source_dir))


def check_accepted_material_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_accepted_material_types(stg_materials(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_relationships(_check_tables(spark, source_dir))


def check_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _marts(spark, source_dir)
    return quality_checks.check_orphan_sales(b.mart("fct_sales"), b.mart("dim_customer"))


def check_non_negative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_non_negative_sales(_marts(spark, source_dir).mart("fct_sales"))


def check_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.check_value_ranges(_check_tables(spark, source_dir))


def row_count_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks.row_count_anomaly(spark, stg_sales(spark, source_dir))


def validate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the sales fact into a clean table and a quarantine table with reasons.

    One write, partitioned by status, produces both: every row lands in exactly
    one partition, and the clean and quarantine tables are views of them.
    """
    b = _marts(spark, source_dir)
    wh = b.warehouse
    schema = wh.base + "_quality"
    checked = quality_checks.sales_line_reasons(b.mart("fct_sales").drop(marts.SALES_PARTITION)).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined")))
    stored = wh.materialize_table(checked, "fct_sales_checked", schema=schema, partition_by=["status"])
    wh.publish_part("fct_sales_clean", "fct_sales_checked", "status", "clean", schema=schema)
    wh.publish_part("fct_sales_quarantine", "fct_sales_checked", "status", "quarantined", schema=schema)
    return stored.where("status = 'quarantined'").select("sales_key", "sales_order_id", "line_item", "reasons")


# -- incremental loads -----------------------------------------------------------------------

def _new_store(spark: SparkSession, job: str) -> KeyedStore:
    """Keyed tables of one run, with a bucket per shuffle partition, so a deployment sizes both
    together (more partitions for more data means smaller buckets to rewrite)."""
    return KeyedStore(spark, scratch_path(spark, job), max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8))


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales extracts year by year of load time into a fresh keyed line table."""
    size_shuffles(spark, source_dir)
    vbak, vbap = source_scan(spark, source_dir, "vbak"), source_scan(spark, source_dir, "vbap")
    store = _new_store(spark, "incremental_sales_load")
    for bound in incremental.load_boundaries(vbak.select("_loaded_at").unionByName(vbap.select("_loaded_at"))):
        incremental.load_sales_increment(vbak, vbap, store, bound)
    return incremental.sales_lines(store)


def customer_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the customer extract year by year of load time into a fresh type-2 history."""
    kna1 = source_scan(spark, source_dir, "kna1")
    store = _new_store(spark, "customer_scd2_merge")
    for bound in incremental.load_boundaries(kna1):
        incremental.load_customer_increment(kna1, store, bound)
    return incremental.customer_history(store)


def quarter_end_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close the last four quarters, each with what was loaded by then, and correct them by what came later."""
    mseg = source_scan(spark, source_dir, "mseg")
    store = _new_store(spark, "quarter_end_stock")
    for day in QUARTER_ENDS:
        stock_snapshots.keep_stock_days(mseg, store, dt.datetime.combine(day, dt.time.max), [day])
    latest = mseg.agg(F.max("_loaded_at")).first()[0]
    if latest:
        stock_snapshots.keep_stock_days(mseg, store, max(latest, store.current().loaded_until))
    return stock_snapshots.stock_days(store)


# -- streams ---------------------------------------------------------------------------------
# Each run starts a fresh stream over the landed files with its own checkpoint,
# processes everything available, and returns the kept table.

def stream_stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _new_store(spark, "stream_stock_balance")
    movement_streams.stock_balance_stream(source_stream(spark, source_dir, "mseg"), store,
                                          f"{store.root}/_checkpoint").awaitTermination()
    return movement_streams.stock_balances(store)


def stream_movement_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _new_store(spark, "stream_movement_dedup")
    movement_streams.movement_dedup_stream(source_stream(spark, source_dir, "mseg"), store,
                                           f"{store.root}/_checkpoint").awaitTermination()
    return movement_streams.deduplicated_movements(store)


def stream_load_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _new_store(spark, "stream_load_quality")
    sales_streams.load_quality_stream(source_stream(spark, source_dir, "vbap"), store,
                                      f"{store.root}/_checkpoint").awaitTermination()
    return sales_streams.load_quality(store)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _new_store(spark, "stream_daily_revenue")
    sales_streams.daily_revenue_stream(source_stream(spark, source_dir, "vbak"), source_stream(spark, source_dir, "vbap"),
                                       store, f"{store.root}/_checkpoint").awaitTermination()
    return sales_streams.daily_revenue(store)
