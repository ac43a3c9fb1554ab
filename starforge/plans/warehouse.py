"""Full warehouse build: five staging views, four dimensions and two facts.

Dimensions are written before facts, and the facts read the stored
dimensions, so every key a fact carries exists in a table that was really
written. Each query builds only the models it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.conform import drop_flagged, exclude_codes, keep_blank
from starforge.operators.dimensional import pair_count
from starforge.plans import marts, staging
from starforge.plans.staging_views import publish_staging_views
from starforge.session import size_shuffles
from starforge.sources.catalog import Warehouse
from starforge.sources.raw import WAREHOUSE_SOURCES, source_scan

STAGING_MODELS = ("stg_customers", "stg_materials", "stg_vendors", "stg_sales", "stg_purchase_orders")
STAGING_SOURCES = {
    "stg_customers": (staging.stg_customers, ("kna1",)),
    "stg_materials": (staging.stg_materials, ("mara",)),
    "stg_vendors": (staging.stg_vendors, ("lfa1",)),
    "stg_sales": (staging.stg_sales, ("vbak", "vbap")),
    "stg_purchase_orders": (staging.stg_purchase_orders, ("ekko", "ekpo")),
}
MART_MODELS = ("dim_customer", "dim_product", "dim_vendor", "dim_date", "fct_sales", "fct_purchase_orders")



@dataclass(frozen=True)
class BuildSettings:
    load_time: dt.datetime = staging.DEFAULT_LOAD_TIME
    as_of: dt.date = marts.DEFAULT_AS_OF
    calendar_start: dt.date = marts.CALENDAR_START
    calendar_end: dt.date = marts.CALENDAR_END
    fiscal_start_month: int = 10

    @property
    def calendar_rows(self) -> int:
        return marts.calendar_row_bound(self.calendar_start, self.calendar_end)


class BuiltWarehouse:
    """The models of one source folder, each built when it is first asked for.

    A mart is written with the marts it depends on and nothing else, and is then read
    from the folder it was written to. Staging models are published as session views.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse,
                 settings: BuildSettings = BuildSettings()):
        self.spark, self.source_dir, self.warehouse, self.settings = spark, source_dir, warehouse, settings
        self._marts: dict[str, DataFrame] = {}
        size_shuffles(spark, source_dir)

    def staged(self, name: str) -> DataFrame:
        model, sources = STAGING_SOURCES[name]
        raw = [source_scan(self.spark, self.source_dir, source) for source in sources]
        return self.warehouse.materialize_view(model(*raw, self.settings.load_time), name)

    def _model(self, name: str) -> DataFrame:
        s = self.settings
        match name:
            case "dim_customer":
                return marts.dim_customer(self.staged("stg_customers"))
            case "dim_product":
                return marts.dim_product(self.staged("stg_materials"), s.as_of)
            case "dim_vendor":
                return marts.dim_vendor(self.staged("stg_vendors"))
            case "dim_date":
                return marts.dim_date(self.spark, s.calendar_start, s.calendar_end, s.as_of, s.fiscal_start_month)
            case "fct_sales":
                return marts.fct_sales(self.staged("stg_sales"), self.mart("dim_customer"), self.mart("dim_product"),
                                       self.mart("dim_date"), s.calendar_rows, partition_column=True)
            case "fct_purchase_orders":
                return marts.fct_purchase_orders(self.staged("stg_purchase_orders"), self.mart("dim_vendor"),
                                                 self.mart("dim_product"), self.mart("dim_date"), s.calendar_rows)
        raise KeyError(name)

    def stored(self, name: str, model: Callable[[], DataFrame], **options) -> DataFrame:
        """The stored table of that name, written from ``model`` when first asked for."""
        if name not in self._marts:
            self._marts[name] = self.warehouse.materialize_table(model(), name, **options)
        return self._marts[name]

    def mart(self, name: str) -> DataFrame:
        # Gathered by year first: a task sorts its rows by partition before it writes them, and
        # the joined lines come in partitions too large for that.
        return self.stored(name, lambda: self._model(name), rebalance=True,
                           partition_by=[marts.SALES_PARTITION] if name == "fct_sales" else [])


def build_marts(spark: SparkSession, source_dir: str, wh: Warehouse,
                settings: BuildSettings = BuildSettings()) -> BuiltWarehouse:
    """Build every model now: staging views, then dimensions, then the facts that read them."""
    built = BuiltWarehouse(spark, source_dir, wh, settings)
    publish_staging_views(spark, source_dir, wh, settings.load_time)
    for name in STAGING_MODELS:
        built.staged(name)
    for name in MART_MODELS:
        built.mart(name)
    return built


def staged_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(model, row_count) of the five staging models, from the raw extracts.

    Master-data models are filtered counts. The two document models are counted
    as header rows x item rows per document number, so the header-item join is
    never expanded just to be counted.
    """
    raw = {n: source_scan(spark, source_dir, n) for n in WAREHOUSE_SOURCES}
    parts = [
        drop_flagged(raw["kna1"], "loevm").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("stg_customers").alias("model"), "row_count"),
        drop_flagged(raw["mara"], "lvorm").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("stg_materials").alias("model"), "row_count"),
        drop_flagged(raw["lfa1"], "loevm").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("stg_vendors").alias("model"), "row_count"),
        pair_count(exclude_codes(raw["vbak"], "auart", staging.NON_SALES_ORDER_TYPES), raw["vbap"], "vbeln")
        .select(F.lit("stg_sales").alias("model"), "row_count"),
        pair_count(keep_blank(raw["ekko"], "loekz"), raw["ekpo"], "ebeln")
        .select(F.lit("stg_purchase_orders").alias("model"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_report(spark: SparkSession, built: BuiltWarehouse, source_dir: str) -> DataFrame:
    """(model, layer, row_count) for the eleven models, in one job over all of them."""
    marts_counts = None
    for n in MART_MODELS:
        c = built.mart(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("model"), "row_count")
        marts_counts = c if marts_counts is None else marts_counts.unionByName(c)
    counts = staged_row_counts(spark, source_dir).unionByName(marts_counts)
    # Every model gets a line, with its layer.
    names = spark.createDataFrame(
        [(n, "staging") for n in STAGING_MODELS] + [(n, "marts") for n in MART_MODELS],
        T.StructType([T.StructField("model", T.StringType()), T.StructField("layer", T.StringType())]))
    return (names.join(F.broadcast(counts), "model", "left")
            .select("model", "layer", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number, size and latest change of the files of the raw extracts, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source_dir)
    return tuple(files.select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.sum(F.xxhash64("path").cast("decimal(38,0)"))
    ).first())


# The latest build of each source folder in this process, with the state of its files.
_LATEST: dict[tuple, tuple[tuple, BuiltWarehouse]] = {}


def ensure_marts(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                 settings: BuildSettings = BuildSettings()) -> BuiltWarehouse:
    """Marts for analyses of ``source_dir``: this application's latest ones if the files are unchanged, else new ones."""
    wh = wh or Warehouse(spark)
    key = (spark.sparkContext.applicationId, wh.root, wh.base, source_dir, settings)
    state = source_state(spark, source_dir)
    if key not in _LATEST or _LATEST[key][0] != state:
        _LATEST[key] = (state, BuiltWarehouse(spark, source_dir, wh, settings))
    return _LATEST[key][1]
