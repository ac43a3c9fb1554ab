"""Streams over the sales extracts: load-quality monitoring and daily revenue kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.calendar import utc_date
from starforge.operators.keyed_tables import Change, KeyedStore
from starforge.plans import incremental
from starforge.sources.raw import RAW_SCHEMAS
from starforge.streaming.batches import start_folding

LOAD_QUALITY, DAILY_REVENUE = "load_quality", "daily_revenue"

QUALITY_SCHEMA = T.StructType([T.StructField("load_day", T.DateType())] + [
    T.StructField(c, T.LongType()) for c in ("rows", "null_material", "null_quantity", "zero_quantity",
                                             "negative_quantity", "null_value", "negative_value")])


def load_quality_stream(items: DataFrame, store: KeyedStore, checkpoint_location: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per load day (UTC date of the load time), count received item rows and their defects."""
    q, v = F.col("kwmeng"), F.col("netwr")
    counts = items.groupBy(utc_date("_loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("matnr").isNull()).alias("null_material"),
        F.count_if(q.isNull()).alias("null_quantity"),
        F.count_if(q == 0).alias("zero_quantity"),
        F.count_if(q < 0).alias("negative_quantity"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(v < 0).alias("negative_value"))

    def upsert_days(change: Change, days: DataFrame) -> None:
        change.upsert(LOAD_QUALITY, days, QUALITY_SCHEMA, ["load_day"], ["load_day"])

    return start_folding(counts, store, upsert_days, checkpoint_location, available_now, output_mode="update")


def load_quality(store: KeyedStore) -> DataFrame:
    return store.read(LOAD_QUALITY, QUALITY_SCHEMA)


GROUP = ["order_date", "currency"]
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("currency", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("orders", T.LongType()),
    # Lines with a value: without any, a day's value is NULL and not 0.
    T.StructField("valued_lines", T.LongType()), T.StructField("net_value", T.DecimalType(25, 2))])


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in ("lines", "orders", "valued_lines")],
        F.sum("net_value").cast("decimal(25,2)").alias("net_value"))


def _share_of_days(lines: DataFrame, sign: int) -> DataFrame:
    """What the orders of ``lines`` add to their days, or take off them."""
    per_order = lines.where("is_sales_line").groupBy(*GROUP, "sales_order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("net_value").alias("valued_lines"),
        F.coalesce(F.sum("net_value"), F.lit(0)).alias("net_value"))
    return per_order.select(*GROUP, (sign * F.col("lines")).alias("lines"), F.lit(sign).cast("long").alias("orders"),
                            (sign * F.col("valued_lines")).alias("valued_lines"),
                            (sign * F.col("net_value")).cast("decimal(25,2)").alias("net_value"))


def fold_revenue(change: Change, rows: DataFrame) -> None:
    """Merge header and item rows into the line table and move the days' totals by the difference.

    All lines of an order share a bucket, so the touched buckets hold what its orders counted
    before and count now. The earlier lines are those of the last commit, which a stopped attempt at
    this batch can't have changed.
    """
    touched = incremental.merge_sales_batch(change, rows.where("kind = 'h'").select("header.*"),
                                            rows.where("kind = 'i'").select("item.*"))
    if not touched:
        return
    before = incremental.latest_lines(change.committed(), touched)
    after = incremental.latest_lines(change, touched)
    moved = _totals(_share_of_days(after, 1).unionByName(_share_of_days(before, -1))).where(
        "lines != 0 OR orders != 0 OR valued_lines != 0 OR net_value != 0")
    days = change.touched(moved, GROUP)
    if days:
        old = change.read(DAILY_REVENUE, DAILY_SCHEMA, days)
        change.replace(DAILY_REVENUE, _totals(old.unionByName(moved)).where("lines > 0"), GROUP, days)


def tagged_sales_stream(headers: DataFrame, items: DataFrame) -> DataFrame:
    """One stream of header and item rows, each kind in its own struct column."""
    h_type = RAW_SCHEMAS["vbak"]
    i_type = RAW_SCHEMAS["vbap"]
    h = headers.select(F.lit("h").alias("kind"), F.struct(*h_type.fieldNames()).alias("header"),
                       F.lit(None).cast(i_type).alias("item"))
    i = items.select(F.lit("i").alias("kind"), F.lit(None).cast(h_type).alias("header"),
                     F.struct(*i_type.fieldNames()).alias("item"))
    return h.unionByName(i)


def daily_revenue_stream(headers: DataFrame, items: DataFrame, store: KeyedStore, checkpoint_location: str,
                         available_now: bool = True) -> StreamingQuery:
    """Daily revenue per currency kept current as header and item files land, late rows included."""
    return start_folding(tagged_sales_stream(headers, items), store, fold_revenue, checkpoint_location, available_now)


def daily_revenue(store: KeyedStore) -> DataFrame:
    return store.read(DAILY_REVENUE, DAILY_SCHEMA).select(
        *GROUP, "lines", "orders", F.when(F.col("valued_lines") > 0, F.col("net_value")).alias("net_value"))
