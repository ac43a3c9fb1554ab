"""Stock on chosen days, kept current from load to load without summing the whole history again.

A new day starts from the closest stored day before it and adds only what was posted in between.
A posting that arrives late corrects every stored day from its posting date on. Either way the stored days
equal full sums over all movements loaded so far, in whatever order these arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keyed_tables import Change, KeyedStore
from starforge.plans.inventory import POSITION, signed_movements

SNAPSHOTS, DAYS = "stock_snapshots", "snapshot_days"
DAY_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType())])
SNAPSHOT_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in POSITION], *DAY_SCHEMA,
    T.StructField("quantity_on_hand", T.DecimalType(23, 3)), T.StructField("stock_value", T.DecimalType(23, 2)),
    T.StructField("last_movement_date", T.DateType())])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITION, "snapshot_date").agg(
        F.sum("quantity_on_hand").cast("decimal(23,3)").alias("quantity_on_hand"),
        F.sum("stock_value").cast("decimal(23,2)").alias("stock_value"),
        F.max("last_movement_date").alias("last_movement_date")).select(*SNAPSHOT_SCHEMA.fieldNames())


def _changes(movements: DataFrame) -> DataFrame:
    """Net change per position and posting day. Exact repeats are loaded together, so each load drops its own."""
    return signed_movements(movements).groupBy(*POSITION, "budat").agg(
        F.sum("qty").alias("quantity_on_hand"), F.sum("value").alias("stock_value"),
        F.max("budat").alias("last_movement_date"))


def _correct_days(change: Change, late: DataFrame, days: list[dt.date]) -> None:
    """Add newly loaded postings to all stored days on or after their posting date."""
    later_days = F.filter(F.array(*map(F.lit, days)), lambda day: day >= F.col("budat"))
    corrections = (_changes(late.where(F.col("budat") <= F.lit(days[-1])))
                   .withColumn("snapshot_date", F.explode(later_days)).select(*SNAPSHOT_SCHEMA.fieldNames()))
    touched = change.touched(corrections, POSITION)
    if touched:
        stored = change.read(SNAPSHOTS, SNAPSHOT_SCHEMA, touched)
        change.replace(SNAPSHOTS, _summed(stored.unionByName(corrections)), POSITION, touched)


def _add_day(change: Change, movements: DataFrame, day: dt.date, days: list[dt.date]) -> None:
    """Store one more day, rolled forward from the last stored day before it."""
    posted = movements.where(F.col("budat") <= F.lit(day))
    earlier = [d for d in days if d < day]
    if earlier:
        posted = posted.where(F.col("budat") > F.lit(earlier[-1]))
    rows = _changes(posted).drop("budat")
    if earlier:
        rows = rows.unionByName(change.read(SNAPSHOTS, SNAPSHOT_SCHEMA)
                                .where(F.col("snapshot_date") == F.lit(earlier[-1])).drop("snapshot_date"))
    change.append(SNAPSHOTS, _summed(rows.withColumn("snapshot_date", F.lit(day))), POSITION)


def keep_stock_days(mseg: DataFrame, store: KeyedStore, up_to: dt.datetime, new_days: Iterable[dt.date] = ()) -> None:
    """Take in all movements loaded up to ``up_to`` and add ``new_days`` to the stored ones, in one commit."""
    change = store.change()
    days = sorted(r.snapshot_date for r in change.read(DAYS, DAY_SCHEMA).collect())
    loaded = mseg.where(F.col("_loaded_at") <= F.lit(up_to))
    if days:
        _correct_days(change, loaded.where(F.col("_loaded_at") > F.lit(change.before.loaded_until)), days)
    for day in sorted(set(new_days) - set(days)):
        _add_day(change, loaded, day, days)
        change.append(DAYS, store.spark.createDataFrame([(day,)], DAY_SCHEMA), ["snapshot_date"])
        days = sorted([*days, day])
    change.commit(watermark=up_to)


def stock_days(store: KeyedStore) -> DataFrame:
    """Stock per position and stored day; positions appear from their first posting on."""
    return store.read(SNAPSHOTS, SNAPSHOT_SCHEMA)
