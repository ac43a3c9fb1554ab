"""Streams over stock movements: running stock balances and a deduplicated movement table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.dimensional import earliest_per_key
from starforge.operators.keyed_tables import Change, KeyedStore
from starforge.sources.raw import RAW_SCHEMAS
from starforge.streaming.batches import start_folding

POSITION = ["material_id", "plant", "storage_location"]
BALANCES, COUNTED, MOVEMENTS = "stock_balances", "counted_movements", "movements"
BALANCE_SCHEMA = T.StructType([
    T.StructField("material_id", T.StringType()), T.StructField("plant", T.StringType()),
    T.StructField("storage_location", T.StringType()),
    T.StructField("quantity_on_hand", T.DecimalType(23, 3)), T.StructField("stock_value", T.DecimalType(23, 2)),
    T.StructField("last_movement_date", T.DateType()), T.StructField("movements", T.LongType()),
])
# Two hashes of a whole movement row: 128 bits tell rows apart.
ROW_KEY = ["row_hash", "row_hash_2"]
ROW_KEY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ROW_KEY])
MOVEMENT_KEY = ["mblnr", "mjahr", "zeile"]


def _row_hash(seed: int) -> Column:
    # xxhash64 skips NULLs, so a value and a NULL in neighbouring columns need their places.
    columns = RAW_SCHEMAS["mseg"].fieldNames()
    return F.xxhash64(F.lit(seed), *[c for name in columns for c in (F.isnull(name), F.col(name))])


def fold_balances(change: Change, movements: DataFrame) -> None:
    """Add the movements that no earlier batch has counted to the balances of their positions."""
    sign = F.when(F.col("shkzg") == "S", F.lit(1)).otherwise(F.lit(-1))
    counted = movements.where(F.col("shkzg").isin("S", "H")).select(
        _row_hash(1).alias(ROW_KEY[0]), _row_hash(2).alias(ROW_KEY[1]), F.col("matnr").alias("material_id"),
        F.col("werks").alias("plant"), F.col("lgort").alias("storage_location"),
        (sign * F.col("menge")).cast("decimal(23,3)").alias("quantity_on_hand"),
        (sign * F.coalesce("dmbtr", F.lit(0))).cast("decimal(23,2)").alias("stock_value"),
        F.col("budat").alias("last_movement_date")).dropDuplicates(ROW_KEY)
    seen = change.read(COUNTED, ROW_KEY_SCHEMA, change.touched(counted, ROW_KEY[:1]))
    new = change.append(COUNTED, counted.join(seen, ROW_KEY, "left_anti"), ROW_KEY[:1])
    touched = change.touched(new, POSITION)
    if not touched:
        return
    old = change.read(BALANCES, BALANCE_SCHEMA, touched)
    added = new.select(*POSITION, "quantity_on_hand", "stock_value", "last_movement_date",
                       F.lit(1).cast("long").alias("movements"))
    balances = old.unionByName(added).groupBy(*POSITION).agg(
        F.sum("quantity_on_hand").cast("decimal(23,3)").alias("quantity_on_hand"),
        F.sum("stock_value").cast("decimal(23,2)").alias("stock_value"),
        F.max("last_movement_date").alias("last_movement_date"), F.sum("movements").alias("movements"))
    change.replace(BALANCES, balances, POSITION, touched)


def stock_balance_stream(movements: DataFrame, store: KeyedStore, checkpoint_location: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep signed stock balances per position as movement files arrive.

    Exact repeated rows count once, however far apart they arrive: the store keeps a hash of
    each counted row on disk, and a batch reads only the buckets its own rows fall into. The query
    itself has no state, so its memory doesn't grow with history. Every posting date counts, so a late
    posting changes its position's balance whenever it arrives.
    """
    return start_folding(movements, store, fold_balances, checkpoint_location, available_now)


def stock_balances(store: KeyedStore) -> DataFrame:
    return store.read(BALANCES, BALANCE_SCHEMA)


def fold_first_seen(change: Change, movements: DataFrame) -> None:
    schema = RAW_SCHEMAS["mseg"]
    first = earliest_per_key(movements.select(*schema.fieldNames()), MOVEMENT_KEY, "_loaded_at")
    stored = change.read(MOVEMENTS, T.StructType([schema[c] for c in MOVEMENT_KEY]), change.touched(first, MOVEMENT_KEY))
    change.append(MOVEMENTS, first.join(stored, MOVEMENT_KEY, "left_anti"), MOVEMENT_KEY)


def movement_dedup_stream(movements: DataFrame, store: KeyedStore, checkpoint_location: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append the first-seen row of each material document line; later rows of a key are dropped.

    Within a micro-batch the row with the least load time wins; across batches a key already stored is
    never written again.
    """
    return start_folding(movements, store, fold_first_seen, checkpoint_location, available_now)


def deduplicated_movements(store: KeyedStore) -> DataFrame:
    return store.read(MOVEMENTS, RAW_SCHEMAS["mseg"])
