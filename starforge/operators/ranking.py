"""Global ranks and running shares without moving every row into one partition.

A window with no ``partitionBy`` sorts the whole input in one task. Instead, rows are dealt into
ranges of the wanted order ("buckets"):

1. Spark's range partitioning samples the values and gives each task a range; the rows are stored
   with the number of theirs.
2. Per-range counts and sums (one row per range, a bounded table) become offsets on the driver
   and are broadcast back.
3. A window *partitioned by range* finishes the order inside each one; the global position is
   the offset plus the position inside it.

For percent ranks the rows are first reduced to distinct values with their
multiplicities, so a value held by a third of all rows is one row, not a hot
partition; the ranks are joined back on the value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.catalog import checkpoint_root


def default_buckets(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)


def _in_ranges(df: DataFrame, order: Sequence[Column], buckets: int | None) -> DataFrame:
    """The rows, stored, with the range of the given order that each falls into; ranges count upwards."""
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(buckets or default_buckets(df.sparkSession), *order)
            .withColumn("__bucket", F.spark_partition_id()).checkpoint(eager=True))


def _offsets(spark: SparkSession, totals: list, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Cumulative offsets of each bucket from its per-bucket totals (a bounded list)."""
    totals = sorted(totals, key=lambda r: r["__bucket"])
    running = {c: (Decimal(0) if c.startswith("sum") else 0) for c in cols}
    rows = []
    for r in totals:
        rows.append((r["__bucket"], *[running[c] for c in cols]))
        for c in cols:
            running[c] += r[c] or (Decimal(0) if c.startswith("sum") else 0)
    fields = [T.StructField("__bucket", T.IntegerType())]
    for c in cols:
        t = T.DecimalType(38, 6) if c.startswith("sum") else T.LongType()
        fields.append(T.StructField(f"__off_{c}", t))
    off = spark.createDataFrame(rows, T.StructType(fields)) if rows else \
        spark.createDataFrame([], T.StructType(fields))
    return F.broadcast(off), running


def percent_rank_desc(df: DataFrame, value_col: str, out_col: str = "value_percentile",
                      buckets: int | None = None) -> DataFrame:
    """``percent_rank()`` over ``value_col`` descending with NULLs first, across all rows.

    Equals (rank - 1) / (N - 1), where tied values share the lowest rank, and 0
    when there is a single row.
    """
    spark = df.sparkSession
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__c"))
    values = _in_ranges(values, [F.desc_nulls_first(value_col)], buckets)
    totals = values.groupBy("__bucket").agg(F.sum("__c").alias("count")).collect()
    off, total = _offsets(spark, totals, ["count"])
    n = total["count"]
    w = (Window.partitionBy("__bucket").orderBy(F.desc_nulls_first(value_col))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (values.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
              .join(off, "__bucket")
              .withColumn("__rank", F.col("__off_count") + F.col("__before") + 1))
    denom = float(n - 1) if n > 1 else None
    pct = (F.lit(0.0) if denom is None
           else ((F.col("__rank") - 1).cast("double") / F.lit(denom)))
    ranks = ranked.select(F.col(value_col).alias("__rv"), pct.alias(out_col))
    return df.join(ranks, df[value_col].eqNullSafe(ranks["__rv"]), "left").drop("__rv")


def cumulative_share_desc(df: DataFrame, value_col: str, tie_cols: Sequence[str],
                          buckets: int | None = None) -> DataFrame:
    """Order rows by ``value_col`` descending (ties by ``tie_cols`` ascending, NULLs first).

    Adds ``rank_position`` (1-based), ``running_total`` (sum up to and including the
    row), ``total`` (of all rows) and ``share`` = running / total, all computed without a
    single-partition window. Rows with a NULL value should be removed by the caller.
    To compare a share with a limit, use ``starts_below``, which is exact.
    """
    spark = df.sparkSession
    order = [F.desc_nulls_first(value_col)] + [F.asc_nulls_first(c) for c in tie_cols]
    b = _in_ranges(df, order, buckets)
    totals = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("count"),
                                       F.sum(value_col).alias("sum")).collect()
    off, total = _offsets(spark, totals, ["count", "sum"])
    grand = total["sum"]
    w = Window.partitionBy("__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = (b.withColumn("__pos_in", F.row_number().over(w))
           .withColumn("__run_in", F.sum(value_col).over(w))
           .join(off, "__bucket")
           .withColumn("rank_position", (F.col("__off_count") + F.col("__pos_in")).cast("long"))
           .withColumn("running_total", F.col("__off_sum") + F.col("__run_in")))
    out = out.withColumn("total", F.lit(grand).cast("decimal(38,6)")).withColumn(
        "share", F.col("running_total").cast("double") / F.lit(float(grand) or None))
    return out.drop("__bucket", "__pos_in", "__run_in", "__off_count", "__off_sum")


def starts_below(value_col: str, percent: int) -> Column:
    """Whether the rows before this one have less than ``percent`` % of the total, without rounding."""
    return (F.col("running_total") - F.col(value_col)) * 100 < F.col("total") * percent


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in the given order.

    Written as ``row_number() <= k``; Spark plans a partial per-partition limit
    before the shuffle, so a large group never travels whole to one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
