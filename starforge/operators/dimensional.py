"""Dimensional-modelling operators: document joins, key lookups and versioning.

Join strategy: only sides whose size has a proven bound that does not grow with
the data (the calendar, whose row count is fixed by its date range) carry a
broadcast hint. Every other dimension is joined plainly, so Spark chooses a
broadcast from the stored table size when it is small, and a sort-merge join
otherwise; adaptive execution splits skewed keys (one customer or material can
hold a large share of the lines) at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A broadcast side must be below this many rows, by construction, not by estimate.
MAX_BOUNDED_BROADCAST_ROWS = 1_000_000


def header_item_join(header: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Inner one-to-many join of document headers and items on the raw document number.

    Both sides are aliased ``h`` and ``i`` so callers can address either side's columns.
    """
    return header.alias("h").join(items.alias("i"), F.col(f"h.{key}") == F.col(f"i.{key}"), "inner")


def pair_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows an inner equi-join on ``key`` would produce, without producing them.

    The sum over keys of left rows x right rows: two per-key counts (combined
    map-side, reading only the key column) and a join of the counts.
    """
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__r"))
    return lc.join(rc, key).agg(F.coalesce(F.sum(F.col("__l") * F.col("__r")), F.lit(0)).alias("row_count"))


def bounded_broadcast(dim: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``dim`` only if the caller's proven row bound is small enough."""
    if row_bound <= MAX_BOUNDED_BROADCAST_ROWS:
        return F.broadcast(dim)
    return dim


def lookup_key(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
               key_cols: Sequence[str], row_bound: int | None = None) -> DataFrame:
    """Left join that swaps a business key for dimension columns; a miss gives NULLs.

    Every matching dimension row produces an output row (a versioned dimension
    multiplies lines, as a plain equi-join does). NULL never matches.
    """
    d = dim.select(F.col(dim_col).alias("__lk"), *[F.col(c) for c in key_cols])
    if row_bound is not None:
        d = bounded_broadcast(d, row_bound)
    return fact.join(d, fact[fact_col] == d["__lk"], "left").drop("__lk")


def point_in_time_lookup(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
                         fact_date: str, valid_from: str, valid_to: str,
                         key_cols: Sequence[str]) -> DataFrame:
    """Left join to the dimension version whose validity interval covers the fact date.

    An equi-join on the business key plus an inclusive range condition; a version
    that ends before it starts covers no day. A NULL date or no covering version
    leaves the fact row once with NULL dimension columns.
    """
    d = dim.select(F.col(dim_col).alias("__lk"), F.col(valid_from).alias("__vf"),
                   F.col(valid_to).alias("__vt"), *[F.col(c) for c in key_cols])
    cond = ((fact[fact_col] == d["__lk"]) & (fact[fact_date] >= d["__vf"])
            & (fact[fact_date] <= d["__vt"]))
    return fact.join(d, cond, "left").drop("__lk", "__vf", "__vt")


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row carries."""
    p = parent.select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    # An anti join would be moved below the aggregation of a grouped child, back to its single rows.
    return (child.where(F.col(child_col).isNotNull())
            .join(p, F.col(child_col) == F.col("__pk"), "left").where(F.col("__pk").isNull()).drop("__pk"))


def version_numbers(df: DataFrame, key: str, order: str, tie_breakers: Sequence[str] = (),
                    name: str = "version_number") -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order`` ascending, NULLs last.

    Tied rows take distinct numbers; ``tie_breakers`` make the choice repeatable.
    """
    w = Window.partitionBy(key).orderBy(F.asc_nulls_last(order), *[F.asc_nulls_last(c) for c in tie_breakers])
    return df.withColumn(name, F.row_number().over(w))


def scd2_intervals(df: DataFrame, key: str, effective: str, version: str = "version_number",
                   open_end: str = "9999-12-31") -> DataFrame:
    """Validity interval of each version from the next version's effective date.

    ``valid_to`` is the next date minus one day, or ``open_end`` when the next
    date is NULL or absent; ``is_current`` holds exactly then.
    """
    w = Window.partitionBy(key).orderBy(version)
    nxt = F.lead(F.col(effective)).over(w)
    return (df.withColumn("__next", nxt)
            .withColumn("valid_from", F.col(effective))
            .withColumn("valid_to", F.coalesce(F.date_sub(F.col("__next"), 1), F.lit(open_end).cast("date")))
            .withColumn("is_current", F.col("__next").isNull())
            .drop("__next"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Computed as a ``max`` over a struct led by the ordering column, which Spark
    aggregates partially on the map side, so a hot key never gathers its rows in
    one task. Ties on ``order`` resolve by the remaining columns, repeatably.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others],
                      F.col("__best.__o").alias(order)).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the least ``order`` value (ties by the other columns)."""
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others],
                      F.col("__best.__o").alias(order)).select(*df.columns)


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows that share a key to the least of them, comparing the other columns in order, NULLs first."""
    others = [c for c in df.columns if c != key]
    best = F.min(F.struct(*[F.col(c) for c in others])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in others])


def current_versions(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows of a type 2 dimension that are the current version."""
    return dim.where(F.col(flag))


def snapshot_at(df: DataFrame, day, column: str = "snapshot_date") -> DataFrame:
    """Rows of a periodic snapshot taken on exactly ``day`` (prunes a partitioned table)."""
    return df.where(F.col(column) == F.lit(day))

