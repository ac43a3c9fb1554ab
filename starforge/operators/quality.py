"""Data checks as DataFrames of violations, and counts of failures.

A check passes when it finds nothing. Row-level checks on one table share a
single scan (one aggregation with a ``count_if`` per check); key checks
(uniqueness, relationships) need one aggregation or anti join each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values with their number of rows (``occurrences``).

    Joining these instead of the rows keeps a value that many rows share from
    filling one task.
    """
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur on two or more rows, with their number of rows."""
    return value_counts(df, column).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their number of rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    p = parent.select(F.col(field).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    # An anti join would be moved below the aggregation of a grouped child, back to its single rows.
    return (child.where(F.col(column).isNotNull())
            .join(p, F.col(column) == F.col("__pk"), "left").where(F.col("__pk").isNull()).drop("__pk"))


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return df.where(c.isNotNull() & cond)


def not_null_failures(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One scan of ``df`` counting NULLs of every listed column: (table, column, 'not_null', failures)."""
    if not columns:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("not_null").alias("check_name"), F.col(f"c{i}").cast("long").alias("failures"))
        for i, c in enumerate(columns)]))
    return agg.select(stacked)


def unique_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """Number of distinct non-NULL values of ``column`` that repeat: (table, column, 'unique', failures)."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"), F.col("failures").cast("long"))


def count_as_check(violations: DataFrame, table: str, column: str | None, check: str,
                   rows: str | None = None) -> DataFrame:
    """Number of violations; ``rows`` names the column that says how many each row stands for."""
    failures = F.coalesce(F.sum(rows), F.lit(0)) if rows else F.count(F.lit(1))
    return violations.agg(failures.alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("long"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)


def assert_passed(report: DataFrame) -> None:
    """Raise when any check of a report failed (a job step that must stop the pipeline)."""
    failed = report.where(~F.col("passed")).select("table_name", "column_name", "check_name",
                                                   "failures").collect()
    if failed:
        lines = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}={r.failures}" for r in failed)
        raise AssertionError(f"{len(failed)} data checks failed: {lines}")


def daily_count_anomalies(spark: SparkSession, daily_counts: DataFrame, day_col: str, start, end,
                          window_days: int = 28, z: float = 3.0, first_day=None) -> DataFrame:
    """Days whose count lies more than ``z`` sample deviations from the trailing-window mean.

    ``daily_counts`` is (day, n); days in [start, end] without a row count as 0.
    The window runs over the calendar of that range, so its size is fixed by
    the range, not by the data. With a zero deviation any difference flags.
    """
    days = (end - start).days + 1
    spine = spark.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    # Restricted to the range, the counts have at most one row per day of it: a proven bound.
    counts = daily_counts.select(F.col(day_col).alias("day"), "n").where(
        F.col("day").between(F.lit(start), F.lit(end)))
    c = (spine.join(F.broadcast(counts), "day", "left")
         .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    stats = (c.withColumn("trailing_mean", F.avg("n").over(w).cast("double"))
             .withColumn("trailing_stddev", F.stddev_samp("n").over(w).cast("double")))
    if first_day is not None:
        stats = stats.where(F.col("day") >= F.lit(first_day))
    dev = F.abs(F.col("n") - F.col("trailing_mean"))
    flagged = F.when(F.col("trailing_stddev") == 0, dev > 0).otherwise(dev > F.lit(z) * F.col("trailing_stddev"))
    return stats.where(flagged).select("day", F.col("n").alias("line_count"), "trailing_mean", "trailing_stddev")
