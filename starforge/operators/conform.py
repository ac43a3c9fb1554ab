"""Conforming operators: typed renames, flag filters and audit stamps.

These are the building blocks of the staging layer. Filters are written against
raw columns so that Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text(width: int) -> tuple[str, int]:
    """Column spec: text cut to at most ``width`` characters (no trim, case kept)."""
    return ("text", width)


ColumnSpec = tuple[str, str, "str | tuple[str, int]"]


def typed_column(source: Column, spec: str | tuple[str, int]) -> Column:
    if isinstance(spec, tuple) and spec[0] == "text":
        # Character-based cut; NULL stays NULL.
        return F.substring(source.cast("string"), 1, spec[1])
    return source.cast(spec)


def cast_rename(df: DataFrame, mapping: Sequence[ColumnSpec], prefix: str | None = None) -> DataFrame:
    """One projection: ``(source, target, spec)`` selects, types and renames each column."""
    cols = []
    for source, target, spec in mapping:
        src = F.col(f"{prefix}.{source}") if prefix else F.col(source)
        cols.append(typed_column(src, spec).alias(target))
    return df.select(*cols)


def typed_columns(mapping: Sequence[ColumnSpec], prefix: str | None = None) -> list[Column]:
    out = []
    for source, target, spec in mapping:
        src = F.col(f"{prefix}.{source}") if prefix else F.col(source)
        out.append(typed_column(src, spec).alias(target))
    return out


def audit_stamp(df: DataFrame, loaded_at: dt.datetime | None = None, name: str = "_loaded_at") -> DataFrame:
    """Append the load time; defaults to the query's current timestamp."""
    value = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumn(name, value)


def drop_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean flag is false; a NULL flag drops the row."""
    return df.where(F.col(flag) == F.lit(False))


def exclude_codes(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose code is in ``codes``; a NULL code drops the row as well."""
    return df.where(~F.col(column).isin(list(codes)))


def keep_blank(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose indicator is NULL or the empty string (a single blank is not empty)."""
    return df.where(F.col(column).isNull() | (F.col(column) == F.lit("")))


def trailing_months(df: DataFrame, column: str, as_of: dt.date, months: int = 12) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``months`` months (no upper bound)."""
    return df.where(F.col(column) >= F.add_months(F.lit(as_of), -months))
