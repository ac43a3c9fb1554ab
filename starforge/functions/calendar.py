"""Calendar and fiscal date parts as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: str | Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def day_of_week_sunday0(d: str | Column) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(_col(d)) - 1


def padded_name(d: str | Column, pattern: str) -> Column:
    """Month or day name, blank-padded to 9 characters like fixed-width SQL calendars."""
    return F.rpad(F.date_format(_col(d), pattern), 9, " ")


def fiscal_year(d: str | Column, start_month: int = 10) -> Column:
    """Fiscal year named after the calendar year it ends in."""
    d = _col(d)
    if start_month == 1:
        return F.year(d)
    return F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d))


def fiscal_month(d: str | Column, start_month: int = 10) -> Column:
    d = _col(d)
    return F.pmod(F.month(d) - start_month, F.lit(12)) + 1


def fiscal_quarter(d: str | Column, start_month: int = 10) -> Column:
    return F.floor((fiscal_month(d, start_month) - 1) / 3).cast("int") + 1


def is_business_day(d: str | Column) -> Column:
    """Monday to Friday; no holiday calendar."""
    return ~F.dayofweek(_col(d)).isin(1, 7)


def month_offset(month: str | Column, base: str | Column) -> Column:
    """Whole months from 'YYYY-MM' label ``base`` to 'YYYY-MM' label ``month``."""
    m, b = _col(month), _col(base)
    years = F.substring(m, 1, 4).cast("int") - F.substring(b, 1, 4).cast("int")
    months = F.substring(m, 6, 2).cast("int") - F.substring(b, 6, 2).cast("int")
    return (years * 12 + months).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
