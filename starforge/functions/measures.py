"""Line measures of the facts and the formulas of the inventory policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.numeric import whole_quotient


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(value: str | Column, quantity: str | Column) -> Column:
    """Value per unit as a double, unrounded; NULL for a zero or NULL quantity."""
    return F.try_divide(_col(value).cast("double"), _col(quantity).cast("double"))


def fulfilled_value(status: str | Column, value: str | Column, dtype: str = "decimal(15,2)") -> Column:
    """The value of completed lines, else 0 (a NULL value stays NULL)."""
    return F.when(_col(status) == "completed", _col(value)).otherwise(F.lit(0)).cast(dtype)


def open_order_value(status: str | Column, value: str | Column, dtype: str = "decimal(15,2)") -> Column:
    """The value of not or partially processed lines, else 0; unknown status counts in neither."""
    return (F.when(_col(status).isin("not_processed", "partially_processed"), _col(value))
            .otherwise(F.lit(0)).cast(dtype))


def lead_time_days(delivery: str | Column, ordered: str | Column) -> Column:
    """Days from order to planned delivery; negative when delivery comes first."""
    return F.datediff(_col(delivery), _col(ordered))


def days_since(day: str | Column, as_of) -> Column:
    return F.datediff(F.lit(as_of), _col(day))


# Service-level factor (95%) and lead time (in the demand's time unit) of the reorder policy.
SAFETY_Z = 1.65
LEAD_TIME = 2


def default_zero(c: str | Column) -> Column:
    """Report a missing demand statistic as 0.0 (the formulas below read the raw value)."""
    return F.coalesce(_col(c), F.lit(0.0))


def inventory_turnover(sold: str | Column, on_hand: str | Column) -> Column:
    """Sold / on hand to 2 places (exact decimal, half up) when both are positive, else 0."""
    n, h = _col(sold), _col(on_hand)
    return F.when((h > 0) & (n > 0), F.round(n / h, 2)).otherwise(F.lit(0)).cast("decimal(20,2)")


def days_of_supply(on_hand: str | Column, demand: str | Column, observations: str | Column, none: int = 999) -> Column:
    """On hand / (mean demand / 30) to whole days when demand is positive, else ``none``.

    The mean is ``demand`` / ``observations``. All is divided once, so that exact halves round up.
    """
    needed = _col(on_hand) * F.lit(30) * _col(observations).cast("decimal(10,0)")
    return F.when(_col(demand) > 0, whole_quotient(needed, _col(demand))).otherwise(F.lit(none)).cast("bigint")


def _safety_term(sd: Column, z: float, lead: float) -> Column:
    return F.lit(z) * sd * F.sqrt(F.lit(float(lead)))


def safety_stock(sd: str | Column, z: float = SAFETY_Z, lead: float = LEAD_TIME) -> Column:
    """z x deviation x sqrt(lead time) to whole units when the deviation is positive, else 0."""
    s = _col(sd)
    return F.when(s > 0, F.round(_safety_term(s, z, lead), 0)).otherwise(F.lit(0)).cast("bigint")


def reorder_point(mean_demand: str | Column, sd: str | Column, z: float = SAFETY_Z,
                  lead: float = LEAD_TIME) -> Column:
    """Mean / 2 plus the unrounded safety term, to whole units, when demand is positive, else 0.

    A positive mean with a NULL deviation (a single sale) gives NULL.
    """
    m, s = _col(mean_demand), _col(sd)
    return F.when(m > 0, F.round(m / 2 + _safety_term(s, z, lead), 0)).otherwise(F.lit(0)).cast("bigint")
