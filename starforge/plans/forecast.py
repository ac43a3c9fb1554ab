"""Monthly demand forecasts per material, by smoothing whose strength is chosen on past months.

A material's recent months are fitted by a level and a trend, both weighted towards the latest months. How
fast weights fall and how much of the trend is kept is learned from the same data: each choice forecasts earlier
months from what was known before them, and materials of similar volume together take the choice with the
least squared error. Busy materials follow changes quickly, those that sell now and then keep to their mean.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3
FITTED_MONTHS = 24
# Earlier points in time from which each choice is tried, in months before the forecast is made.
TRIALS = range(HORIZON, HORIZON + 12)
DISCOUNTS = (0.0, 0.05, 0.1, 0.2, 0.3)
KEPT_TRENDS = (0.0, 0.3, 0.6, 1.0)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _months_from(day: dt.date, months: int) -> str:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return f"{year:04}-{month + 1:02}"


def _doubles(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def _smoothing(discount: float) -> Column:
    """Weights of the latest months, newest first, that give a weighted line's level and slope."""
    weights = [(1 - discount) ** k for k in range(FITTED_MONTHS)]
    total = math.fsum(weights)
    age = math.fsum(w * k for k, w in enumerate(weights)) / total
    spread = math.fsum(w * (k - age) ** 2 for k, w in enumerate(weights))
    return F.struct(F.lit(discount).alias("discount"), F.lit(age).alias("age"),
                    _doubles([w / total for w in weights]).alias("level"),
                    _doubles([w * (age - k) / spread for k, w in enumerate(weights)]).alias("slope"))


def _weighted(months: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(months, weights, lambda q, w: q * w), F.lit(0.0), lambda total, x: total + x)


def _fitted(history: DataFrame, start: Column) -> DataFrame:
    """Level and slope of the months before ``start`` (months before the forecast) for each discount."""
    months = F.slice("months", start + 1, FITTED_MONTHS)
    return (history.withColumn("smoothing", F.explode(F.array(*map(_smoothing, DISCOUNTS))))
            .withColumn("level", _weighted(months, F.col("smoothing.level")))
            .withColumn("slope", _weighted(months, F.col("smoothing.slope")))
            .withColumn("age", F.col("smoothing.age")).withColumn("discount", F.col("smoothing.discount")))


def _ahead(step: int) -> Column:
    trend = F.col("kept_trend") * F.col("slope") * (F.col("age") + step)
    return F.greatest(F.lit(0.0), F.col("level") + trend)


def forecast_demand(monthly: DataFrame, origin: dt.date) -> DataFrame:
    """(material_id, month, forecast_quantity) for the three months from ``origin``, a first of a month.

    ``monthly`` holds (material_id, month_number, quantity); months from ``origin`` on are not looked at.
    Materials without demand before get no rows.
    """
    ago = F.lit(origin.year * 12 + origin.month) - F.col("month_number")
    span = max(TRIALS) + FITTED_MONTHS
    # One value per month, so a material's history is short however many lines it has.
    wide = (monthly.withColumn("ago", ago).where("ago > 0").groupBy("material_id")
            .pivot("ago", list(range(1, span + 1))).agg(F.sum(F.col("quantity").cast("double"))))
    history = wide.select("material_id", F.array(*[F.coalesce(F.col(f"`{k}`"), F.lit(0.0)) for k in range(1, span + 1)])
                          .alias("months"))
    year = F.aggregate(F.slice("months", 1, 12), F.lit(0.0), lambda total, q: total + q)
    history = history.withColumn("volume", F.floor(F.log2(F.greatest(year / 12, F.lit(1.0))) / 2).cast("int"))

    trials = _fitted(history.withColumn("start", F.explode(F.array(*map(F.lit, TRIALS)))), F.col("start"))
    trials = trials.withColumn("kept_trend", F.explode(_doubles(list(KEPT_TRENDS))))
    errors = [F.pow(_ahead(step) - F.element_at("months", F.col("start") - step + 1), F.lit(2.0))
              for step in range(1, HORIZON + 1)]
    scores = trials.groupBy("volume", "discount", "kept_trend").agg(F.sum(sum(errors[1:], errors[0])).alias("error"))
    # One row per power of four of the monthly quantity.
    chosen = scores.groupBy("volume").agg(F.min(F.struct("error", "discount", "kept_trend")).alias("best")).select(
        "volume", F.col("best.discount").alias("discount"), F.col("best.kept_trend").alias("kept_trend"))
    fitted = _fitted(history, F.lit(0)).join(F.broadcast(chosen), ["volume", "discount"])
    steps = F.array(*[F.struct(F.lit(_months_from(origin, step - 1)).alias("month"), _ahead(step).alias("quantity"))
                      for step in range(1, HORIZON + 1)])
    return fitted.select("material_id", F.explode(steps).alias("step")).select(
        "material_id", "step.month", F.col("step.quantity").alias("forecast_quantity"))


def demand_forecast(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecasts for the three months from ``as_of``, and for the three before as they would have been made then.

    One row per material with an order line before the back-test, and month. Back-test months have the quantity that
    was ordered in them; later months don't have one yet.
    """
    first = dt.date.fromisoformat(f"{_months_from(as_of, -HORIZON)}-01")
    monthly = sales.where(F.col("material_id").isNotNull()).groupBy(
        "material_id", _month_number(F.col("order_date")).alias("month_number")).agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("decimal(25,3)").alias("quantity"))
    number = F.col("month_number")
    known = monthly.where(number < first.year * 12 + first.month).select("material_id").distinct()
    actual = monthly.select("material_id", F.format_string("%04d-%02d", F.floor((number - 1) / 12), (number - 1) % 12 + 1)
                            .alias("month"), F.col("quantity").alias("actual_quantity"))
    checked = (forecast_demand(monthly, first).join(actual, ["material_id", "month"], "left")
               .withColumn("actual_quantity", F.coalesce("actual_quantity", F.lit(0)).cast("decimal(25,3)")))
    ahead = forecast_demand(monthly, as_of).join(known, "material_id", "left_semi")
    return (checked.withColumn("is_backtest", F.lit(True))
            .unionByName(ahead.withColumns({"is_backtest": F.lit(False), "actual_quantity": F.lit(None).cast("decimal(25,3)")}))
            .select("material_id", "month", "is_backtest", "actual_quantity", "forecast_quantity"))
