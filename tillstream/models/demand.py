"""Forecast next week's unit sales per product.

Weekly totals are dominated by a few bulk orders and data entry errors, so the forecast multiplies two more
robust per-product estimates: exponentially weighted invoice lines per week, and typical units per line.
The decay factor is selected by backtesting on the most recent week.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    rint,
    when,
    zeroifnull,
)

from tillstream.functions import clock
from tillstream.retail.summaries import purchases_before
from tillstream.sources.folders import materialize

# Fixed-point scale: summing integer millionths makes the result independent of row order.
_MILLION = 1e6
# The median minimizes absolute error. For Poisson arrivals, it is about this many lines below the mean.
_MEDIAN_OFFSET = 1 / 3


def forecast_demand(
    lines: DataFrame, start: date, decays: Sequence[float] = (1.0, 0.85, 0.7, 0.5)
) -> DataFrame:
    """Return each product's units sold in the seven days before ``start`` and its forecast for the next seven."""
    weeks_ago = floor((datediff(lit(start), clock.day_of("invoice_date")) - 1) / 7)
    purchases = purchases_before(lines, start).dropna(subset=["stock_code"])
    weekly_sales = purchases.groupBy("stock_code", weeks_ago.alias("week")).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(rint(cbrt("quantity") * _MILLION).cast("long")).alias("roots"),
    )
    weekly_sales = materialize(weekly_sales, "sales")
    oldest_week = weekly_sales.agg(zeroifnull(F.max("week"))).first()[0]
    decay = (
        _select_best_decay(weekly_sales, decays, oldest_week)
        if oldest_week > 0
        else decays[0]
    )
    return weekly_sales.groupBy("stock_code").agg(
        _last_week_units().alias("last_week_units"),
        _forecast(0, oldest_week, decay).alias("forecast_units"),
    )


def _select_best_decay(
    weekly_sales: DataFrame, decays: Sequence[float], oldest_week: int
) -> float:
    """Return the decay factor with the lowest absolute error when the most recent week is held out."""
    abs_errors = [
        F.abs(_forecast(1, oldest_week, decay) - _last_week_units()) for decay in decays
    ]
    product_errors = weekly_sales.groupBy("stock_code").agg(
        array(abs_errors).cast("array<decimal(28,4)>").alias("misses")
    )
    total_errors = product_errors.agg(
        *[F.sum(col("misses")[i]) for i in range(len(decays))]
    ).first()
    return decays[total_errors.index(min(total_errors))]


def _last_week_units() -> Column:
    return F.sum(when(col("week") == 0, col("units")).otherwise(0))


def _forecast(newest_week: int, oldest_week: int, decay: float) -> Column:
    """Build an aggregate expression that forecasts the week after ``newest_week`` from that week and earlier ones."""
    in_history = col("week") >= newest_week
    num_weeks = oldest_week - newest_week + 1
    lines = when(in_history, col("lines").cast("decimal(19,0)"))
    weight = (F.pow(lit(decay), col("week") - newest_week) * _MILLION).cast("long")
    total_lines, sum_squares, weighted_sum = (
        F.sum(lines * factor).cast("double") for factor in (1, lines, weight)
    )
    lines_per_week = (
        weighted_sum / _MILLION / sum(decay**age for age in range(num_weeks))
    )
    # The variance-to-mean ratio is 1 for Poisson arrivals and 0 for constant demand, whose median equals its mean.
    dispersion = least(sum_squares / total_lines - total_lines / num_weeks, lit(1.0))
    # Averaging cube roots tracks the typical quantity and limits the influence of a single outlier.
    units_per_line = F.pow(
        F.sum(when(in_history, col("roots"))) / _MILLION / total_lines, 3
    )
    return greatest(
        (lines_per_week - _MEDIAN_OFFSET * dispersion) * units_per_line, lit(0.0)
    )
