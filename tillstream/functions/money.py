"""Invoice line costs and exact aggregation of monetary amounts.

Floating-point sums depend on row order, so a stream, a restarted stream and a batch run would
differ in the last digits. Amounts therefore stay decimal until they are converted for output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, try_sum, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 4)
# Exclusive upper bound on the absolute value of a MONEY amount.
MAX_COST = 1e34

_QUANTUM = Decimal("0.0001")
_SCALE_FACTOR = 10_000
# At or above this magnitude, split off the integer part before scaling to avoid losing precision.
_LARGE_COST_THRESHOLD = 1e5
# At or above this magnitude, a double has no fractional part.
_INTEGRAL_COST_THRESHOLD = 2.0**52
_LONG_RANGE = 2.0**63


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def rounded_cost() -> Column:
    """Return quantity times unit price as a double rounded to four places; null if either is null or non-finite."""
    cost = _unrounded_cost()
    units, scaled_remainder = _split_units_and_fraction(cost)
    return when(
        F.abs(cost) < _INTEGRAL_COST_THRESHOLD, units + scaled_remainder / _SCALE_FACTOR
    ).when(is_finite(cost), cost)


def exact_cost() -> Column:
    """Return the rounded cost as a decimal; null if it is non-finite or its magnitude reaches ``MAX_COST``."""
    cost = _unrounded_cost()
    units, scaled_remainder = _split_units_and_fraction(cost)
    return (
        when(
            F.abs(cost) < _LARGE_COST_THRESHOLD,
            (_steps(cost).cast("int") * lit(_QUANTUM)).cast(MONEY),
        )
        .when(
            F.abs(cost) < _LONG_RANGE,
            (units + scaled_remainder * lit(_QUANTUM)).cast(MONEY),
        )
        .when(F.abs(cost) < MAX_COST, cost.cast(MONEY))
    )


def is_cost_overflow() -> Column:
    """Check whether the line cost overflows the ``MONEY`` type."""
    return F.abs(_unrounded_cost()) >= MAX_COST


def cost_sum(where: Column | None = None) -> Column:
    """Sum the exact line costs in a group, optionally filtered by ``where``.

    Return null if there are no costs to sum or the total reaches ``MAX_COST``, so no input can fail the query.
    """
    return try_sum(exact_cost() if where is None else when(where, exact_cost()))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def _unrounded_cost() -> Column:
    return col("quantity") * col("unit_price")


def _split_units_and_fraction(cost: Column) -> tuple[Column, Column]:
    """Split a cost within the range of a long into whole units and a remainder in ten-thousandths."""
    units = when(F.abs(cost) < _LARGE_COST_THRESHOLD, 0).when(
        F.abs(cost) < _LONG_RANGE, cost.cast("long")
    )
    return units, _steps(cost - units)


def _steps(amount: Column) -> Column:
    """Convert an amount to integer ten-thousandths, rounding half away from zero."""
    return (amount * _SCALE_FACTOR + signum(amount) / 2).cast("long")
