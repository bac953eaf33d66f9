"""Counts, distinct counts, first and last values, and grouped statistics."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_distinct,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    last,
    lit,
    mean,
    stddev_pop,
    stddev_samp,
    struct,
    var_pop,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

# Sketch size grows with the inverse square of the error; below this, an exact count is cheaper.
MIN_RSD = 0.005
MAX_RSD = 0.3
# HyperLogLog's relative standard deviation is this factor divided by sqrt(number of registers).
_HLL_ERROR_FACTOR = 1.04


def _stable_dispersion(agg_func: Callable[[str], Column]) -> Callable[[str], Column]:
    """Make a dispersion aggregate exactly 0 for constant input, despite rounding error from merging partial moments."""
    return lambda column: agg_func(column) * (F.min(column) != F.max(column)).cast(
        "double"
    )


STATISTICS: dict[str, Callable[[str], Column]] = {
    "count": count,
    "count_distinct": count_distinct,
    "approx_count_distinct": approx_count_distinct,
    "sum": F.sum,
    "avg": avg,
    "mean": mean,
    "min": F.min,
    "max": F.max,
    "first": first,
    "last": last,
    "stddev_pop": _stable_dispersion(stddev_pop),
    "stddev_samp": _stable_dispersion(stddev_samp),
    "var_pop": _stable_dispersion(var_pop),
    "var_samp": _stable_dispersion(var_samp),
}


def approx_distinct(column: str, rsd: float) -> Column:
    """Estimate the number of distinct non-null values with a relative standard deviation of ``rsd``."""
    if not MIN_RSD <= rsd <= MAX_RSD:
        raise ValueError(f"rsd must lie between {MIN_RSD} and {MAX_RSD}, not {rsd}")
    sketch = distinct_sketch(column, math.ceil(2 * math.log2(_HLL_ERROR_FACTOR / rsd)))
    # Self-union the sketch so the estimate uses only its registers and is independent of row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def distinct_sketch(column: str, register_bits: int) -> Column:
    """Build a HyperLogLog sketch of the non-null values in a column of any type."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), register_bits
    )


def pack_sort_key(major: Column, minor: Column) -> Column:
    """Pack two integers into one decimal that sorts like the pair. ``major`` may have up to 18 digits.

    Spark uses hash aggregation for a numeric min or max, but falls back to sort aggregation for a struct.
    """
    return (major.cast("decimal(18,0)") * lit(Decimal(2**64)) + minor).cast(
        "decimal(38,0)"
    )


def first_by(
    column: str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Return the first value ordered by ``order_by``, among rows that match ``where`` and have no null sort key.

    Unlike ``first``, the result does not depend on partitioning.
    """
    return F.min(_sortable_struct(column, order_by, where))["value"]


def last_by(
    column: str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Return the last value ordered by ``order_by``, with the same filtering as ``first_by``."""
    return F.max(_sortable_struct(column, order_by, where))["value"]


def _sortable_struct(
    column: str, order_by: Sequence[str], where: Column | None
) -> Column:
    conditions = [col(name).isNotNull() for name in order_by] + (
        [] if where is None else [where]
    )
    sort_struct = struct(
        struct(*order_by).alias("position"), col(column).alias("value")
    )
    return when(reduce(operator.and_, conditions), sort_struct)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Count the rows in each group, including groups with null keys."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute exact distinct non-null counts per group; ``columns`` maps output names to input columns.

    Multiple ``count_distinct`` calls in one aggregation would duplicate every row, at full width, once per call.
    A narrow scan per column is cheaper.
    """
    counts = [
        df.groupBy(*keys).agg(count_distinct(column).alias(name))
        for name, column in columns.items()
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    return unioned.groupBy(*keys).agg(*[F.max(name).alias(name) for name in columns])


def aggregate_pairs(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute a ``statistic(column)`` column for each ``(column, statistic)`` pair, per group or globally if no keys.

    Unlike the dict form of ``agg``, this allows multiple statistics on the same column.
    """
    unknown = sorted({statistic for _, statistic in pairs} - STATISTICS.keys())
    if unknown or not pairs:
        raise ValueError(
            f"choose one or more statistics from {sorted(STATISTICS)}; got {list(pairs)}"
        )
    agg_exprs = [
        STATISTICS[statistic](column).alias(f"{statistic}({column})")
        for column, statistic in pairs
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def most_frequent(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value in each group, breaking ties by the smallest value.

    Pre-aggregating counts avoids holding all of a group's values in one task's memory, as ``mode`` does.
    """
    value_counts = count_by(df.where(col(column).isNotNull()), [*keys, column], "_rows")
    return value_counts.groupBy(*keys).agg(
        F.min(struct(-col("_rows"), column))[column].alias(column)
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null, null and exact distinct counts for each column, using one narrow scan per column."""

    def profile_column(name: str) -> DataFrame:
        is_not_null = col(name).isNotNull()
        return count_by(df, [name], "_rows").agg(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(when(is_not_null, col("_rows")))).alias("filled_count"),
            zeroifnull(F.sum(when(~is_not_null, col("_rows")))).alias("null_count"),
            count(name).alias("distinct_count"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, columns))
