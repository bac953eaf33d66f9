"""Row filters: sampling, dropping incomplete rows, and range conditions for predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_first,
    lead,
    lit,
    pmod,
    rand,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from tillstream.functions import clock

_HASH_RANGE = 1 << 53
_MAX_RANGES = 16


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=None if columns is None else list(columns))


def min_max_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching every value of a column, with literal bounds that push down to a file scan."""
    value = col(column)
    data_type = df.schema[column].dataType
    min_value, max_value, null_count = df.agg(
        F.min(value), F.max(value), count_if(value.isNull())
    ).first()
    to_literal = clock.literal if isinstance(data_type, TimestampNTZType) else lit
    in_range = (
        lit(False)
        if min_value is None
        else value.between(to_literal(min_value), to_literal(max_value))
    )
    return in_range | value.isNull() if null_count else in_range


def time_range_filter(
    column: str, df: DataFrame, time_col: str, lookback: timedelta
) -> Column:
    """Build a predicate on ``column`` covering the ``lookback`` interval before each ``time_col`` value in ``df``.

    The predicate is a few literal ranges that push down to a file scan. The ranges skip the largest gaps
    between timestamps, so an outlier adds a narrow range of its own instead of widening the whole scan.
    """
    slots = (
        df.select(clock.slot(df, time_col, lookback).alias("slot")).dropna().distinct()
    )
    # The unpartitioned window holds only one row per distinct time slot, regardless of input size.
    slot_bounds = slots.withColumn("next", lead("slot").over(Window.orderBy("slot")))
    slot_bounds = slot_bounds.withColumn(
        "first", F.min("slot").over(Window.orderBy("slot"))
    )
    gaps = sorted(
        slot_bounds.orderBy(desc_nulls_first(col("next") - col("slot")))
        .limit(_MAX_RANGES)
        .collect()
    )

    def get_slot_start(slot: int) -> Column:
        return clock.from_micros(lit(slot * (lookback // clock.MICROSECOND)))

    start_slots = [gap["first"] for gap in gaps[:1]] + [gap["next"] for gap in gaps]
    ranges = [
        col(column).between(get_slot_start(start - 1), get_slot_start(gap.slot + 1))
        for start, gap in zip(start_slots, gaps)
    ]
    return reduce(operator.or_, ranges, lit(False))


def random_sample(
    df: DataFrame, share: float, seed: int = 0, identity: Sequence[str] = ()
) -> DataFrame:
    """Keep each row with probability ``share``.

    If ``identity`` columns are given, rows are sampled by their hash, so the result is deterministic
    across partitionings and retries. Otherwise it is reproducible only for the same file layout.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    if not identity:
        return df.where(rand(seed) < share)
    return df.where(
        pmod(xxhash64(lit(seed), *identity), lit(_HASH_RANGE))
        < int(share * _HASH_RANGE)
    )


def keyed_sample(df: DataFrame, key: str, one_in: int) -> DataFrame:
    """Keep rows whose integer key is divisible by ``one_in``, so that samples of two tables still join."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    return df.where(col(key) % one_in == 0)
