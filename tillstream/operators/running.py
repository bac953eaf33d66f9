"""Running sums, minima and maxima over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct


class _RunningAggregate(NamedTuple):
    name: str
    source: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates up to and including each row, ignoring nulls.

    A plain window would process a whole group in one task. Here each window spans only one block of a
    group, and its result is combined with the totals of the group's preceding blocks.

    Args:
        block: splits a group into blocks that fit in one task; must be non-decreasing along ``order``.
        sums, minima, maxima: mappings from output column name to the source column to aggregate.
    """
    measures = [
        _RunningAggregate(name, source, aggregate, combine)
        for columns, aggregate, combine in (
            (sums, F.sum, _add_null_safe),
            (minima, F.min, least),
            (maxima, F.max, greatest),
        )
        for name, source in (columns or {}).items()
    ]
    # A single struct key forces a shuffle by block even if the input is already partitioned by its keys.
    keyed_df = df.withColumn("_piece", struct(*keys, block.alias("_block")))

    block_totals = keyed_df.groupBy("_piece").agg(
        *[m.aggregate(m.source).alias(m.name) for m in measures]
    )
    group_window = Window.partitionBy(*[col("_piece")[key] for key in keys]).orderBy(
        "_piece._block"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = struct(
        [m.aggregate(m.name).over(preceding_window).alias(m.name) for m in measures]
    )
    preceding_totals = block_totals.select("_piece", preceding_aggs.alias("_carried"))

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = keyed_df.withColumns(
        {m.name: m.aggregate(m.source).over(running_window) for m in measures}
    )
    combined = {
        m.name: m.combine(col("_carried")[m.name], col(m.name)) for m in measures
    }
    return (
        partial_df.join(preceding_totals, "_piece")
        .withColumns(combined)
        .drop("_piece", "_carried")
    )


def _add_null_safe(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)
