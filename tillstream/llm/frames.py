"""DataFrame helpers shared by several operators. Temporary columns never collide with the caller's columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id, xxhash64

from tillstream.llm.tasks import text_bytes
from tillstream.sources.folders import (
    repartition_by_size,
    materialize_and_clean_shuffles,
)


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex[:12]}"


def text_key() -> Column:
    """Return a 64-bit hash of the text, used as the join and grouping key for identical texts."""
    return xxhash64(text_bytes()).alias("text_key")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def total(df: DataFrame, value_col: str) -> int:
    return df.agg(F.sum(value_col)).first()[0] or 0


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal, sent to Spark in a single call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def partition_offset(df: DataFrame, partition_col: str, value_col: str) -> Column:
    """Return, for each row, the sum of ``value_col`` over all rows with a lower partition id in ``partition_col``."""
    totals = dict(df.groupBy(partition_col).sum(value_col).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return long_array(list(offsets))[col(partition_col)]


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows: int,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` without a global window. ``order_by`` must be a unique key.

    The result is materialized; ``max_rows`` is an upper bound on the row count that only sets the number of files.
    """
    partition_col = temp_column_name()
    partitioned = df.repartitionByRange(*order_by).withColumn(
        partition_col, spark_partition_id()
    )
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = partitioned.withColumn(
        output_col, F.sum(value_col).over(window) - col(value_col)
    )
    sums = materialize_and_clean_shuffles(repartition_by_size(sums, max_rows), "sums")
    return sums.withColumn(
        output_col, col(output_col) + partition_offset(sums, partition_col, value_col)
    ).drop(partition_col)
