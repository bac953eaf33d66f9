"""Batch equi-joins that handle null keys and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys, allowing a hot key to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys, so a rebalance hint forces that shuffle.
    Spark still broadcasts the aggregate if it turns out to be small.

    AQE also won't split a partition if the next operator relies on the partitioning. To group the result
    by a superset of these keys, group by a single struct of all the columns, which gets its own shuffle.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)
