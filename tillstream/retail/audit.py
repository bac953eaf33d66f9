"""Audit invoice lines for duplicates, returns and quantity outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    rint,
    sqrt,
    try_multiply,
    unix_date,
    xxhash64,
)

from tillstream.functions import clock
from tillstream.operators.aggregates import count_by, pack_sort_key
from tillstream.operators.asof import asof_join
from tillstream.operators.joins import join_summary
from tillstream.operators.salting import Salts
from tillstream.session import task_width
from tillstream.sources.schemas import INVOICE_LINE

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"
_LINES_PER_TASK = 500_000


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all business columns, returning the earliest arrival and its occurrence count.

    Most lines are unique, so map-side aggregation would buffer a task's entire input without reducing it.
    They are repartitioned first, with the partition count based on the row count. Only the few hot keys
    that would overload a task are aggregated map-side.
    """
    hashed_lines = lines.withColumn("_content", xxhash64(*INVOICE_LINE.names))
    is_hot_key = Salts.measure(hashed_lines, "_content").count("_content") > 1
    num_partitions = max(
        task_width(lines.sparkSession), -(-lines.count() // _LINES_PER_TASK)
    )
    repartitioned = hashed_lines.where(~is_hot_key).repartition(
        num_partitions, "_content"
    )
    return _keep_first_occurrences(repartitioned).union(
        _keep_first_occurrences(hashed_lines.where(is_hot_key))
    )


def _keep_first_occurrences(lines: DataFrame) -> DataFrame:
    file_day = unix_date("file_date")
    deduplicated = lines.groupBy("_content", *INVOICE_LINE.names).agg(
        F.min(pack_sort_key(file_day, col("line_id"))).alias("arrival"),
        F.min("file_date").alias("file_date"),
        count("*").alias("copy_count"),
    )
    line_id = (
        (col("arrival") - pack_sort_key(file_day, lit(0))).cast("long").alias("line_id")
    )
    return deduplicated.select(line_id, "file_date", *INVOICE_LINE.names, "copy_count")


def match_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return to the same customer's latest purchase of that product, if any."""
    join_keys = ["customer_id", "stock_code"]
    projected = lines.select(*join_keys, "invoice_date", "line_id", "quantity")
    returns = projected.where(col("quantity") < 0)
    purchases = projected.where(col("quantity") > 0)
    return asof_join(returns, purchases, join_keys, "invoice_date", clock.HOUR).select(
        col("line_id").alias("return_line_id"),
        col("quantity").alias("returned_quantity"),
        col("latest.line_id").alias("purchase_line_id"),
        col("latest.invoice_date").alias("purchase_time"),
        col("latest.quantity").alias("purchased_quantity"),
    )


def quantity_outliers(lines: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return lines whose quantity is more than ``num_stddevs`` standard deviations from the product's mean.

    Each product's bounds are computed once and exactly, so floating-point error never flags a line
    on the boundary, and checking each line needs only integer comparisons.
    """
    if num_stddevs < 1:
        raise ValueError(f"deviations must be at least 1, not {num_stddevs}")
    valid_lines = lines.where(
        col("stock_code").isNotNull() & col("quantity").isNotNull()
    )
    moments = _quantity_moments(valid_lines)
    margin = num_stddevs * col("stddev_quantity")
    lower = rint(col("avg_quantity") - margin).cast("long")
    upper = rint(col("avg_quantity") + margin).cast("long")
    bounds = moments.select(
        "stock_code",
        "avg_quantity",
        "stddev_quantity",
        (lower + _is_outlier(lower, num_stddevs).cast("int")).alias("lowest"),
        (upper - _is_outlier(upper, num_stddevs).cast("int")).alias("highest"),
    )
    is_within_bounds = col("quantity").between(col("lowest"), col("highest"))
    outliers = join_summary(valid_lines, bounds, ["stock_code"]).where(
        ~is_within_bounds
    )
    return outliers.select(
        "line_id", "stock_code", "quantity", "avg_quantity", "stddev_quantity"
    )


def _quantity_moments(lines: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of quantity per product, along with the exact underlying sums.

    ``n`` counts the quantities. ``s1`` and ``s2`` sum their offsets and squared offsets from ``centre``,
    the integer nearest their mean. Centring keeps all terms within 38 digits.
    """
    quantity = col("quantity").cast(_INTEGRAL_DECIMAL_TYPE)
    n = col("n")
    centre = col("centre")
    raw_moments = (
        count_by(lines, ["stock_code", "quantity"], "copies")
        .groupBy("stock_code")
        .agg(
            F.sum("copies").alias("n"),
            F.sum(quantity * col("copies")).alias("total"),
            F.sum(quantity * quantity * col("copies")).alias("squares"),
        )
    )
    raw_moments = raw_moments.withColumn(
        "avg_quantity", col("total").cast("double") / n
    )
    centred_moments = raw_moments.withColumn(
        "centre", rint("avg_quantity").cast("long").cast(_INTEGRAL_DECIMAL_TYPE)
    ).withColumns(
        {
            "s1": col("total") - centre * n,
            "s2": col("squares") - 2 * centre * col("total") + centre * centre * n,
        }
    )
    variance = col("s2").cast("double") / n - F.pow(col("s1").cast("double") / n, 2)
    return centred_moments.withColumn("stddev_quantity", sqrt(variance))


def _is_outlier(quantity: Column, num_stddevs: int) -> Column:
    """Test (n d - s1)^2 > k^2 (n s2 - s1^2) for offset d and k standard deviations, rearranged as n * slack < bound."""
    n = col("n")
    s1 = col("s1")
    s2 = col("s2")
    offset = quantity - col("centre")
    slack = num_stddevs**2 * s2 - offset * offset * n + 2 * offset * s1
    bound = (num_stddevs**2 + 1) * s1 * s1
    # If the product overflows, its magnitude exceeds the bound, so its sign decides the comparison.
    return coalesce(try_multiply(slack, n) < bound, slack < 0)
