"""Approximate aggregations using bounded-size sketches, where exact results would need a count per value."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions import clock
from tillstream.operators.aggregates import approx_distinct, distinct_sketch
from tillstream.retail.spend import invoice_day
from tillstream.retail.summaries import is_purchase
from tillstream.sources.result_tables import VersionedTable

# 2^14 HyperLogLog registers take at most 16 KB and give a relative error of about 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch that tracks k items overcounts by less than this factor times (row count / k).
_FREQUENT_ITEMS_ERROR = 3


def _sketch(column: str) -> Column:
    return distinct_sketch(column, _SKETCH_BITS)


def stock_code_estimates(
    lines: DataFrame, rsd_percents: Sequence[int] = (10, 2, 1)
) -> DataFrame:
    """Estimate the distinct product count at each relative standard deviation in a single pass."""
    estimates = [
        struct(
            lit(percent).alias("rsd_percent"),
            count("stock_code").alias("stock_code_count"),
            approx_distinct("stock_code", percent / 100).alias("approx_distinct"),
        )
        for percent in rsd_percents
    ]
    return lines.agg(array(estimates).alias("estimates")).select(inline("estimates"))


def daily_distinct_estimates(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers, invoices and products per day. Supports batch and streaming."""
    source_columns = {
        "approx_customers": "customer_id",
        "approx_invoices": "invoice_no",
        "approx_products": "stock_code",
    }
    estimates = [
        hll_sketch_estimate(_sketch(column)).alias(name)
        for name, column in source_columns.items()
    ]
    dated_lines = lines.where(col("invoice_date").isNotNull())
    return dated_lines.groupBy(invoice_day()).agg(
        count("*").alias("line_count"), *estimates
    )


def upsert_customer_sketches(lines: DataFrame, path: str) -> DataFrame:
    """Merge the customers in ``lines`` into a stored table of daily HLL sketches, and return that table.

    Sketches ignore repeated customers, so late, incremental and duplicate loads are safe.
    """
    valid_lines = lines.where(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    sketches = valid_lines.groupBy(invoice_day()).agg(
        _sketch("customer_id").alias("customers")
    )
    table = VersionedTable(lines.sparkSession, path, sketches.schema, ["invoice_day"])
    table.merge(sketches, None, {"customers": hll_union_agg})
    return table.read()


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows ending on each day that has a sketch."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("customers")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    last_day = date_add("invoice_day", "age").alias("invoice_day")
    daily_estimates = exploded.groupBy(last_day).agg(
        F.min("age").alias("age"), *estimates
    )
    return daily_estimates.where(col("age") == 0).drop("age")


def active_customers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the estimated distinct customer count for an inclusive date range."""
    sketches_in_range = sketches.where(col("invoice_day").between(first_day, last_day))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers")
    )


def weekly_best_sellers(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return one row per week listing the products with at least ``min_share`` of its purchase lines.

    There are no false negatives. Counts may be overestimated by ``max_error`` times the week's line count,
    so products within that margin of the threshold may also be listed. Supports batch and streaming.
    """
    if not 0 < 2 * max_error <= min_share <= 1:
        raise ValueError(
            f"error must be positive and at most half of share; got {max_error} and {min_share}"
        )
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    purchases = lines.where(is_purchase() & col("stock_code").isNotNull())
    weekly_products = purchases.groupBy(
        clock.week_of("invoice_date").alias("week_start")
    ).agg(
        count("*").alias("week_lines"),
        call_function(
            "approx_top_k", col("stock_code"), lit(top_k), lit(max_items_tracked)
        ).alias("products"),
    )
    best_sellers = F.filter(
        "products", lambda product: product["count"] / col("week_lines") >= min_share
    )
    return weekly_products.withColumn("products", best_sellers)


def explode_best_sellers(weekly_products: DataFrame) -> DataFrame:
    """Explode the result of ``weekly_best_sellers`` into one row per week and product."""
    products = weekly_products.select(
        "week_start",
        "week_lines",
        inline("products").alias("stock_code", "approx_lines"),
    )
    return products.select("week_start", "stock_code", "week_lines", "approx_lines")
