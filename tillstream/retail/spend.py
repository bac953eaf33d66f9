"""Customer spend per line, window and day. Returns have a negative cost and reduce totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_last,
    struct,
    unix_date,
    when,
)

from tillstream.functions import clock
from tillstream.functions.money import cost_sum, rounded_cost
from tillstream.operators.ranking import top_n, top_n_per_group

SPEND_COLUMNS = ("customer_id", "invoice_date", "quantity", "unit_price")
WINDOW_KEYS = ("window_start", "customer_id")
LEADERBOARD_SIZE = 20


def spend_aggregates() -> list[Column]:
    """Return the ``line_count`` and ``total_cost`` aggregates. The total is null if every line cost is null."""
    return [count("*").alias("line_count"), cost_sum().alias("total_cost")]


def invoice_day() -> Column:
    return clock.day_of("invoice_date").alias("invoice_day")


def largest_spend_first() -> list[Column]:
    """Return a deterministic sort order for customer windows: spend descending, null spend last, guests first on ties."""
    return [
        desc_nulls_last("total_cost"),
        asc_nulls_first("customer_id"),
        asc("window_start"),
    ]


def with_total_cost(lines: DataFrame) -> DataFrame:
    """Add each line's cost as ``total_cost``. Supports batch and streaming input."""
    return lines.withColumn("total_cost", rounded_cost())


def spend_per_window(lines: DataFrame, width: timedelta = clock.HOUR) -> DataFrame:
    """Aggregate line count and spend per customer and tumbling window. Supports batch and streaming input.

    All guests are grouped under a null customer ID. Lines with a null ``invoice_date`` are dropped.
    """
    grouped = lines.groupBy("customer_id", clock.window("invoice_date", width)).agg(
        *spend_aggregates()
    )
    return grouped.select(
        "customer_id", *clock.window_bounds(), "line_count", "total_cost"
    )


def daily_takings(lines: DataFrame) -> DataFrame:
    """Aggregate daily line count and revenue, with undated lines under a null day. Supports batch and streaming input."""
    return lines.groupBy(invoice_day()).agg(*spend_aggregates())


def top_spenders(spend: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` rows by spend from ``spend_per_window`` output or a live table that stores it."""
    return top_n(spend, largest_spend_first(), n)


def costliest_line(lines: DataFrame, per_day: bool = False) -> DataFrame:
    """Return the maximum line cost, overall or per day, and the lowest ``line_id`` with that cost."""
    top_line = F.min(
        when(
            col("total_cost").isNotNull(),
            struct(-col("total_cost"), "line_id", "total_cost"),
        )
    )
    keys = ["invoice_day"] if per_day else []
    # Aggregating structs requires a sort, so first reduce the lines to one row per distinct cost.
    by_cost = (
        with_total_cost(lines).select("*", invoice_day()).groupBy(*keys, "total_cost")
    )
    grouped = by_cost.agg(F.min("line_id").alias("line_id")).groupBy(*keys)
    return grouped.agg(
        top_line["total_cost"].alias("max_total_cost"),
        top_line["line_id"].alias("line_id"),
    )


def top_customers_per_day(lines: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Each day's ``n`` known customers with the largest spend."""
    ranked = top_n_per_group(
        _known_customer_daily_spend(lines),
        ["invoice_day"],
        [desc("day_cost"), "customer_id"],
        n,
    )
    return ranked.select(
        "invoice_day", "place", "customer_id", col("day_cost").alias("total_cost")
    )


def rolling_spend(lines: DataFrame) -> DataFrame:
    """Compute each customer's daily spend, rolling spend over seven calendar days, and running total.

    The windows run over daily totals, so even the busiest customer contributes only one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        unix_date("invoice_day")
    )
    return _known_customer_daily_spend(lines).select(
        "*",
        F.sum("day_cost").over(customer_window.rangeBetween(-6, 0)).alias("week_cost"),
        F.sum("day_cost").over(customer_window).alias("running_cost"),
    )


def _known_customer_daily_spend(lines: DataFrame) -> DataFrame:
    valid_lines = lines.where(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    daily_spend = valid_lines.groupBy("customer_id", invoice_day()).agg(
        cost_sum().alias("day_cost")
    )
    return daily_spend.where(col("day_cost").isNotNull())
