"""Streaming jobs that maintain purchase aggregates in result tables.

All except ``start_closed_hours`` accept arbitrarily late data, so they set no watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, try_sum

from tillstream.functions import clock
from tillstream.operators.aggregates import last_by
from tillstream.retail import estimates
from tillstream.retail.csv_load import (
    QUARANTINE,
    SHOP_LAYOUT,
    CsvLayout,
    for_each_parsed_delivery,
)
from tillstream.retail.spend import (
    SPEND_COLUMNS,
    WINDOW_KEYS,
    daily_takings,
    spend_per_window,
    spend_aggregates,
)
from tillstream.sources.file_streams import create_stream_reader
from tillstream.sources.result_tables import VersionedTable, write_result_table
from tillstream.sources.schemas import INVOICE_LINE, create_empty_df, require_columns
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import (
    LiveTable,
    append_to_folder,
    append_to_table,
    for_each_delivery,
    pin_parameters,
    overwrite_table,
    upsert_to_table,
)

PURCHASE_STREAM = "purchase_stream"


def start_purchase_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    width: timedelta = clock.HOUR,
    settings: StreamSettings = DEFAULT_SETTINGS,
    layout: CsvLayout = SHOP_LAYOUT,
) -> LiveTable:
    """Stream a folder of daily CSV files and maintain spend per customer and window in ``purchase_stream``.

    Lines that the batch load would reject go to ``purchase_stream_quarantine``. The result table is the
    only state: each micro-batch adds its totals to the stored totals of the affected days.
    """
    path = f"{output_folder}/{PURCHASE_STREAM}"
    pin_parameters(spark, path, width=width)
    schema = spend_per_window(create_empty_df(spark, INVOICE_LINE), width).schema
    table = VersionedTable(spark, path, schema, WINDOW_KEYS, PURCHASE_STREAM)
    merge_aggregates = {"window_end": F.max, "line_count": F.sum, "total_cost": try_sum}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(spend_per_window(batch_df, width), batch_id, merge_aggregates)

    lines = layout.lines(
        create_stream_reader(spark, settings.files_per_delivery), input_folder
    )
    return for_each_parsed_delivery(
        lines, layout.parse, f"{path}_{QUARANTINE}", table, merge_batch, settings
    )


def start_spend_totals(
    lines: DataFrame,
    path: str,
    width: timedelta = clock.HOUR,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain line count and spend per customer and window from any stream of invoice lines."""
    pin_parameters(lines.sparkSession, path, width=width)
    return upsert_to_table(
        spend_per_window(lines, width), path, WINDOW_KEYS, name, settings
    )


def publish_spend_totals(
    source: DataFrame,
    width: timedelta,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write spend per customer and window from a batch or streaming source, and return the stored rows."""
    require_columns(source, SPEND_COLUMNS)
    if source.isStreaming:
        return start_spend_totals(source, path, width, name, settings).finish()
    return write_result_table(spend_per_window(source, width), path, name)


def start_daily_takings(
    lines: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain daily revenue. The table has only one row per day, so each micro-batch overwrites it."""
    return overwrite_table(daily_takings(lines), path, name, settings)


def start_closed_hours(
    lines: DataFrame,
    output_folder: str,
    days_late: int = 1,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append finalized hourly customer totals to ``closed_hours``, using a watermark to keep state bounded.

    Files must arrive in date order. A line is accepted if its file is dated 0 to ``days_late`` days after
    the sale; all others go to the ``overdue_lines`` folder. An accepted line therefore lags the latest
    event time by less than ``days_late + 1`` days, so windows older than that are final.
    """
    path = f"{output_folder}/closed_hours"
    pin_parameters(lines.sparkSession, path, days_late=days_late)
    delay_days = datediff("file_date", clock.day_of("invoice_date"))
    is_on_time = coalesce(delay_days.between(0, days_late), lit(False))
    on_time_lines = clock.with_watermark(
        lines.where(is_on_time), "invoice_date", (days_late + 1) * clock.DAY
    )
    hourly_spend = clock.to_timestamp_ntz(spend_per_window(on_time_lines, clock.HOUR))
    job = append_to_table(hourly_spend, path, "closed_hours", settings)
    return job.along_with(
        append_to_folder(
            lines.where(~is_on_time), f"{output_folder}/overdue_lines", settings
        )
    )


def start_customer_totals(
    lines: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain each known customer's line count, spend and latest invoice (by event time, not arrival time)."""
    customer_totals = (
        lines.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *spend_aggregates(),
            F.max("invoice_date").alias("last_time"),
            last_by("invoice_no", ["invoice_date", "line_id"]).alias("last_invoice_no"),
        )
    )
    return upsert_to_table(customer_totals, path, ["customer_id"], name, settings)


def sliding_revenue(
    lines: DataFrame,
    width: timedelta = clock.HOUR,
    slide: timedelta = 10 * clock.MINUTE,
) -> DataFrame:
    """Aggregate line count and revenue over sliding windows of ``width`` that start every ``slide``.

    Lines are pre-aggregated per ``slide``, so only the partial sums are replicated across overlapping windows.
    """
    if width % slide:
        raise ValueError(f"the width {width} must be a multiple of the slide {slide}")
    panes = lines.groupBy(clock.window_start("invoice_date", slide).alias("pane")).agg(
        *spend_aggregates()
    )
    windows = panes.groupBy(clock.window("pane", width, slide)).agg(
        F.sum("line_count").alias("line_count"),
        try_sum("total_cost").alias("total_cost"),
    )
    return windows.select(*clock.window_bounds(), "line_count", "total_cost")


def start_sliding_revenue(
    lines: DataFrame,
    path: str,
    width: timedelta = clock.HOUR,
    slide: timedelta = 10 * clock.MINUTE,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain ``sliding_revenue`` incrementally by merging each micro-batch's totals into the stored windows."""
    schema = sliding_revenue(lines, width, slide).schema
    pin_parameters(lines.sparkSession, path, width=width, slide=slide)
    table = VersionedTable(
        lines.sparkSession, path, schema, ["window_start", "window_end"], name
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            sliding_revenue(batch_df, width, slide),
            batch_id,
            {"line_count": F.sum, "total_cost": try_sum},
        )

    return for_each_delivery(
        lines.select("invoice_date", "quantity", "unit_price"),
        table,
        merge_batch,
        settings,
    )


def start_daily_distinct(
    lines: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain approximate daily distinct counts of customers, invoices and products, using three sketches per day."""
    return upsert_to_table(
        estimates.daily_distinct_estimates(lines), path, ["invoice_day"], name, settings
    )


def start_best_sellers(
    lines: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain weekly best sellers. State is one sketch per week, regardless of product cardinality."""
    return upsert_to_table(
        estimates.weekly_best_sellers(lines), path, ["week_start"], name, settings
    )
