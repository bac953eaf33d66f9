"""Emit one alert per customer and clock hour, on the first line where their spend reaches a threshold.

A running sum over a whole customer-hour would send a hot key to a single task. To avoid this skew,
lines are split into blocks of bounded size and pre-aggregated per block. Only the few blocks in which
the threshold can be crossed have their lines sorted.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    lead,
    lit,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.functions.money import MONEY, cost_sum, exact_cost, rounded_cost
from tillstream.retail.spend import WINDOW_KEYS
from tillstream.session import cached
from tillstream.sources.result_tables import AppendTable, VersionedTable
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import LiveTable, for_each_delivery, pin_parameters

ALERT_THRESHOLD = Decimal(1000)

_HOUR_KEYS = list(WINDOW_KEYS)
_BLOCK_KEYS = [*WINDOW_KEYS, "file_date", "block"]
# Line IDs are unique, so dropping this many low bits gives blocks of at most 65,536 lines.
_BLOCK_BITS = 16

_HOUR_KEY_SCHEMA = (
    StructType().add("customer_id", "long").add("window_start", "timestamp_ntz")
)
_TOTALS_SCHEMA = (
    StructType(list(_HOUR_KEY_SCHEMA))
    .add("total_cost", MONEY)
    .add("alerted", "boolean")
)
_ALERTS_SCHEMA = (
    StructType(list(_HOUR_KEY_SCHEMA))
    .add("line_id", "long")
    .add("file_date", "date")
    .add("running_cost", MONEY)
)


def start_spend_alerts(
    lines: DataFrame,
    output_folder: str,
    threshold: Decimal = ALERT_THRESHOLD,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append each alert to ``spend_alerts`` in the micro-batch that triggers it.

    Micro-batches must arrive in ``(file_date, line_id)`` order. Later returns neither retract an alert nor
    allow a second one. Running totals are stored in the ``watched_hours`` state table.
    """
    spark = lines.sparkSession
    totals = VersionedTable(
        spark, f"{output_folder}/watched_hours", _TOTALS_SCHEMA, _HOUR_KEYS
    )
    alerts = AppendTable(
        spark, f"{output_folder}/spend_alerts", _ALERTS_SCHEMA, "spend_alerts"
    )
    pin_parameters(spark, alerts.path, threshold=threshold)

    hour_start = clock.window_start("invoice_date", clock.HOUR).alias("window_start")
    block_id = shiftright("line_id", _BLOCK_BITS).alias("block")
    priced_lines = lines.where(
        col("customer_id").isNotNull() & rounded_cost().isNotNull()
    )
    priced_lines = priced_lines.select(
        "customer_id",
        hour_start,
        "file_date",
        block_id,
        "line_id",
        "quantity",
        "unit_price",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_block_totals(batch_df, totals.read_near(batch_df))) as blocks:
            alerts.append(
                _first_threshold_crossings(batch_df, blocks, threshold), batch_id
            )
            hourly_totals = blocks.where("is_last").join(
                alerts.read_delivery(batch_id), _HOUR_KEYS, "left"
            )
            totals.upsert(
                hourly_totals.withColumn(
                    "alerted", col("alerted") | col("line_id").isNotNull()
                ),
                batch_id,
            )

    return replace(
        for_each_delivery(priced_lines, totals, write_batch, settings), table=alerts
    )


def _block_totals(lines: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Compute the hour's spend ``before`` and after (``total_cost``) each block, and an in-block upper bound (``at_most``)."""
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        cost_sum().alias("net"), cost_sum(where=rounded_cost() > 0).alias("gross")
    )
    # A stored total has a null file date, so it sorts before all blocks of its hour.
    increments = blocks.unionByName(
        stored_totals.withColumnRenamed("total_cost", "net"), allowMissingColumns=True
    )
    running_window = Window.partitionBy(_HOUR_KEYS).orderBy(
        asc_nulls_first("file_date"), "block"
    )
    running_total = F.sum("net").over(running_window)
    return increments.select(
        *_BLOCK_KEYS,
        (running_total - col("net")).alias("before"),
        running_total.alias("total_cost"),
        (running_total - col("net") + zeroifnull("gross")).alias("at_most"),
        coalesce(bool_or("alerted").over(running_window), lit(False)).alias("alerted"),
        lead("block").over(running_window).isNull().alias("is_last"),
    ).where(col("block").isNotNull())


def _first_threshold_crossings(
    lines: DataFrame, blocks: DataFrame, threshold: Decimal
) -> DataFrame:
    candidate_blocks = blocks.where(
        ~col("alerted") & (col("at_most") >= threshold)
    ).select(*_BLOCK_KEYS, "before")
    block_running_cost = F.sum(exact_cost()).over(
        Window.partitionBy(_BLOCK_KEYS).orderBy("line_id")
    )
    running_totals = lines.join(candidate_blocks, _BLOCK_KEYS).withColumn(
        "running_cost", col("before") + block_running_cost
    )
    qualifying_lines = running_totals.where(col("running_cost") >= threshold)
    first_crossings = qualifying_lines.groupBy(_HOUR_KEYS).agg(
        F.min(struct("file_date", "line_id", "running_cost")).alias("first")
    )
    return first_crossings.select(*_HOUR_KEYS, "first.*")
