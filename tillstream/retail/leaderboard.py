"""Daily leaderboard snapshots of the highest hourly customer spend, as of each day's file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, explode, lead, lit
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.functions.money import MONEY, cost_sum
from tillstream.operators.joins import join_null_safe
from tillstream.operators.ranking import top_n_per_group
from tillstream.retail.spend import (
    LEADERBOARD_SIZE,
    SPEND_COLUMNS,
    WINDOW_KEYS,
    largest_spend_first,
)
from tillstream.session import cached
from tillstream.sources.result_tables import VersionedTable
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import LiveTable, for_each_delivery, pin_parameters

_TOTALS_SCHEMA = (
    StructType()
    .add("customer_id", "long")
    .add("window_start", "timestamp_ntz")
    .add("total_cost", MONEY)
)
_LEADERBOARD_SCHEMA = StructType(
    [*StructType().add("file_date", "date").add("place", "integer"), *_TOTALS_SCHEMA]
)


def start_leaderboard(
    lines: DataFrame,
    output_folder: str,
    size: int = LEADERBOARD_SIZE,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain ``hourly_totals`` and add one snapshot per daily file to ``leaderboard``.

    Lines must arrive in ``file_date`` order. A micro-batch may span any number of days. If it ends
    partway through a day, the next micro-batch completes that day's snapshot.
    """
    spark = lines.sparkSession
    totals_table = VersionedTable(
        spark,
        f"{output_folder}/hourly_totals",
        _TOTALS_SCHEMA,
        WINDOW_KEYS,
        "hourly_totals",
    )
    leaderboard_table = VersionedTable(
        spark,
        f"{output_folder}/leaderboard",
        _LEADERBOARD_SCHEMA,
        ["file_date", "place"],
        "leaderboard",
    )
    pin_parameters(spark, leaderboard_table.path, size=size)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_dates = [
            row.file_date for row in batch_df.select("file_date").distinct().collect()
        ]
        if not file_dates:
            return
        with cached(_spend_per_file(batch_df)) as deltas:
            # On a retry, this batch's snapshots may already exist and must not be mistaken for earlier days' snapshots.
            stored_totals = (
                totals_table.read_near(deltas)
                if leaderboard_table.has(batch_id)
                else _candidate_totals(totals_table, leaderboard_table, deltas, size)
            )
            with cached(_build_totals_history(stored_totals, deltas)) as history:
                leaderboard_table.upsert(
                    _build_leaderboards(history, file_dates, size), batch_id
                )
                totals_table.upsert(
                    history.where(col("since").isNotNull() & col("until").isNull()),
                    batch_id,
                )

    job = for_each_delivery(
        lines.select("file_date", *SPEND_COLUMNS), totals_table, upsert_batch, settings
    )
    return replace(job, table=leaderboard_table)


def _spend_per_file(lines: DataFrame) -> DataFrame:
    hour = clock.window_start("invoice_date", clock.HOUR).alias("window_start")
    return lines.groupBy("file_date", "customer_id", hour).agg(
        cost_sum().alias("total_cost")
    )


def _candidate_totals(
    totals_table: VersionedTable,
    leaderboard_table: VersionedTable,
    deltas: DataFrame,
    size: int,
) -> DataFrame:
    """Return a superset of the stored totals that ``deltas`` changes or that could rank, possibly with duplicates.

    An unchanged total can only overtake an entry in the latest snapshot if returns reduce that entry.
    Only then is a full table scan needed, to find the highest totals the micro-batch does not change.
    """
    latest_snapshot = (
        leaderboard_table.read().orderBy(desc("file_date"), "place").limit(size)
    )
    is_latest_date = (
        col("file_date") == latest_snapshot.agg(F.max("file_date")).scalar()
    )
    latest_snapshot = latest_snapshot.where(is_latest_date).select(_TOTALS_SCHEMA.names)
    if join_null_safe(
        deltas.where(col("total_cost") < 0), latest_snapshot, WINDOW_KEYS, "left_semi"
    ).isEmpty():
        candidates = latest_snapshot
    else:
        unchanged_totals = join_null_safe(
            totals_table.read(), deltas, WINDOW_KEYS, "left_anti"
        )
        candidates = unchanged_totals.orderBy(largest_spend_first()).limit(size)
    return totals_table.read_near(deltas).unionByName(candidates)


def _build_totals_history(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return every version of each total, valid from file date ``since`` (inclusive) to ``until`` (exclusive).

    ``since`` is null for a version that predates this micro-batch, and ``until`` is null for the current one.
    """
    increments = (
        deltas.unionByName(stored_totals, allowMissingColumns=True)
        .repartition(*WINDOW_KEYS)
        .distinct()
    )
    history_window = Window.partitionBy(*WINDOW_KEYS).orderBy(
        asc_nulls_first("file_date")
    )
    return increments.select(
        *WINDOW_KEYS,
        F.sum("total_cost").over(history_window).alias("total_cost"),
        col("file_date").alias("since"),
        lead("file_date").over(history_window).alias("until"),
    )


def _build_leaderboards(
    history: DataFrame, file_dates: Sequence[date], size: int
) -> DataFrame:
    """Build all daily snapshots in one pass, since only the top ``size`` totals per validity interval can rank."""
    candidates = top_n_per_group(
        history, ["since", "until"], largest_spend_first(), size
    )
    day = col("file_date")
    is_effective = (col("since").isNull() | (col("since") <= day)) & (
        col("until").isNull() | (day < col("until"))
    )
    daily_candidates = candidates.withColumn(
        "file_date", explode(lit(list(file_dates)))
    ).where(is_effective)
    return top_n_per_group(
        daily_candidates, ["file_date"], largest_spend_first(), size
    ).select(_LEADERBOARD_SCHEMA.names)
