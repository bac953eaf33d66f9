"""Sessionization of a purchase stream whose lines may arrive out of order.

Spark's session windows either drop late data or emit all sessions after every micro-batch. Here the
result table holds the state, and each micro-batch rewrites only the sessions it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, lit, when

from tillstream.functions import clock
from tillstream.retail.spend import SPEND_COLUMNS, spend_aggregates
from tillstream.sources.result_tables import VersionedTable
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import LiveTable, for_each_delivery, pin_parameters

SESSION_GAP = 30 * clock.MINUTE


def start_sessions(
    lines: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain each known customer's sessions. Inactivity longer than ``gap`` starts a new session."""
    pin_parameters(lines.sparkSession, path, gap=gap)
    valid_lines = lines.select(*SPEND_COLUMNS).where(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    table = VersionedTable(
        lines.sparkSession,
        path,
        _build_partial_sessions(valid_lines, gap).schema,
        ["customer_id", "first_time"],
        name,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_event_time = batch_df.agg(F.min("invoice_date")).first()[0]
        if min_event_time is None:
            return
        # Sessions that ended before this cutoff cannot be affected, and a session's end time never decreases.
        is_candidate = col("last_time") >= clock.literal(min_event_time) - lit(gap)
        changes = _session_changes(
            table.read_near(batch_df.select("customer_id"), is_candidate),
            _build_partial_sessions(batch_df, gap),
            gap,
        )
        table.upsert(changes, batch_id, delete_where=col("absorbed"))

    return for_each_delivery(valid_lines, table, upsert_batch, settings)


def _build_partial_sessions(lines: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate lines into tumbling windows of length ``gap``, which cannot contain a session boundary.

    This bounds the row count per customer by the time range, however many lines the customer has.
    """
    grouped = lines.groupBy("customer_id", clock.window("invoice_date", gap))
    time_bounds = F.min("invoice_date").alias("first_time"), F.max(
        "invoice_date"
    ).alias("last_time")
    return grouped.agg(*time_bounds, *spend_aggregates()).drop("window")


def _session_changes(
    stored: DataFrame, incoming: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that ``incoming`` creates or extends, plus superseded stored sessions flagged ``absorbed``."""
    intervals = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_time", "is_new")
    max_prior_end = F.max("last_time").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "opens", max_prior_end.isNull() | (col("first_time") > max_prior_end + lit(gap))
    )
    intervals = intervals.withColumn(
        "start", F.max(when(col("opens"), col("first_time"))).over(customer_window)
    )
    sessions = intervals.groupBy("customer_id", "start").agg(
        F.max("last_time").alias("last_time"),
        F.sum("line_count").alias("line_count"),
        F.sum("total_cost").alias("total_cost"),
        bool_or("is_new").alias("changed"),
        collect_set(when(col("opens") | ~col("is_new"), col("first_time"))).alias(
            "starts"
        ),
    )
    changed_sessions = sessions.where("changed").withColumn(
        "first_time", explode("starts")
    )
    return changed_sessions.withColumn("absorbed", col("first_time") != col("start"))
