"""As-of joins: find the latest event per key at or before a timestamp, with unbounded lookback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillstream.functions import clock
from tillstream.operators.joins import join_summary
from tillstream.operators.running import with_running_aggregates
from tillstream.sources.folders import materialize


def asof_lookup(
    lookups: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: timedelta,
) -> DataFrame:
    """Enrich each lookup row with a summary of the events with the same keys at or before its ``time_col``.

    Adds ``event_count`` and ``latest``, a struct of the latest event's timestamp and payload columns, with
    ties broken by the greatest payload. Lookups and events are unioned into one timeline per key, which avoids
    a range join and limits a task's rows per key to the distinct timestamps in one ``block_size`` interval.
    ``lookups`` should therefore be deduplicated; use ``asof_join`` for arbitrary rows.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    matched_events = join_summary(
        events.where(col(time_col).isNotNull()),
        lookups.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    events_by_time = (
        matched_events.groupBy(struct(*keys, time_col).alias("_instant"))
        .agg(
            count("*").alias("_events"),
            *([F.max(struct(payload_cols)).alias("_details")] if payload_cols else []),
        )
        .select("_instant.*", "_events", *[f"_details.{name}" for name in payload_cols])
        .select(
            *keys, time_col, "_events", struct(time_col, *payload_cols).alias("_event")
        )
    )
    # Materialize the timeline because the running aggregates read it twice.
    timeline = materialize(
        lookups.unionByName(events_by_time, allowMissingColumns=True), "timeline"
    )
    is_lookup = col("_events").isNull()
    running_df = with_running_aggregates(
        timeline,
        keys,
        order=[time_col, is_lookup],
        block=clock.slot(timeline, time_col, block_size),
        sums={"event_count": "_events"},
        maxima={"latest": "_event"},
    )
    return (
        running_df.where(is_lookup)
        .select(*lookups.columns, "latest", "event_count")
        .fillna({"event_count": 0})
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: timedelta,
) -> DataFrame:
    """Add the ``latest`` struct from ``asof_lookup`` to every row. A null key or timestamp matches no event."""
    lookups = df.select(*keys, time_col).dropna().distinct()
    latest_events = asof_lookup(lookups, events, keys, time_col, block_size).drop(
        "event_count"
    )
    return df.join(latest_events, [*keys, time_col], "left")
