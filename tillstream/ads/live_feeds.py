"""Streaming jobs that prepare and monitor the ad feeds ahead of the attribution join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillstream.ads import feeds
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.functions import clock
from tillstream.operators.aggregates import count_by
from tillstream.sources.result_tables import AppendTable
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import (
    LiveTable,
    append_to_folder,
    append_to_table,
    for_each_delivery,
    pin_parameters,
    upsert_to_table,
)

# To support chained stateful operators, Spark filters late rows with a watermark one micro-batch behind
# the one that closes windows. A query with a single stateful operator can use the same watermark for both.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start_event_split(
    events: DataFrame, output_dir: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> list[StreamingQuery]:
    """Split a numbered event stream into ``impression`` and ``click`` directories for attribution.

    The source has no arrival timestamp, so ``received_time`` is set to the event time.
    """
    streams = (IMPRESSIONS, feeds.impressions_from_events(events)), (
        CLICKS,
        feeds.clicks_from_events(events),
    )
    return [
        append_to_folder(
            df.withColumn("received_time", col(feed.time)),
            f"{output_dir}/{feed.name}",
            settings,
        )
        for feed, df in streams
    ]


def start_feed_validation(
    impressions: DataFrame,
    clicks: DataFrame,
    output_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Sort the rows of both streams by their status, and count them per hour in ``feed_status_counts``.

    On-time rows go unchanged to ``clean/impression`` and ``clean/click``, and all others, with their
    feed and status, to ``quarantine``.
    """
    streams = ((IMPRESSIONS, impressions), (CLICKS, clicks))
    impression_events, click_events = (
        feed.as_events(df.withColumn("status", feed.status())) for feed, df in streams
    )
    events = impression_events.unionByName(click_events, allowMissingColumns=True)
    keys = ["feed", "received_hour", "status"]
    events_with_hour = events.withColumn(
        "received_hour", clock.floor_time("received_time", clock.HOUR)
    )
    counts = count_by(events_with_hour, keys, "row_count")

    job = upsert_to_table(
        counts, f"{output_dir}/feed_status_counts", keys, "feed_status_counts", settings
    )
    routes = {f"clean/{feed.name}": df.where(feed.is_on_time()) for feed, df in streams}
    routes["quarantine"] = events.where(col("status") != "on_time")
    routing_queries = [
        append_to_folder(df, f"{output_dir}/{name}", settings)
        for name, df in routes.items()
    ]
    return job.along_with(*routing_queries)


def start_impression_counts(
    impressions: DataFrame,
    path: str,
    width: timedelta = 10 * clock.MINUTE,
    lateness: timedelta = IMPRESSIONS.lateness,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append each window's impression count once event time is ``lateness`` past the window end.

    Late rows are dropped if an earlier micro-batch has already closed their window.
    """
    pin_parameters(impressions.sparkSession, path, width=width)
    shifted = clock.shift_timestamps(
        impressions.select(IMPRESSIONS.time).dropna(),
        [IMPRESSIONS.time],
        clock.epoch_offset(width),
    )
    watermarked = clock.with_watermark(shifted, IMPRESSIONS.time, lateness)
    counts = watermarked.groupBy(clock.window(IMPRESSIONS.time, width)).agg(
        count("*").alias("impression_count")
    )
    windows = clock.to_timestamp_ntz(
        counts.select(*clock.window_bounds(), "impression_count")
    )
    windows = clock.shift_timestamps(
        windows, ["window_start", "window_end"], -clock.epoch_offset(width)
    )
    return append_to_table(windows, path, name, settings, conf=_SINGLE_WATERMARK_CONF)


def start_click_dedup(
    clicks: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Deduplicate on-time clicks, appending first occurrences and evicting state once no duplicate can be on time.

    ``dropDuplicates`` would shuffle all duplicates of a click to one task. An aggregation combines them before
    the shuffle, records when each click was first seen, and emits it only in that micro-batch.
    """
    on_time_clicks = CLICKS.watermarked(
        clicks.where(CLICKS.is_on_time()).select("ad_id", CLICKS.time)
    )
    # In a streaming query this is the micro-batch timestamp, which is checkpointed and so is stable across retries.
    with_batch_time = on_time_clicks.withColumn("seen", current_timestamp())
    flagged = with_batch_time.groupBy("ad_id", CLICKS.time).agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )
    new_clicks = clock.to_timestamp_ntz(
        flagged.where("is_new").select("ad_id", CLICKS.time)
    )
    table = AppendTable(clicks.sparkSession, path, new_clicks.schema, name)
    return for_each_delivery(new_clicks, table, table.append, settings, mode="update")
