"""Streaming jobs that join impressions and clicks and append each result row exactly once."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when
from pyspark.sql.types import StructType

from tillstream.ads import feeds
from tillstream.ads.attribution import (
    ATTRIBUTION_WINDOW,
    click_rate,
    build_attribution_join,
    with_clicked,
)
from tillstream.ads.feeds import (
    CLICKS,
    IMPRESSIONS,
    DEFAULT_ALLOWED_LATENESS,
    AllowedLateness,
    Feed,
)
from tillstream.functions import clock
from tillstream.operators.filters import time_range_filter
from tillstream.operators.interval_join import IntervalJoin, JoinType
from tillstream.operators.salting import Salts, salted_join
from tillstream.session import cached
from tillstream.sources.file_streams import read_parquet_stream, with_source_row_hash
from tillstream.sources.folders import Folder
from tillstream.sources.result_tables import AppendTable
from tillstream.streaming.marks import (
    AggregationState,
    JoinSideState,
    with_persistent_watermark,
)
from tillstream.streaming.settings import (
    CHECKPOINT_DIR,
    DEFAULT_SETTINGS,
    TRANSIENT_STATE_CONF,
    NO_STATE_ROW_TRACKING_CONF,
    StreamSettings,
)
from tillstream.streaming.sinks import (
    LiveTable,
    transform_and_append,
    append_to_table,
    for_each_delivery,
    pin_parameters,
)

AD_ATTRIBUTION = "ad_attribution"

# Impressions for one ad and time bucket are salted across this many tasks, and clicks are replicated to each.
DEFAULT_SALTS = 4
# Every click replica passes through the join state. With time buckets of this many attribution windows, only
# one in five clicks is replicated to the previous bucket. At one click per ten impressions, the join then
# processes 1.35 times the input row count.
WINDOWS_PER_TIME_BUCKET = 5
# The join on ad ID alone has no time buckets, so it relies entirely on salting to mitigate skew.
UNBUCKETED_SALTS = 2 * DEFAULT_SALTS

SaltGrid = tuple[int | Salts, int | Salts]


def plan_replay_salts(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> Salts:
    """Compute ``salts`` for replaying historical feeds, where the hot keys per time bucket are known in advance.

    Hot keys are salted as in a live stream. Clicks for other ads pass through state without salt replication.
    """
    impression_keys, click_keys = (
        df.where(feed.is_valid()).select(
            "ad_id",
            clock.slot(df, feed.time, WINDOWS_PER_TIME_BUCKET * within).alias("slot"),
        )
        for feed, df in ((IMPRESSIONS, impressions), (CLICKS, clicks))
    )
    return Salts.for_crowded_keys(
        DEFAULT_SALTS, impression_keys.union(click_keys), "ad_id", ["slot"]
    )


def plan_replay_salt_grid(impressions: DataFrame, clicks: DataFrame) -> SaltGrid:
    """Compute the salt ``grid`` for joining historical feeds on ad ID alone, where hot keys are known in advance.

    Hot keys are salted as in a live stream. Clicks for other ads are stored in state only once.
    """
    ad_ids = (
        impressions.select("ad_id")
        .union(clicks.select("ad_id"))
        .where(CLICKS.has_valid_id())
    )
    return Salts.for_crowded_keys(UNBUCKETED_SALTS, ad_ids, "ad_id"), 1


def start_attribution_job(
    spark: SparkSession,
    impressions_folder: str,
    clicks_folder: str,
    output_folder: str,
    within: timedelta = ATTRIBUTION_WINDOW,
    keep_unclicked: bool = True,
    screened: bool = True,
    allowances: AllowedLateness = DEFAULT_ALLOWED_LATENESS,
    salts: int | Salts = DEFAULT_SALTS,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Stream two Parquet directories in arrival order and append the joined rows to the ``ad_attribution`` table.

    A row stays in state only while a match can still arrive. If ``screened``, only rows within their
    feed's allowed lateness are processed, and results do not depend on micro-batch boundaries. Otherwise
    all valid rows are processed on a best-effort basis: a late row joins if its match is still in state,
    and is dropped if it is behind the watermark.
    """
    path = f"{output_folder}/{AD_ATTRIBUTION}"
    feed_configs = allowances.feeds()
    how: JoinType = "left_outer" if keep_unclicked else "inner"
    _pin_join_parameters(
        spark,
        path,
        within=within,
        how=how,
        screened=screened,
        allowances=allowances,
        salts=salts,
    )

    def read_filtered_stream(feed: Feed, folder: str) -> DataFrame:
        stream = read_parquet_stream(
            spark, folder, feed.schema, settings.files_per_delivery
        )
        if not keep_unclicked:
            stream = stream.where(CLICKS.has_valid_id())
        return stream.where(feed.is_on_time() if screened else feed.is_valid())

    streams = map(
        read_filtered_stream, feed_configs, (impressions_folder, clicks_folder)
    )
    joined = _join_streams(
        _stream_rule(spark, path, within, salts), *streams, how, allowances, path
    )
    return append_to_table(joined, path, AD_ATTRIBUTION, settings, TRANSIENT_STATE_CONF)


def start_feed_attribution(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    number: str = "event_id",
    time: str = "ts",
    within: timedelta = ATTRIBUTION_WINDOW,
    allowances: AllowedLateness = DEFAULT_ALLOWED_LATENESS,
    salts: int | Salts = DEFAULT_SALTS,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Derive both ad streams from one sequentially numbered Parquet feed and append their join to ``ad_attribution``.

    No arrival time column is required, but events must arrive in ``time`` order, within the allowed lateness.
    """
    path = f"{output_folder}/{AD_ATTRIBUTION}"
    _pin_join_parameters(
        spark,
        path,
        number=number,
        time=time,
        within=within,
        allowances=allowances,
        salts=salts,
    )
    schema = StructType().add(number, "long").add(time, "timestamp_ntz")
    events = read_parquet_stream(
        spark, feed_folder, schema, settings.files_per_delivery
    ).dropna()
    events = clock.shift_timestamps(events, [time], clock.epoch_offset())
    streams = feeds.impressions_from_events(
        events, number, time
    ), feeds.clicks_from_events(events, number, time)
    joined = _join_streams(
        _stream_rule(spark, path, within, salts),
        *streams,
        "left_outer",
        allowances,
        path,
    )
    joined = clock.shift_timestamps(
        joined, [IMPRESSIONS.time, CLICKS.time], -clock.epoch_offset()
    )
    return append_to_table(joined, path, AD_ATTRIBUTION, settings, TRANSIENT_STATE_CONF)


def start_full_accounting(
    impressions: DataFrame,
    clicks: DataFrame,
    path: str,
    within: timedelta = ATTRIBUTION_WINDOW,
    allowances: AllowedLateness = DEFAULT_ALLOWED_LATENESS,
    salts: int | Salts = DEFAULT_SALTS,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Full outer join both streams' on-time rows, setting ``outcome`` to 'matched', 'no_click' or 'no_impression'."""
    _pin_join_parameters(
        impressions.sparkSession,
        path,
        within=within,
        allowances=allowances,
        salts=salts,
    )
    interval_join = _stream_rule(impressions.sparkSession, path, within, salts)
    streams = [
        df.where(feed.is_on_time())
        for feed, df in zip(allowances.feeds(), (impressions, clicks))
    ]
    joined = _join_streams(interval_join, *streams, "full_outer", allowances, path)
    outcome = (
        when(col(CLICKS.time).isNull(), "no_click")
        .when(col(IMPRESSIONS.time).isNull(), "no_impression")
        .otherwise("matched")
    )
    return transform_and_append(
        joined,
        lambda rows: interval_join.settle(rows).withColumn("outcome", outcome),
        path,
        name,
        settings,
        TRANSIENT_STATE_CONF,
    )


def _pin_join_parameters(spark: SparkSession, path: str, **parameters: object) -> None:
    """Pin the join parameters and bucket size. Buckets are part of the state key, so resizing would orphan state."""
    pin_parameters(spark, path, limits_per_slot=WINDOWS_PER_TIME_BUCKET, **parameters)


def _stream_rule(
    spark: SparkSession, path: str, within: timedelta, salts: int | Salts
) -> IntervalJoin:
    """Build the join for the job at ``path``. Checkpoints created without key order metadata keep the ad ID first."""
    folder = Folder(spark, path)
    bucket_first = folder.first_value(
        "_slot_first.json", lambda: not folder.contains(CHECKPOINT_DIR)
    )
    ad_salts = salts if isinstance(salts, Salts) else Salts.for_every_key(salts)
    return replace(
        build_attribution_join(within, [ad_salts]),
        limits_per_slot=WINDOWS_PER_TIME_BUCKET,
        slot_first=bucket_first,
    )


def _join_streams(
    interval_join: IntervalJoin,
    impressions: DataFrame,
    clicks: DataFrame,
    how: JoinType,
    allowances: AllowedLateness,
    path: str,
) -> DataFrame:
    """Join two streams of valid rows for the job at ``path``, without ``IntervalJoin.settle`` post-processing."""

    def prepare_join_side(feed: Feed, rows: DataFrame, name: str) -> DataFrame:
        row_hash_col = f"_{name}_origin"
        projected = with_source_row_hash(rows, row_hash_col).select(
            col("ad_id").alias(feed.key), feed.time, row_hash_col
        )
        return with_persistent_watermark(
            projected, feed.time, feed.watermarked, path, JoinSideState(name)
        )

    join_inputs = map(
        prepare_join_side, allowances.feeds(), (impressions, clicks), ("left", "right")
    )
    return clock.to_timestamp_ntz(
        interval_join.unsettled(*join_inputs, how).drop("_left_origin", "_right_origin")
    )


def start_click_rate(
    impressions: DataFrame,
    clicks: DataFrame,
    path: str,
    width: timedelta = 10 * clock.MINUTE,
    within: timedelta = ATTRIBUTION_WINDOW,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append the click-through rate for each window of on-time impressions once no more clicks can arrive.

    A stream-stream join would compare every impression of a hot ad with every one of its clicks. Instead,
    a windowed aggregation buffers the relevant distinct events in state and emits them when the window closes.
    """
    pin_parameters(impressions.sparkSession, path, width=width, within=within)
    impressions, clicks = feeds.on_time(impressions, clicks)
    anchored_impressions = _with_window_anchors(
        IMPRESSIONS, impressions, width, within, path
    )
    anchored_events = anchored_impressions.unionByName(
        _with_window_anchors(CLICKS, clicks, width, within, path)
    )
    event_counts = anchored_events.groupBy(
        clock.window("anchor", width), "is_click", "ad_id", "time"
    ).agg(count("*").alias("copies"))
    windowed_events = clock.to_timestamp_ntz(
        event_counts.select(
            *clock.window_bounds(), "is_click", "ad_id", "time", "copies"
        )
    )
    return transform_and_append(
        windowed_events,
        lambda events: _compute_window_click_rates(events, within),
        path,
        name,
        settings,
        TRANSIENT_STATE_CONF,
    )


def _with_window_anchors(
    feed: Feed, rows: DataFrame, width: timedelta, within: timedelta, path: str
) -> DataFrame:
    """Explode each event with an ``anchor`` timestamp in every window it affects; clicks look back up to ``within``."""
    lookback = within if feed is CLICKS else timedelta(0)
    offsets = sorted(
        {*(width * step for step in range(lookback // width + 1)), lookback}
    )
    anchors = explode(array([col("time") - lit(offset) for offset in offsets])).alias(
        "anchor"
    )

    def apply_watermark(events: DataFrame) -> DataFrame:
        # A click can fall exactly on the attribution window boundary, and watermarks have millisecond precision.
        return clock.with_watermark(
            events.select("*", anchors),
            "anchor",
            feed.lateness + within + clock.MILLISECOND,
        )

    projected = rows.select("ad_id", col(feed.time).alias("time"))
    is_click = lit(feed is CLICKS)
    aggregation_state = AggregationState(feed.name, col("is_click") == is_click)
    return with_persistent_watermark(
        projected, "time", apply_watermark, path, aggregation_state
    ).withColumn("is_click", is_click)


def _compute_window_click_rates(events: DataFrame, within: timedelta) -> DataFrame:
    impressions = events.where(~col("is_click")).withColumnRenamed(
        "time", IMPRESSIONS.time
    )
    impressions = with_clicked(
        impressions,
        events.where("is_click").withColumnRenamed("time", CLICKS.time),
        within,
    )
    counts = impressions.groupBy("window_start", "window_end").agg(
        F.sum("copies").alias("impression_count"),
        F.sum(when(col("clicked"), col("copies")).otherwise(0)).alias("clicked_count"),
    )
    return counts.select("*", click_rate())


def start_join_on_ad_id(
    impressions: DataFrame,
    clicks: DataFrame,
    path: str,
    grid: SaltGrid = (UNBUCKETED_SALTS, 1),
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Join clicks to impressions on ad ID with no time constraint. State grows without bound.

    Each ad is salted across a ``grid`` of tasks, with impressions assigned to a grid row and clicks to a column.
    The default replicates only clicks, the smaller side; ``plan_replay_salt_grid`` limits this to hot keys.
    """
    pin_parameters(impressions.sparkSession, path, grid=grid)
    hashed_impressions, hashed_clicks = (
        with_source_row_hash(df, f"_{feed.name}")
        .where(CLICKS.has_valid_id())
        .select("ad_id", feed.time, f"_{feed.name}")
        for feed, df in ((IMPRESSIONS, impressions), (CLICKS, clicks))
    )
    salts = (
        side_salts if isinstance(side_salts, Salts) else Salts.for_every_key(side_salts)
        for side_salts in grid
    )
    pairs = salted_join(hashed_impressions, hashed_clicks, "ad_id", *salts)
    return append_to_table(
        pairs.select("ad_id", IMPRESSIONS.time, CLICKS.time),
        path,
        name,
        settings,
        NO_STATE_ROW_TRACKING_CONF,
    )


def start_click_enrichment(
    clicks: DataFrame,
    stored_impressions: DataFrame,
    path: str,
    within: timedelta = ATTRIBUTION_WINDOW,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append streaming clicks, including late ones, enriched with the page and device of their stored impressions.

    Unmatched clicks get null impression columns. A plain stream-static join would scan the full history for
    every micro-batch; here each micro-batch scans only the time ranges its clicks can match, and only once.
    """
    pin_parameters(clicks.sparkSession, path, within=within)
    clicks = clicks.where(CLICKS.has_valid_id()).select("ad_id", CLICKS.time)
    enrichment_cols = [IMPRESSIONS.time, "page_path", "device"]
    impressions = stored_impressions.where(CLICKS.has_valid_id()).select(
        col("ad_id").alias(IMPRESSIONS.key), *enrichment_cols
    )
    table = AppendTable(
        clicks.sparkSession,
        path,
        StructType([*clicks.schema, *impressions.select(enrichment_cols).schema]),
        name,
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        batch_clicks = CLICKS.join_side(rows)
        with cached(rows), cached(
            impressions.where(
                time_range_filter(IMPRESSIONS.time, rows, CLICKS.time, within)
            )
        ) as candidate_impressions:
            interval_join = build_attribution_join(within).salted_for(
                candidate_impressions, batch_clicks
            )
            with cached(
                interval_join.unsettled(
                    candidate_impressions, batch_clicks, "right_outer"
                )
            ) as joined:
                # Materialize the cache first so that each consumer does not recompute the join.
                joined.select().write.format("noop").mode("append").save()
                table.append(
                    interval_join.settle(joined, measured=True).withColumnRenamed(
                        CLICKS.key, "ad_id"
                    ),
                    batch_id,
                )

    return for_each_delivery(clicks, table, write_batch, settings)
