"""Ad streaming jobs, run over the stored feeds replayed in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillstream.ads import live_attribution, live_feeds
from tillstream.ads.calibration import calibrate_allowed_lateness
from tillstream.ads.feeds import CLICKS, IMPRESSIONS, union_feeds, clicks_from_events
from tillstream.functions import clock
from tillstream.operators.salting import Salts
from tillstream.plans.ads import (
    BOTH_FEEDS_SQL,
    MATCHES_SQL,
    ON_TIME_CLICKS_SQL,
    ON_TIME_IMPRESSIONS_SQL,
    PAIR_COLUMNS_SQL,
)
from tillstream.sources import tables
from tillstream.sources.folders import create_scratch_folder
from tillstream.streaming.replay import Replay, assign_batches_by_span
from tillstream.streaming.sinks import LiveTable

# Maximum range of arrival times covered by one replay batch.
DELIVERY_SPAN = 6 * clock.HOUR

_ID_AND_TIME_COLUMNS = ("ad_id", IMPRESSIONS.time, CLICKS.time, "received_time")

# The final global watermark of the two streams; null if either feed has no on-time rows.
_FINAL_WATERMARK_SQL = f"""(
    SELECT CASE WHEN count(mark) = 2 THEN date_trunc('millisecond', min(mark)) END FROM (
        SELECT max(impression_time) - INTERVAL 10 SECONDS AS mark FROM {ON_TIME_IMPRESSIONS_SQL}
        UNION ALL SELECT max(click_time) - INTERVAL 20 SECONDS FROM {ON_TIME_CLICKS_SQL}))"""
_FINALIZED_UNTIL_SQL = f"{_FINAL_WATERMARK_SQL} - INTERVAL 60001 MILLISECONDS"


def replay_feeds(
    spark: SparkSession,
    data_dir: str,
    span: timedelta,
    columns: Sequence[str] = _ID_AND_TIME_COLUMNS,
) -> Replay:
    """Prepare a replay of ``impressions`` and ``clicks``, batched on the same arrival-time boundaries."""
    return _replay_aligned_feeds(*tables.read_ad_feeds(spark, data_dir), span, columns)


def _replay_aligned_feeds(
    impressions: DataFrame, clicks: DataFrame, span: timedelta, columns: Sequence[str]
) -> Replay:
    batch_id = assign_batches_by_span(
        union_feeds(impressions, clicks), "received_time", span
    )
    return Replay(impressions.sparkSession).prepare(
        batch_id, columns, impressions=impressions, clicks=clicks
    )


def _feed_salts(spark: SparkSession, data_dir: str) -> Salts:
    """Return the ``salts`` for joining a replay of the stored feeds, or any subset of them."""
    return live_attribution.plan_replay_salts(*tables.read_ad_feeds(spark, data_dir))


def start_attribution(replay: Replay, output: str, **options: Any) -> LiveTable:
    """Start the attribution job on the input directories of ``replay_feeds``, forwarding ``options``."""
    input_dirs = replay.inbox("impressions"), replay.inbox("clicks")
    return live_attribution.start_attribution_job(
        replay.spark, *input_dirs, output, settings=replay.settings, **options
    )


def _run_attribution(replay: Replay, **options: Any) -> DataFrame:
    return replay.finish(
        start_attribution(
            replay, create_scratch_folder(replay.spark, "attribution"), **options
        )
    )


def _streams(replay: Replay) -> tuple[DataFrame, DataFrame]:
    return replay.stream("impressions"), replay.stream("clicks")


def _replay_clicks(spark: SparkSession, data_dir: str, span: timedelta) -> Replay:
    clicks = tables.read_ad_clicks(spark, data_dir)
    return Replay(spark).prepare(
        assign_batches_by_span(clicks, "received_time", span),
        clicks.columns,
        clicks=clicks,
    )


DERIVED_FEEDS_SQL = """
    SELECT 'impression' AS feed, event_id AS ad_id, ts AS event_time FROM events
    UNION ALL SELECT 'click', event_id - 50, ts FROM events WHERE event_id % 10 = 0 AND event_id > 50"""


def event_feed_to_ad_streams(
    spark: SparkSession, data_dir: str, span: timedelta = 10 * clock.DAY
) -> DataFrame:
    """Derive the impression and click feeds by streaming the numbered event log."""
    events = tables.read_events(spark, data_dir)
    output = create_scratch_folder(spark, "derived-feeds")
    replay = Replay(spark).prepare(
        assign_batches_by_span(events, "ts", span), ["event_id", "ts"], events=events
    )
    replay.play(
        live_feeds.start_event_split(replay.stream("events"), output, replay.settings)
    )
    impressions, clicks = (
        spark.read.schema(feed.schema)
        .parquet(f"{output}/{feed.name}")
        .select(lit(feed.name), "ad_id", feed.time)
        for feed in (IMPRESSIONS, CLICKS)
    )
    return impressions.union(clicks).toDF("feed", "ad_id", "event_time")


STREAMED_ATTRIBUTION_SQL = f"""
    SELECT {PAIR_COLUMNS_SQL} FROM {ON_TIME_IMPRESSIONS_SQL} i LEFT JOIN {ON_TIME_CLICKS_SQL} c ON {MATCHES_SQL}
    WHERE click_time IS NOT NULL OR impression_time <= {_FINALIZED_UNTIL_SQL}"""


def ad_attribution_stream(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Left join on-time impressions to clicks, emitting unclicked ones once the watermark rules out a match."""
    return _run_attribution(
        replay_feeds(spark, data_dir, span), salts=_feed_salts(spark, data_dir)
    )


STREAMED_PAIRS_SQL = f"""
    SELECT {PAIR_COLUMNS_SQL} FROM {ON_TIME_IMPRESSIONS_SQL} i JOIN {ON_TIME_CLICKS_SQL} c ON {MATCHES_SQL}"""


def stream_attribution_inner(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Inner join each on-time click to the impressions of the same ad in the preceding minute."""
    return _run_attribution(
        replay_feeds(spark, data_dir, span),
        keep_unclicked=False,
        salts=_feed_salts(spark, data_dir),
    )


def ad_attribution_best_effort(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Run attribution without pre-filtering late rows, which can match if the other row is still in state."""
    return _run_attribution(
        replay_feeds(spark, data_dir, span),
        screened=False,
        salts=_feed_salts(spark, data_dir),
    )


def _calibrated_sql(
    feed: str, valid_predicate: str, default_lateness_seconds: int
) -> str:
    """Build the ``{feed}s`` CTE: rows received from March on, within the lateness calibrated on earlier rows."""
    return f"""
        {feed}_lags AS (
            SELECT *, epoch_us(received_time) - epoch_us({feed}_time) AS lag
            FROM ad_{feed}s WHERE {valid_predicate} AND lag >= 0),
        {feed}_ranks AS (
            SELECT lag, 100 * row_number() OVER (ORDER BY lag) >= 99 * count(*) OVER () AS covers
            FROM {feed}_lags WHERE received_time < DATE '2024-03-01'),
        {feed}s AS (
            SELECT * FROM (
                SELECT *, (SELECT coalesce(min((lag + 999999) // 1000000), {default_lateness_seconds})
                           FROM {feed}_ranks WHERE covers) AS allowance FROM {feed}_lags)
            WHERE received_time >= DATE '2024-03-01' AND lag <= 1000000 * allowance)"""


CALIBRATED_ATTRIBUTION_SQL = f"""
    WITH {_calibrated_sql("impression", "ad_id IS NOT NULL", 10)}, {_calibrated_sql("click", "ad_id > 0", 20)},
    marks AS (
        SELECT max(impression_time - to_seconds(allowance)) AS mark FROM impressions
        UNION ALL SELECT max(click_time - to_seconds(allowance)) FROM clicks)
    SELECT {PAIR_COLUMNS_SQL}, i.allowance AS impression_allowance,
           (SELECT max(allowance) FROM clicks) AS click_allowance
    FROM impressions i LEFT JOIN clicks c ON {MATCHES_SQL}
    WHERE click_time IS NOT NULL OR impression_time + INTERVAL 60001 MILLISECONDS <= (
        SELECT CASE WHEN count(mark) = 2 THEN date_trunc('millisecond', min(mark)) END FROM marks)"""


def attribution_calibrated_lateness(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 1),
    span: timedelta = DELIVERY_SPAN / 2,
) -> DataFrame:
    """Run streaming attribution from ``start``, with allowed lateness set to the p99 delay of earlier rows."""
    stored_feeds = tables.read_ad_feeds(spark, data_dir)
    is_history = col("received_time") < clock.literal(start)
    allowed_lateness = calibrate_allowed_lateness(
        *(df.where(is_history) for df in stored_feeds)
    )
    replay = _replay_aligned_feeds(
        *(df.where(~is_history) for df in stored_feeds), span, _ID_AND_TIME_COLUMNS
    )
    lateness_seconds = [
        lit(feed.lateness // clock.SECOND).cast("long")
        for feed in allowed_lateness.feeds()
    ]
    attribution_df = _run_attribution(
        replay, allowances=allowed_lateness, salts=_feed_salts(spark, data_dir)
    )
    return attribution_df.withColumns(
        dict(zip(("impression_allowance", "click_allowance"), lateness_seconds))
    )


SINGLE_FEED_ATTRIBUTION_SQL = f"""
    WITH ad_impressions AS (SELECT ad_id, impression_time, impression_time AS received_time FROM main.ad_impressions),
    ad_clicks AS (
        SELECT i.ad_id - 50 AS ad_id, impression_time AS click_time, received_time
        FROM ad_impressions i WHERE i.ad_id > 50 AND i.ad_id % 10 = 0)
    {STREAMED_ATTRIBUTION_SQL}"""


def single_feed_to_attribution(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Run streaming attribution on impressions and clicks derived from a single numbered feed."""
    columns = ["ad_id", IMPRESSIONS.time]
    feed = tables.read_ad_impressions(spark, data_dir).dropna(subset=columns)
    replay = Replay(spark).prepare(
        assign_batches_by_span(feed, IMPRESSIONS.time, span), columns, feed=feed
    )
    folders = replay.inbox("feed"), create_scratch_folder(spark, "attribution")
    salts = live_attribution.plan_replay_salts(feed, clicks_from_events(feed, *columns))
    job = live_attribution.start_feed_attribution(
        spark, *folders, *columns, salts=salts, settings=replay.settings
    )
    return replay.finish(job)


RESTARTED_ATTRIBUTION_SQL = f"""
    WITH first_run AS (
        WITH ad_impressions AS (FROM main.ad_impressions WHERE received_time < DATE '2024-03-01'),
             ad_clicks AS (FROM main.ad_clicks WHERE received_time < DATE '2024-03-01')
        {STREAMED_ATTRIBUTION_SQL})
    SELECT *, 1 AS run_no FROM first_run
    UNION ALL SELECT *, 2 FROM ({STREAMED_ATTRIBUTION_SQL} EXCEPT ALL FROM first_run)"""


def ad_attribution_restart(
    spark: SparkSession, data_dir: str, stop_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Stop streaming attribution at ``stop_before`` and restart it, tagging each row with the run that wrote it."""
    impressions, clicks = tables.read_ad_feeds(spark, data_dir)
    replay = Replay(spark)
    output = create_scratch_folder(spark, "attribution")
    in_first_run = col("received_time") < clock.literal(stop_before)
    batch_id = assign_batches_by_span(
        union_feeds(impressions, clicks), "received_time", DELIVERY_SPAN
    )
    salts = _feed_salts(spark, data_dir)

    def run_job() -> DataFrame:
        job = start_attribution(replay, output, salts=salts)
        replay.finish(job)
        return job.table.read_deliveries()

    replay.prepare(
        batch_id,
        _ID_AND_TIME_COLUMNS,
        impressions=impressions.where(in_first_run),
        clicks=clicks.where(in_first_run),
    )
    first_run_last_batch = run_job().agg(F.max("delivery")).first()[0]
    replay.prepare(
        batch_id,
        _ID_AND_TIME_COLUMNS,
        impressions=impressions.where(~in_first_run),
        clicks=clicks.where(~in_first_run),
    )
    run_job()
    after_idle_run = run_job()
    run_no = when(col("delivery") <= lit(first_run_last_batch), 1).otherwise(2)
    return after_idle_run.withColumn("run_no", run_no).drop("delivery")


FULL_ACCOUNTING_SQL = f"""
    SELECT {PAIR_COLUMNS_SQL},
           CASE WHEN click_time IS NULL THEN 'no_click' WHEN impression_time IS NULL THEN 'no_impression'
                ELSE 'matched' END AS outcome
    FROM {ON_TIME_IMPRESSIONS_SQL} i FULL JOIN {ON_TIME_CLICKS_SQL} c ON {MATCHES_SQL}
    WHERE outcome = 'matched' OR impression_time <= {_FINALIZED_UNTIL_SQL}
       OR click_time <= {_FINAL_WATERMARK_SQL} - INTERVAL 1 MILLISECOND"""


def stream_attribution_full_outer(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Full outer join the two streams, returning matched pairs, unmatched impressions and unmatched clicks."""
    replay = replay_feeds(spark, data_dir, span)
    path = create_scratch_folder(spark, "accounting")
    job = live_attribution.start_full_accounting(
        *_streams(replay),
        path,
        salts=_feed_salts(spark, data_dir),
        name="ad_outcomes",
        settings=replay.settings,
    )
    return replay.finish(job)


WINDOW_CLICK_RATE_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTES, impression_time) AS window_start,
           window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS impression_count,
           count(*) FILTER (clicked) AS clicked_count, clicked_count / impression_count AS click_rate
    FROM (SELECT *, EXISTS (FROM {ON_TIME_CLICKS_SQL} c WHERE {MATCHES_SQL}) AS clicked
          FROM {ON_TIME_IMPRESSIONS_SQL} i)
    GROUP BY 1 HAVING window_end <= {_FINALIZED_UNTIL_SQL}"""


def stream_click_rate_per_window(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Compute the click-through rate for each finalized ten-minute window."""
    replay = replay_feeds(spark, data_dir, span)
    path = create_scratch_folder(spark, "click-rate")
    job = live_attribution.start_click_rate(
        *_streams(replay), path, name="click_rate", settings=replay.settings
    )
    return replay.finish(job)


SAME_AD_PAIRS_SQL = """
    SELECT ad_id, impression_time, click_time FROM ad_impressions JOIN ad_clicks USING (ad_id) WHERE ad_id > 0"""


def stream_join_on_ad_id(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Join the click and impression streams on ``ad_id`` with no time constraint."""
    replay = replay_feeds(spark, data_dir, span)
    path = create_scratch_folder(spark, "ad-pairs")
    salt_grid = live_attribution.plan_replay_salt_grid(
        *tables.read_ad_feeds(spark, data_dir)
    )
    job = live_attribution.start_join_on_ad_id(
        *_streams(replay), path, salt_grid, name="ad_pairs", settings=replay.settings
    )
    return replay.finish(job)


DESCRIBED_CLICKS_SQL = f"""
    SELECT c.ad_id, click_time, impression_time, page_path, device
    FROM ad_clicks c LEFT JOIN ad_impressions i ON {MATCHES_SQL} WHERE c.ad_id > 0"""


def stream_clicks_to_stored_impressions(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Enrich clicks with the page and device of their impressions using a stream-static join."""
    replay = _replay_clicks(spark, data_dir, span)
    path = create_scratch_folder(spark, "described-clicks")
    join_inputs = replay.stream("clicks"), tables.read_ad_impressions(spark, data_dir)
    job = live_attribution.start_click_enrichment(
        *join_inputs, path, name="described_clicks", settings=replay.settings
    )
    return replay.finish(job)


FEED_STATUS_COUNTS_SQL = f"""
    SELECT feed, date_trunc('hour', received_time) AS received_hour,
           CASE WHEN ad_id IS NULL OR event_time IS NULL OR (feed = 'click' AND ad_id <= 0) THEN 'invalid'
                WHEN received_time < event_time THEN 'ahead'
                WHEN received_time > event_time + to_seconds(if(feed = 'click', 20, 10)) THEN 'late'
                ELSE 'on_time' END AS status,
           count(*) AS row_count
    FROM {BOTH_FEEDS_SQL} GROUP BY ALL"""


def stream_ad_feed_validation(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Validate both streams and return hourly counts of on-time, late, early and invalid rows."""
    replay = replay_feeds(
        spark, data_dir, span, [*IMPRESSIONS.schema.names, *CLICKS.schema.names]
    )
    job = live_feeds.start_feed_validation(
        *_streams(replay), create_scratch_folder(spark, "screening"), replay.settings
    )
    return replay.finish(job)


CLOSED_IMPRESSION_WINDOWS_SQL = """
    WITH timed AS (
        SELECT impression_time, date_trunc('hour', received_time) AS delivery,
               time_bucket(INTERVAL 10 MINUTES, impression_time) AS window_start,
               window_start + INTERVAL 10 MINUTES AS window_end
        FROM ad_impressions WHERE impression_time IS NOT NULL),
    marks AS (SELECT delivery, max(impression_time) - INTERVAL 10 SECONDS AS mark FROM timed GROUP BY delivery)
    SELECT window_start, window_end, count(*) AS impression_count FROM timed
    WHERE window_end <= (SELECT max(mark) FROM marks)
      AND NOT EXISTS (FROM marks WHERE marks.delivery < timed.delivery AND mark >= window_end)
    GROUP BY ALL"""


def stream_impressions_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per closed ten-minute window, replaying the stream in hourly batches."""
    impressions = tables.read_ad_impressions(spark, data_dir)
    path = create_scratch_folder(spark, "impression-counts")
    received_hour = clock.slot(impressions, "received_time", clock.HOUR)
    replay = Replay(spark).prepare(
        received_hour, [IMPRESSIONS.time], impressions=impressions
    )
    stream = replay.stream("impressions")
    job = live_feeds.start_impression_counts(
        stream, path, name="impression_counts", settings=replay.settings
    )
    return replay.finish(job)


DISTINCT_CLICKS_SQL = f"SELECT DISTINCT ad_id, click_time FROM {ON_TIME_CLICKS_SQL}"


def stream_click_dedup(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Deduplicate the on-time clicks, dropping redelivered records."""
    replay = _replay_clicks(spark, data_dir, span)
    path = create_scratch_folder(spark, "distinct-clicks")
    job = live_feeds.start_click_dedup(
        replay.stream("clicks"), path, "distinct_clicks", replay.settings
    )
    return replay.finish(job)
