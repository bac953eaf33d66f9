"""Batch queries over the stored ad feeds and the event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.ads import attribution, diagnostics, feeds
from tillstream.ads.completeness import feed_completeness
from tillstream.ads.late_merge import AttributionTable
from tillstream.functions import clock
from tillstream.sources.folders import create_scratch_folder
from tillstream.sources.tables import read_ad_feeds, read_events

# The SQL in this module aliases impressions as i and clicks as c.
MATCHES_SQL = "c.ad_id = i.ad_id AND click_time BETWEEN impression_time AND impression_time + INTERVAL 60 SECONDS"
PAIR_COLUMNS_SQL = (
    "i.ad_id AS impression_ad_id, impression_time, c.ad_id AS click_ad_id, click_time"
)
ON_TIME_IMPRESSIONS_SQL = """(
    FROM ad_impressions
    WHERE ad_id IS NOT NULL AND received_time BETWEEN impression_time AND impression_time + INTERVAL 10 SECONDS)"""
ON_TIME_CLICKS_SQL = """(
    FROM ad_clicks WHERE ad_id > 0 AND received_time BETWEEN click_time AND click_time + INTERVAL 20 SECONDS)"""
BOTH_FEEDS_SQL = """(
    SELECT 'impression' AS feed, ad_id, impression_time AS event_time, received_time FROM ad_impressions
    UNION ALL SELECT 'click', ad_id, click_time, received_time FROM ad_clicks)"""

KEYED_AD_SAMPLE_SQL = (
    f"SELECT * FROM {BOTH_FEEDS_SQL} WHERE ad_id > 0 AND ad_id % 10 = 0"
)


def keyed_ad_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of ads by ID, keeping all of their impressions and clicks."""
    return feeds.sample_ads(*read_ad_feeds(spark, data_dir))


ATTRIBUTED_PAIRS_SQL = f"""
    SELECT {PAIR_COLUMNS_SQL} FROM ad_impressions i JOIN ad_clicks c ON {MATCHES_SQL} AND c.ad_id > 0"""


def attributed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click to the same ad's impressions in the preceding minute, including late-arriving rows."""
    return attribution.attribute_clicks(
        *read_ad_feeds(spark, data_dir), keep_unclicked=False
    )


ATTRIBUTION_TABLE_SQL = f"""
    SELECT {PAIR_COLUMNS_SQL} FROM ad_impressions i LEFT JOIN ad_clicks c ON {MATCHES_SQL} AND c.ad_id > 0"""


def attribution_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full attribution table from the stored feeds, write it and return it."""
    return attribution.backfill(
        *read_ad_feeds(spark, data_dir), create_scratch_folder(spark, "attribution")
    )


ATTRIBUTION_PREVIEW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY impression_time, impression_ad_id, click_time))::INT AS place, *
    FROM ({ATTRIBUTION_TABLE_SQL}) WHERE impression_ad_id IS NOT NULL AND impression_time IS NOT NULL
    QUALIFY place <= 100"""


def attribution_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the attribution table, ordered by impression time."""
    return attribution.preview(*read_ad_feeds(spark, data_dir))


LATE_CHANGES_SQL = f"""
    WITH versions AS (
        SELECT {PAIR_COLUMNS_SQL}, false AS merged
        FROM {ON_TIME_IMPRESSIONS_SQL} i LEFT JOIN {ON_TIME_CLICKS_SQL} c ON {MATCHES_SQL}
        UNION ALL SELECT *, true FROM ({ATTRIBUTION_TABLE_SQL}))
    SELECT impression_ad_id AS ad_id, impression_time, click_time,
           count(*) FILTER (NOT merged) AS copies_before, count(*) FILTER (merged) AS copies_after
    FROM versions WHERE impression_ad_id IS NOT NULL AND impression_time IS NOT NULL
    GROUP BY ALL HAVING copies_before <> copies_after"""


def attribution_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribution table from on-time rows, merge in late-arriving rows and return the changes."""
    impressions, clicks = read_ad_feeds(spark, data_dir)
    table = AttributionTable(spark, create_scratch_folder(spark, "attribution"))
    table.build_from_on_time_rows(impressions, clicks)
    return table.merge_late_rows(impressions, clicks)


VIEW_CLICKS_SQL = """
    SELECT v.user_id, v.event_id AS view_id, v.ts AS view_time, c.event_id AS click_id, c.ts AS click_time
    FROM events v JOIN events c ON c.user_id = v.user_id AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 24 HOURS
    WHERE v.event_type = 'view' AND c.event_type = 'click'"""


def view_click_attribution(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    within: timedelta = clock.DAY,
) -> DataFrame:
    """Join each click in the event log to preceding views, by default the same user's within 24 hours."""
    return attribution.attribute_views(read_events(spark, data_dir), key, within)


PAGE_CLICK_RATE_SQL = f"""
    SELECT string_split(page_path, '?')[1] AS page, device, count(*) AS impression_count,
           count(*) FILTER (clicked) AS clicked_count, clicked_count / impression_count AS click_rate
    FROM (SELECT *, EXISTS (FROM ad_clicks c WHERE {MATCHES_SQL}) AS clicked FROM ad_impressions i)
    WHERE ad_id > 0 AND impression_time IS NOT NULL GROUP BY 1, 2"""


def click_rate_by_page_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate per page and device."""
    return attribution.click_rate_by_page_device(*read_ad_feeds(spark, data_dir))


LAST_IMPRESSION_SQL = f"""
    SELECT c.ad_id, click_time, max(i.impression_time) AS impression_time,
           (epoch_us(click_time) - epoch_us(max(i.impression_time))) // 1000 AS delay_ms,
           count(DISTINCT i.impression_time) AS candidate_count
    FROM ad_clicks c JOIN ad_impressions i ON {MATCHES_SQL} GROUP BY 1, 2"""


def last_impression_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to its ad's latest impression in the preceding minute (last-touch attribution)."""
    return attribution.attribute_last_touch(*read_ad_feeds(spark, data_dir))


UNATTRIBUTED_CLICKS_SQL = f"""
    SELECT c.ad_id, click_time, received_time,
           CASE WHEN c.ad_id IS NULL OR click_time IS NULL THEN 'incomplete'
                WHEN first_shown IS NULL THEN 'never_shown'
                WHEN first_shown > click_time THEN 'before_impression'
                ELSE 'expired' END AS reason
    FROM ad_clicks c
    LEFT JOIN (SELECT ad_id, min(impression_time) AS first_shown FROM ad_impressions GROUP BY ad_id) USING (ad_id)
    WHERE NOT EXISTS (FROM ad_impressions i WHERE {MATCHES_SQL})"""


def unattributed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no matching impression, each with a reason code."""
    return diagnostics.unattributed_clicks(*read_ad_feeds(spark, data_dir))


LIMIT_SWEEP_SQL = f"""
    WITH delays AS (
        SELECT click_time, click_time - impression_time AS delay
        FROM (FROM ad_clicks WHERE ad_id IS NOT NULL AND click_time IS NOT NULL) c
        ASOF LEFT JOIN ad_impressions i ON c.ad_id = i.ad_id AND click_time >= impression_time)
    SELECT limit_seconds, count(click_time) AS click_count,
           count(*) FILTER (delay <= to_seconds(limit_seconds)) AS attributed_count,
           attributed_count / nullif(click_count, 0) AS attributed_share
    FROM (SELECT unnest({list(diagnostics.CANDIDATE_WINDOW_SECONDS)}) AS limit_seconds) LEFT JOIN delays ON true
    GROUP BY limit_seconds"""


def attribution_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of clicks attributed under each candidate attribution window."""
    return diagnostics.sweep_attribution_windows(*read_ad_feeds(spark, data_dir))


FEED_COMPLETENESS_SQL = f"""
    WITH arrived AS (
        SELECT *, date_trunc('minute', received_time) + INTERVAL 1 MINUTE AS minute_end
        FROM {BOTH_FEEDS_SQL} WHERE event_time <= received_time),
    marks AS (
        SELECT minute_end,
               max(max(event_time) FILTER (feed = 'impression')) OVER so_far - INTERVAL 10 SECONDS AS impression_mark,
               max(max(event_time) FILTER (feed = 'click')) OVER so_far - INTERVAL 20 SECONDS AS click_mark
        FROM arrived GROUP BY minute_end WINDOW so_far AS (ORDER BY minute_end)),
    combined AS (
        SELECT *, CASE WHEN impression_mark < click_mark THEN impression_mark
                       WHEN impression_mark >= click_mark THEN click_mark END AS combined_mark
        FROM marks)
    SELECT *, (SELECT count(*) FROM arrived a
               WHERE feed = 'impression' AND a.received_time < m.minute_end
                 AND a.event_time + INTERVAL 60 SECONDS >= coalesce(m.combined_mark, '-infinity')) AS open_impressions
    FROM combined m"""


def ad_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both feeds' watermarks and the count of impressions pending attribution at the end of each minute."""
    return feed_completeness(*read_ad_feeds(spark, data_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of impression and click arrival lag per hour."""
    return diagnostics.arrival_lag_quantiles(*read_ad_feeds(spark, data_dir))


DAILY_FUNNEL_SQL = """
    WITH steps AS (SELECT event_type AS kind, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    clicks AS (
        SELECT *, EXISTS (FROM steps p WHERE p.kind = 'purchase' AND p.user_id = c.user_id
                          AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOURS) AS converts
        FROM steps c WHERE kind = 'click'),
    views AS (
        SELECT ts, (SELECT bool_or(converts) FROM clicks c
                    WHERE c.user_id = v.user_id AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 24 HOURS) AS converted
        FROM steps v WHERE kind = 'view')
    SELECT ts::DATE AS view_day, count(*) AS view_count, count(converted) AS clicked_count,
           count(*) FILTER (converted) AS converted_count, converted_count / view_count AS conversion_rate
    FROM views GROUP BY 1"""


def conversion_funnel(
    spark: SparkSession, data_dir: str, within: timedelta = clock.DAY
) -> DataFrame:
    """Compute the daily view-click-purchase funnel, allowing at most ``within`` between consecutive steps."""
    return attribution.conversion_funnel(read_events(spark, data_dir), within=within)
