"""Attribute clicks to preceding impressions of the same ad within an attribution window (one minute by default)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    substring_index,
)

from tillstream.ads import feeds
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.functions import clock
from tillstream.operators.asof import asof_lookup
from tillstream.operators.interval_join import IntervalJoin
from tillstream.operators.ranking import top_n
from tillstream.operators.salting import Salts
from tillstream.sources.folders import materialize
from tillstream.sources.result_tables import write_result_table

ATTRIBUTION_WINDOW = clock.MINUTE


def build_attribution_join(
    within: timedelta = ATTRIBUTION_WINDOW, salts: Sequence[Salts] = ()
) -> IntervalJoin:
    """Build the interval join for the output of ``prepare_join_inputs``, with optional impression and click salts."""
    return IntervalJoin(
        IMPRESSIONS.key, IMPRESSIONS.time, CLICKS.key, CLICKS.time, within, *salts
    )


def prepare_join_inputs(
    impressions: DataFrame, clicks: DataFrame, keep_unclicked: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Select each feed's join key and event time for positive ad IDs; ``keep_unclicked`` retains all impressions."""
    is_clickable = CLICKS.has_valid_id()
    selected_impressions = (
        impressions if keep_unclicked else impressions.where(is_clickable)
    )
    return IMPRESSIONS.join_side(selected_impressions), CLICKS.join_side(
        clicks.where(is_clickable)
    )


def attribute_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    within: timedelta = ATTRIBUTION_WINDOW,
    keep_unclicked: bool = True,
) -> DataFrame:
    """Join impressions to their clicks, given two batch or two streaming DataFrames.

    With ``keep_unclicked``, an unmatched impression produces a row with null click columns. In streaming,
    that row is emitted only after both watermarks have passed the end of its attribution window.
    Batch inputs are scanned eagerly for hot keys; streams are salted by ``start_attribution_job``.
    """
    join_inputs = prepare_join_inputs(impressions, clicks, keep_unclicked)
    interval_join = (
        build_attribution_join(within)
        if impressions.isStreaming
        else build_attribution_join(within).salted_for(*join_inputs)
    )
    return clock.to_timestamp_ntz(
        interval_join.join(*join_inputs, "left_outer" if keep_unclicked else "inner")
    )


def backfill(
    impressions: DataFrame,
    clicks: DataFrame,
    path: str,
    within: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Overwrite the attribution table using the full history, including late-arriving rows."""
    return write_result_table(attribute_clicks(impressions, clicks, within), path)


def preview(
    impressions: DataFrame,
    clicks: DataFrame,
    rows: int = 100,
    within: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return the first attribution rows in time order without computing the full table.

    Every impression produces at least one row, so only the first ``rows`` impressions are needed.
    """
    impressions, clicks = feeds.filter_valid(impressions, clicks)
    first_impressions = (
        impressions.select("ad_id", IMPRESSIONS.time)
        .orderBy(IMPRESSIONS.time, "ad_id")
        .limit(rows)
    )
    first_impressions = materialize(first_impressions, "preview")
    candidate_clicks = clicks.join(first_impressions, "ad_id", "left_semi")
    return top_n(
        attribute_clicks(first_impressions, candidate_clicks, within),
        [IMPRESSIONS.time, IMPRESSIONS.key, CLICKS.time],
        rows,
    )


def with_clicked(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add a ``clicked`` flag to batch impressions, true if any click falls within the attribution window."""
    interval_join = IntervalJoin(
        "ad_id", IMPRESSIONS.time, CLICKS.key, CLICKS.time, within
    )
    return interval_join.flag_causes(impressions, CLICKS.join_side(clicks), "clicked")


def filter_placed_impressions(impressions: DataFrame) -> DataFrame:
    """Keep impressions with an event time and a positive ad ID, which excludes the fallback ad."""
    return impressions.where((col("ad_id") > 0) & col(IMPRESSIONS.time).isNotNull())


def page_path() -> Column:
    """Return the impression's page path without the query string."""
    return substring_index("page_path", "?", 1).alias("page")


def click_rate() -> Column:
    return (col("clicked_count") / col("impression_count")).alias("click_rate")


def click_rate_by_page_device(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute the fraction of impressions that were clicked, per page and device."""
    placed_impressions = filter_placed_impressions(impressions).select(
        "ad_id", IMPRESSIONS.time, page_path(), "device"
    )
    count_exprs = count("*").alias("impression_count"), count_if("clicked").alias(
        "clicked_count"
    )
    return (
        with_clicked(placed_impressions, clicks, within)
        .groupBy("page", "device")
        .agg(*count_exprs)
        .select("*", click_rate())
    )


def attribute_last_touch(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each distinct click to its latest matching impression and count the distinct candidates.

    To avoid enumerating candidates, the count is computed as the ad's cumulative impression count at
    click time minus its cumulative count just before the attribution window starts.
    """
    distinct_impressions = (
        impressions.select("ad_id", col(IMPRESSIONS.time).alias("time"))
        .dropna()
        .distinct()
    )
    window_bounds = array(
        CLICKS.time, col(CLICKS.time) - lit(within + clock.MICROSECOND)
    )
    lookup_times = (
        clicks.select("ad_id", CLICKS.time)
        .dropna()
        .distinct()
        .withColumn("time", explode(window_bounds))
    )
    attributed_clicks = (
        asof_lookup(lookup_times, distinct_impressions, ["ad_id"], "time", clock.MINUTE)
        .groupBy("ad_id", CLICKS.time)
        .agg(
            F.max("latest.time").alias(IMPRESSIONS.time),
            (F.max("event_count") - F.min("event_count")).alias("candidate_count"),
        )
        .where(col("candidate_count") > 0)
    )
    delay = clock.millis_between(IMPRESSIONS.time, CLICKS.time).alias("delay_ms")
    return attributed_clicks.select(
        "ad_id", CLICKS.time, IMPRESSIONS.time, delay, "candidate_count"
    )


def attribute_views(
    events: DataFrame, key: str = "user_id", within: timedelta = clock.DAY
) -> DataFrame:
    """Join clicks in a generic event log to views with the same ``key`` that occurred up to ``within`` earlier."""

    def select_events(event_type: str) -> DataFrame:
        filtered_events = events.where(col("event_type") == event_type).select(
            key, "event_id", "ts"
        )
        return filtered_events.toDF(
            f"{event_type}_key", f"{event_type}_id", f"{event_type}_time"
        )

    join_inputs = select_events("view"), select_events("click")
    pairs = (
        IntervalJoin("view_key", "view_time", "click_key", "click_time", within)
        .salted_for(*join_inputs)
        .join(*join_inputs)
    )
    return pairs.select(
        col("view_key").alias(key), "view_id", "view_time", "click_id", "click_time"
    )


def conversion_funnel(
    events: DataFrame, key: str = "user_id", within: timedelta = clock.DAY
) -> DataFrame:
    """Compute the daily view-click-purchase funnel, allowing at most ``within`` between consecutive steps.

    Each step only checks that a subsequent event exists, so no event pairs are generated.
    """
    interval_join = IntervalJoin("visitor", "time", "next_visitor", "next_time", within)

    def select_events(event_type: str) -> DataFrame:
        return (
            events.where(col("event_type") == event_type)
            .select(key, "ts")
            .toDF("visitor", "time")
            .dropna()
        )

    def flag_next_step(
        step_events: DataFrame, next_events: DataFrame, flag_col: str
    ) -> DataFrame:
        return interval_join.flag_causes(
            step_events,
            next_events.select("visitor", "time").toDF("next_visitor", "next_time"),
            flag_col,
        )

    converting_clicks = flag_next_step(
        select_events("click"), select_events("purchase"), "converts"
    ).where("converts")
    views = flag_next_step(
        flag_next_step(select_events("view"), select_events("click"), "clicked"),
        converting_clicks,
        "converted",
    )
    daily_counts = views.groupBy(clock.day_of("time").alias("view_day")).agg(
        count("*").alias("view_count"),
        count_if("clicked").alias("clicked_count"),
        count_if("converted").alias("converted_count"),
    )
    return daily_counts.withColumn(
        "conversion_rate", col("converted_count") / col("view_count")
    )
