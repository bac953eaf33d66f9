"""Diagnostic reports for tuning the attribution window and the streams' allowed lateness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.ads.attribution import ATTRIBUTION_WINDOW
from tillstream.ads.feeds import CLICKS, IMPRESSIONS, union_feeds
from tillstream.functions import clock
from tillstream.operators.aggregates import count_by
from tillstream.operators.asof import asof_lookup
from tillstream.operators.interval_join import IntervalJoin
from tillstream.operators.joins import join_summary

CANDIDATE_WINDOW_SECONDS = (10, 20, 30, 60, 120, 600, 3600)
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def unattributed_clicks(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return clicks with no matching impression, for any ad ID, each with the first applicable reason."""
    impression_times = IMPRESSIONS.join_side(impressions).dropna()
    interval_join = IntervalJoin(
        IMPRESSIONS.key, IMPRESSIONS.time, "ad_id", CLICKS.time, within
    )
    unmatched_clicks = interval_join.flag_effects(
        impression_times, clicks, "explained"
    ).where(~col("explained"))
    first_impressions = impression_times.groupBy(
        col(IMPRESSIONS.key).alias("ad_id")
    ).agg(F.min(IMPRESSIONS.time).alias("first_shown"))
    reason = (
        when(col("ad_id").isNull() | col(CLICKS.time).isNull(), "incomplete")
        .when(col("first_shown").isNull(), "never_shown")
        .when(col("first_shown") > col(CLICKS.time), "before_impression")
        .otherwise("expired")
    )
    return join_summary(unmatched_clicks, first_impressions, ["ad_id"], "left").select(
        *clicks.columns, reason.alias("reason")
    )


def sweep_attribution_windows(
    impressions: DataFrame,
    clicks: DataFrame,
    window_seconds: Sequence[int] = CANDIDATE_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the fraction of clicks attributed for each candidate window in ``window_seconds``.

    A single as-of lookup of each click's latest impression covers all window sizes.
    """
    click_counts = count_by(
        clicks.select("ad_id", col(CLICKS.time).alias("time")).dropna(),
        ["ad_id", "time"],
        "copies",
    )
    impression_times = impressions.select("ad_id", col(IMPRESSIONS.time).alias("time"))
    delay = col("time") - col("latest.time")

    def build_window_metrics(seconds: int) -> Column:
        attributed_count = when(delay <= lit(seconds * clock.SECOND), col("copies"))
        return struct(
            lit(seconds).alias("limit_seconds"),
            zeroifnull(F.sum("copies")).alias("click_count"),
            zeroifnull(F.sum(attributed_count)).alias("attributed_count"),
        )

    enriched_clicks = asof_lookup(
        click_counts, impression_times, ["ad_id"], "time", clock.MINUTE
    )
    counts = enriched_clicks.agg(
        array(*map(build_window_metrics, window_seconds)).alias("outcomes")
    ).select(inline("outcomes"))
    return counts.withColumn(
        "attributed_share", try_divide("attributed_count", "click_count")
    )


def arrival_lag_quantiles(
    impressions: DataFrame,
    clicks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Compute approximate arrival lag quantiles in milliseconds, per feed and arrival hour."""
    events = union_feeds(impressions, clicks).where(col("event_time").isNotNull())
    lag = clock.millis_between("event_time", "received_time")
    hourly_stats = events.groupBy(
        "feed", clock.floor_time("received_time", clock.HOUR).alias("received_hour")
    ).agg(
        count("*").alias("row_count"),
        percentile_approx(
            lag, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        ).alias("lags"),
    )
    quantiles = hourly_stats.select(
        "*",
        explode(map_from_arrays(lit(list(percentiles)), "lags")).alias("pct", "lag_ms"),
    )
    return quantiles.select("feed", "received_hour", "pct", "row_count", "lag_ms")
