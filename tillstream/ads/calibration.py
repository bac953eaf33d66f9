"""Calibrate each feed's allowed lateness from its historical arrival lag."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, shiftright

from tillstream.ads.feeds import CLICKS, IMPRESSIONS, AllowedLateness, Feed
from tillstream.functions import clock
from tillstream.operators.aggregates import count_by
from tillstream.operators.running import with_running_aggregates
from tillstream.session import run_concurrently
from tillstream.sources.folders import materialize

_MICROS_PER_SECOND = clock.SECOND // clock.MICROSECOND
_BLOCK_BITS = 16


def calibrate_allowed_lateness(
    impressions: DataFrame, clicks: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> AllowedLateness:
    """Return the exact ``quantile`` of each feed's historical arrival lag, rounded up to whole seconds.

    Invalid rows and rows received before their event time are ignored. A feed with no remaining rows
    keeps its default allowed lateness.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {quantile}")
    histories = (IMPRESSIONS, impressions), (CLICKS, clicks)
    return AllowedLateness(
        *run_concurrently(
            impressions.sparkSession,
            lambda history: _compute_allowed_lateness(*history, quantile),
            histories,
        )
    )


def _compute_allowed_lateness(
    feed: Feed, df: DataFrame, quantile: Fraction
) -> timedelta:
    ceil_lag_seconds = call_function(
        "div", feed.lag() + _MICROS_PER_SECOND - 1, lit(_MICROS_PER_SECOND)
    )
    lags = df.where(feed.is_valid() & (feed.lag() >= 0)).select(
        ceil_lag_seconds.alias("seconds")
    )
    histogram = materialize(count_by(lags, ["seconds"]), "lags")
    total_count = histogram.agg(F.sum("count")).first()[0]
    if total_count is None:
        return feed.lateness
    cumulative_counts = with_running_aggregates(
        histogram,
        [],
        ["seconds"],
        shiftright("seconds", _BLOCK_BITS),
        {"covered": "count"},
    )
    return (
        clock.SECOND
        * cumulative_counts.where(col("covered") >= ceil(total_count * quantile))
        .agg(F.min("seconds"))
        .first()[0]
    )
