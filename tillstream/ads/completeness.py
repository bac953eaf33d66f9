"""Reconstruct the attribution stream's per-minute watermarks and state size from historical feeds.

A feed's watermark is its maximum event time minus its allowed lateness. An impression is open (kept in
state) from its arrival until the minimum of the two watermarks passes the end of its attribution window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tillstream.ads.attribution import ATTRIBUTION_WINDOW
from tillstream.ads.feeds import CLICKS, IMPRESSIONS, union_feeds
from tillstream.functions import clock
from tillstream.operators.aggregates import count_by
from tillstream.operators.running import with_running_aggregates
from tillstream.sources.folders import materialize


def feed_completeness(
    impressions: DataFrame, clicks: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return the watermarks and open impression count at the end of each minute in which a row arrived.

    Rows whose event time is null or later than their arrival time are excluded.
    """
    minute_end = clock.floor_time("received_time", clock.MINUTE) + lit(clock.MINUTE)
    events = union_feeds(impressions, clicks).where(
        col("event_time") <= col("received_time")
    )
    events = events.withColumn("minute_end", minute_end)
    watermarks = materialize(_compute_watermarks(events), "marks")

    deadlines = events.where(col("feed") == IMPRESSIONS.name).select(
        col("minute_end").alias("opened"),
        (col("event_time") + lit(within)).alias("deadline"),
    )
    open_intervals = _with_closing_minute(deadlines, watermarks).where(
        col("closed").isNull() | (col("closed") > col("opened"))
    )
    count_deltas = open_intervals.selectExpr(
        "stack(2, opened, impressions, closed, -impressions) AS (minute_end, step)"
    )
    minute_stats = watermarks.join(
        count_deltas.groupBy("minute_end").agg(F.sum("step").alias("step")),
        "minute_end",
        "left",
    )
    minute_stats = materialize(minute_stats.fillna({"step": 0}), "minutes")
    running_totals = with_running_aggregates(
        minute_stats,
        [],
        ["minute_end"],
        clock.day_of("minute_end"),
        sums={"open_impressions": "step"},
    )
    return running_totals.drop("step")


def _compute_watermarks(events: DataFrame) -> DataFrame:
    watermark_exprs = [
        (
            F.max(when(col("feed") == feed.name, col("event_time")))
            - lit(feed.lateness)
        ).alias(feed.name)
        for feed in (IMPRESSIONS, CLICKS)
    ]
    watermark_cols = {"impression_mark": IMPRESSIONS.name, "click_mark": CLICKS.name}
    minute_maxima = events.groupBy("minute_end").agg(*watermark_exprs)
    watermarks = with_running_aggregates(
        minute_maxima,
        [],
        ["minute_end"],
        clock.day_of("minute_end"),
        maxima=watermark_cols,
    )
    global_watermark = when(
        col("impression_mark").isNotNull() & col("click_mark").isNotNull(),
        least(*watermark_cols),
    )
    return watermarks.select(
        "minute_end", *watermark_cols, global_watermark.alias("combined_mark")
    )


def _with_closing_minute(deadlines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count ``impressions`` by ``opened`` and ``closed``, the first minute whose watermark passes their deadline.

    Each deadline is compared only with watermarks in its own one-minute bucket. If none passes it, the
    first watermark in any later bucket is used; that lookup runs after the impressions are aggregated.
    """
    watermark_updates = (
        watermarks.dropna()
        .groupBy(col("combined_mark").alias("mark"))
        .agg(F.min("minute_end").alias("reached"))
    )
    updates_by_bucket = watermark_updates.groupBy(
        clock.slot(watermark_updates, "mark", clock.MINUTE).alias("slot")
    ).agg(sort_array(collect_list(struct("mark", "reached"))).alias("moves"))
    closing_minute = get(
        F.filter("moves", lambda update: update["mark"] > col("deadline")), 0
    )["reached"]
    joined = deadlines.withColumn(
        "slot", clock.slot(deadlines, "deadline", clock.MINUTE)
    ).join(updates_by_bucket, "slot", "left")
    impression_counts = count_by(
        joined.withColumn("closed", closing_minute),
        ["opened", "slot", "closed"],
        "impressions",
    )

    # In this reverse time scan, a bucket's watermarks sort after its deadlines, so they apply only to earlier buckets.
    first_updates = updates_by_bucket.select(
        "slot", col("moves")[0]["reached"].alias("reached")
    )
    timeline = impression_counts.unionByName(first_updates, allowMissingColumns=True)
    order_by = [desc("slot"), asc_nulls_first("reached")]
    day_block = -floor(col("slot") / (clock.DAY // clock.MINUTE))
    filled_counts = with_running_aggregates(
        timeline, [], order_by, day_block, minima={"next_reached": "reached"}
    ).where(col("reached").isNull())
    return filled_counts.select(
        "opened", coalesce("closed", "next_reached").alias("closed"), "impressions"
    )
