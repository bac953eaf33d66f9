"""Concurrent reads of the live spend and attribution tables during streaming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.ads.live_attribution import AD_ATTRIBUTION, plan_replay_salts
from tillstream.functions import clock
from tillstream.plans import ad_streams, retail_streams
from tillstream.retail.live_totals import PURCHASE_STREAM, start_spend_totals
from tillstream.retail.spend import SPEND_COLUMNS
from tillstream.session import run_concurrently
from tillstream.sources.folders import create_scratch_folder
from tillstream.sources.tables import read_ad_feeds
from tillstream.streaming.polling import poll_query

_PROGRESS_SQL = f"""
    SELECT '{PURCHASE_STREAM}' AS table_name, count(*) AS row_count, coalesce(sum(line_count), 0) AS event_count,
           max(window_start) AS latest_time
    FROM {PURCHASE_STREAM}
    UNION ALL SELECT '{AD_ATTRIBUTION}', count(*), count(click_time), max(impression_time) FROM {AD_ATTRIBUTION}"""


def live_table_reads_while_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll both live tables with SQL while their streams run and return the results, ending with the final state.

    Each poll reports every table's row count, latest timestamp and ``event_count`` (invoice lines or
    attributed clicks). Polls only see complete micro-batches; the number of polls depends on timing.
    """
    retail_replay = retail_streams.replay_lines(
        spark, data_dir, SPEND_COLUMNS, retail_streams.DELIVERY_SPAN
    )
    ad_replay = ad_streams.replay_feeds(spark, data_dir, ad_streams.DELIVERY_SPAN)
    output_dir = create_scratch_folder(spark, "live-tables")
    totals_path = f"{output_dir}/{PURCHASE_STREAM}"
    with (
        start_spend_totals(
            retail_replay.stream("lines"),
            totals_path,
            clock.HOUR,
            PURCHASE_STREAM,
            retail_replay.settings,
        ) as totals_job,
        ad_streams.start_attribution(
            ad_replay,
            output_dir,
            salts=plan_replay_salts(*read_ad_feeds(spark, data_dir)),
        ) as attribution_job,
    ):
        tasks = [
            lambda: poll_query(
                spark,
                [totals_job, attribution_job],
                _PROGRESS_SQL,
                pause=clock.SECOND / 4,
                rest=2,
            ),
            lambda: retail_replay.play(totals_job.queries),
            lambda: ad_replay.play(attribution_job.queries),
        ]
        return run_concurrently(spark, lambda task: task(), tasks)[0]
