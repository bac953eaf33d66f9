"""Poll live tables with a SQL query while streaming jobs write to them."""

from __future__ import annotations

import itertools
import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.functions.clock import SECOND
from tillstream.sources.folders import create_scratch_folder
from tillstream.streaming.sinks import LiveTable, await_all


def poll_query(
    spark: SparkSession,
    jobs: Sequence[LiveTable],
    sql: str,
    pause: timedelta = SECOND,
    reads: int | None = None,
    rest: float = 0,
) -> DataFrame:
    """Run ``sql`` repeatedly until ``jobs`` terminate and once afterwards, at most ``reads`` times if set.

    Returns the results of all polls, tagged with a 1-based ``read_no`` and a ``while_running`` flag that is
    true if any job was active when the poll began. Once the jobs have terminated, any failure is re-raised.

    Polls compete with the jobs for resources and slow down as the tables grow. To back off while a job is
    running, the loop sleeps in ``pause`` increments until ``rest`` times the last poll's duration has elapsed.
    """
    results_path = f"{create_scratch_folder(spark, 'reads')}/answers"
    for read_no in itertools.count(1):
        start_time = time.monotonic()
        is_running = any(job.is_running for job in jobs)
        poll_df = spark.sql(sql).select(
            lit(read_no).alias("read_no"), lit(is_running).alias("while_running"), "*"
        )
        poll_df.write.mode("append").parquet(results_path)
        if not is_running:
            await_all([query for job in jobs for query in job.queries])
        if not is_running or read_no == reads:
            return spark.read.schema(poll_df.schema).parquet(results_path)
        next_poll_time = start_time + (1 + rest) * (time.monotonic() - start_time)
        time.sleep(pause.total_seconds())
        while time.monotonic() < next_poll_time and any(job.is_running for job in jobs):
            time.sleep(pause.total_seconds())
