"""Replay historical data as a stream, to backfill a streaming job or test it on real data."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.session import run_concurrently, task_width
from tillstream.sources.file_streams import read_parquet, read_parquet_stream
from tillstream.sources.folders import Folder, create_scratch_folder
from tillstream.streaming.settings import StreamSettings
from tillstream.streaming.sinks import LiveTable

# Target maximum number of rows per task in a micro-batch, regardless of how much history is replayed.
ROWS_PER_TASK = 1_000_000


def assign_batches_by_span(df: DataFrame, arrival_col: str, span: timedelta) -> Column:
    """Return batch IDs that bucket a date or timestamp column into ``span`` intervals, starting at its minimum.

    The span is shortened as needed to keep the average batch within ``ROWS_PER_TASK`` rows per task.
    Rows with the same arrival time share a batch, and rows with a null arrival time go in the first batch.
    """
    if span <= timedelta(0):
        raise ValueError(f"span must be positive, not {span}")
    arrival_us = clock.to_micros(col(arrival_col).cast("timestamp_ntz"))
    min_us, max_us, count = (
        value or 0
        for value in df.agg(F.min(arrival_us), F.max(arrival_us), F.count("*")).first()
    )
    max_span_us = (
        (max_us - min_us + 1)
        * ROWS_PER_TASK
        * task_width(df.sparkSession)
        // max(count, 1)
    )
    span_us = max(1, min(span // clock.MICROSECOND, max_span_us))
    return zeroifnull(call_function("div", arrival_us - min_us, lit(span_us)))


class Replay:
    """Replays staged batches to a running job by moving them one at a time into each feed's scratch input directory."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = Folder(spark, create_scratch_folder(spark, "replay"))
        self._schemas: dict[str, StructType] = {}
        self._row_counts: Counter[str] = Counter()
        self._waiting: dict[int, list[tuple[str, str]]] = defaultdict(list)

    def prepare(
        self, batch_id: Column, columns: Sequence[str], **feeds: DataFrame
    ) -> Replay:
        """Stage each feed for the next ``play``, with one batch per distinct integer value of ``batch_id``.

        Only the ``columns`` present in a feed are copied.
        """
        staging_dirs = run_concurrently(
            self.spark,
            lambda feed: self._write(feed, feeds[feed], batch_id, columns),
            feeds,
        )
        for feed, staging_dir in zip(feeds, staging_dirs):
            self._root.child(feed).create()
            for name in self._root.child(staging_dir).names():
                self._waiting[int(name.partition("=")[2])].append(
                    (f"{staging_dir}/{name}", feed)
                )
        return self

    def inbox(self, feed: str) -> str:
        return f"{self._root.path}/{feed}"

    def stream(self, feed: str) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.inbox(feed), self._schemas[feed], files_per_delivery=None
        )

    @property
    def settings(self) -> StreamSettings:
        """Stream settings that process each staged batch in a single micro-batch as soon as it arrives."""
        return StreamSettings(
            None,
            timedelta(0),
            estimate_state_partitions(self.spark, self._row_counts.total()),
        )

    def play(self, queries: Sequence[StreamingQuery]) -> None:
        """Replay the staged batches in order, waiting for all queries to process each one, then stop the queries."""
        try:
            for batch_id in sorted(self._waiting) or [0]:
                for batch_dir, feed in self._waiting.pop(batch_id, []):
                    self._root.rename(batch_dir, f"{feed}/{uuid4().hex}")
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    def finish(self, job: LiveTable) -> DataFrame:
        """Replay the staged batches through a job and return its result table."""
        self.play(job.queries)
        return job.finish()

    def _write(
        self, feed: str, df: DataFrame, batch_id: Column, columns: Sequence[str]
    ) -> str:
        schema = self._schemas[feed] = StructType(
            [field for field in df.schema if field.name in columns]
        )
        staging_dir = f"prepared-{uuid4().hex}"
        path = f"{self._root.path}/{staging_dir}"
        # Coalesce to limit the number of files without a shuffle.
        batched_df = df.select(*schema.names, batch_id.alias("delivery"))
        batched_df.coalesce(task_width(self.spark)).write.partitionBy(
            "delivery"
        ).parquet(path)
        self._row_counts[feed] += read_parquet(self.spark, path, schema).count()
        return staging_dir


def estimate_state_partitions(spark: SparkSession, row_count: int) -> int:
    """Scale past the default parallelism only for large inputs, as each partition costs a commit per micro-batch."""
    return min(
        max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK),
        task_width(spark),
    )
