"""Streaming sinks that write each row exactly once, even when a micro-batch is retried."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import cached
from tillstream.sources.folders import Folder
from tillstream.sources.result_tables import AppendTable, ResultTable, VersionedTable
from tillstream.sources.schemas import create_empty_df
from tillstream.streaming.late_rows import LateRowMonitor
from tillstream.streaming.settings import (
    CHECKPOINT_DIR,
    DEFAULT_SETTINGS,
    StreamSettings,
)

_FAILURE_CHECK_SECONDS = 1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveTable:
    """A result table and the streaming queries of the job that writes it. Exiting a ``with`` block stops them."""

    table: ResultTable
    queries: tuple[StreamingQuery, ...]
    late_rows: LateRowMonitor

    def __enter__(self) -> LiveTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def along_with(self, *queries: StreamingQuery) -> LiveTable:
        """Return a copy that tracks additional queries, such as those that write side outputs."""
        return replace(self, queries=(*self.queries, *queries))

    @property
    def is_running(self) -> bool:
        return any(query.isActive for query in self.queries)

    @property
    def late_rows_dropped(self) -> int:
        """Number of rows that stateful operators dropped as behind the watermark since the job started.

        Counts operator input rows: partial aggregates for an aggregation, and every copy of a row for a join.
        """
        return self.late_rows.total(self.queries[0])

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table as a DataFrame."""
        await_all(self.queries)
        if dropped_count := self.late_rows_dropped:
            _log.warning(
                "some input came too late for %s (%d drops at the watermark)",
                self.table.path,
                dropped_count,
            )
        return self.table.read()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def pin_parameters(spark: SparkSession, path: str, **parameters: object) -> None:
    """Record the job's parameters at ``path`` and raise if they differ on restart, to avoid inconsistent results."""
    current_params = {name: str(value) for name, value in parameters.items()}
    stored_params = Folder(spark, path).first_value(
        "_parameters.json", lambda: current_params
    )
    if current_params != stored_params:
        raise ValueError(
            f"{path} was started with {stored_params}; use a new folder for {current_params}"
        )


def for_each_delivery(
    stream: DataFrame,
    table: ResultTable,
    write: Callable[[DataFrame, int], None],
    settings: StreamSettings = DEFAULT_SETTINGS,
    mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> LiveTable:
    """Call ``write(batch_df, batch_id)`` for each micro-batch not yet committed to ``table``.

    ``write`` must tag its writes with the batch ID and, if it has multiple outputs, write to ``table`` last.
    """
    if table.folder.names() and not table.folder.contains(CHECKPOINT_DIR):
        # Without a checkpoint, batch IDs restart at 0, so new batches would be skipped as already committed.
        raise ValueError(
            f"{table.path} holds rows but not the progress of the stream that wrote them"
        )

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if table.has(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_id)
        _log.info(
            "delivery %d of %s took %.1f s",
            batch_id,
            table.path,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch_once)
    query = settings.start(stream.sparkSession, writer, table.path, conf)
    return LiveTable(
        table, (query,), LateRowMonitor.following(stream.sparkSession, query)
    )


def append_to_table(
    stream: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    conf: Mapping[str, str] | None = None,
) -> LiveTable:
    """Append the finalized rows of a stream to a table."""
    table = AppendTable(stream.sparkSession, path, stream.schema, name)
    return for_each_delivery(stream, table, table.append, settings, conf=conf)


def transform_and_append(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    conf: Mapping[str, str] | None = None,
) -> LiveTable:
    """Apply ``transform`` to each micro-batch and append the result. The batch is cached for repeated reads."""
    spark = stream.sparkSession
    table = AppendTable(
        spark, path, transform(create_empty_df(spark, stream.schema)).schema, name
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.append(transform(batch_df), batch_id)

    return for_each_delivery(stream, table, write_batch, settings, conf=conf)


def upsert_to_table(
    aggregated_df: DataFrame,
    path: str,
    keys: Sequence[str],
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Upsert a streaming aggregation into a table, writing only the groups that changed in each micro-batch."""
    table = VersionedTable(
        aggregated_df.sparkSession, path, aggregated_df.schema, keys, name
    )
    return for_each_delivery(
        aggregated_df, table, table.upsert, settings, mode="update"
    )


def overwrite_table(
    aggregated_df: DataFrame,
    path: str,
    name: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Overwrite a table with the full aggregation after each micro-batch. Use for small, sorted or keyless results."""
    table = VersionedTable(
        aggregated_df.sparkSession, path, aggregated_df.schema, name=name
    )
    return for_each_delivery(
        aggregated_df, table, table.replace, settings, mode="complete"
    )


def append_to_folder(
    stream: DataFrame, path: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's file sink, so downstream streams can read it."""
    return settings.start(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        path,
    )
