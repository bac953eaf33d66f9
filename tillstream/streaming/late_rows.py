"""Count late rows dropped by the watermark, across more micro-batches than Spark's progress history retains."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

_log = logging.getLogger(__name__)


class LateRowMonitor(StreamingQueryListener):
    """Listener that monitors one query run until it terminates and logs each micro-batch that drops late rows."""

    def __init__(self, spark: SparkSession, run_id: str):
        self._streams = spark.streams
        self._run_id = run_id
        self._drops_of_delivery: dict[int, int] = {}

    @classmethod
    def following(cls, spark: SparkSession, query: StreamingQuery) -> LateRowMonitor:
        listener = cls(spark, query.runId)
        spark.streams.addListener(listener)
        return listener

    def total(self, query: StreamingQuery) -> int:
        """Return the total number of dropped rows, also checking ``recentProgress`` since listener events can lag."""
        for progress in query.recentProgress:
            self._note(progress)
        return sum(self._drops_of_delivery.copy().values())

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: no rows are dropped before the first micro-batch."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            self._note(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._streams.removeListener(self)

    def _note(self, progress: StreamingQueryProgress) -> None:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and progress.batchId not in self._drops_of_delivery:
            self._drops_of_delivery[progress.batchId] = num_dropped
            _log.warning(
                "delivery %d of query %s dropped %d late rows",
                progress.batchId,
                progress.id,
                num_dropped,
            )
