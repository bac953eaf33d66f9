"""Runtime settings for streaming jobs: triggers, checkpoints and state store configuration."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.functions.clock import format_duration
from tillstream.session import session_conf

CHECKPOINT_DIR = "_checkpoint"

# Outer joins and window finalization require the watermark to track the slower feed, plus a final no-data micro-batch.
_WATERMARK_CONF = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tracking the state row count for progress metrics costs a lookup before every put and delete.
NO_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# For jobs that add every row to state and evict it soon after. Their changelog is as large as the input
# and would have to be replayed on restart, whereas a snapshot only needs to be loaded.
TRANSIENT_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    **NO_STATE_ROW_TRACKING_CONF,
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Settings common to all streaming jobs.

    Attributes:
        files_per_delivery: maximum files per micro-batch from each input directory; None reads all new files.
        interval: processing-time trigger interval; None processes the available files and then stops.
        state_partitions: shuffle partitions for stateful operators, fixed on the first run; None uses the session's.
        state_on_disk: store state in RocksDB so that it can exceed executor heap memory.
    """

    files_per_delivery: int | None = 1
    interval: timedelta | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        output: str,
        conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume a query. The checkpoint is stored inside ``output`` to keep the two in sync."""
        query_conf = {
            **_WATERMARK_CONF,
            **(_ROCKSDB_STATE_CONF if self.state_on_disk else {}),
            **(
                {"spark.sql.shuffle.partitions": str(self.state_partitions)}
                if self.state_partitions
                else {}
            ),
            **(conf or {}),
        }
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_duration(self.interval)}
        )
        # A query copies the session config when it starts, so the overrides are only needed during start().
        with _query_start_lock, session_conf(spark, query_conf):
            return (
                writer.option("checkpointLocation", f"{output}/{CHECKPOINT_DIR}")
                .trigger(**trigger)
                .start()
            )


DEFAULT_SETTINGS = StreamSettings()
