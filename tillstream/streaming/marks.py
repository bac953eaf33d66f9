"""Preserve the per-input watermarks of a two-stream query across restarts.

Spark checkpoints only the minimum of the two watermarks. The faster stream's watermark is lost on
restart, so the query stalls until that stream receives a row, however far the slower stream advances.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from tillstream.functions import clock
from tillstream.sources.file_streams import read_parquet_stream
from tillstream.sources.folders import Folder
from tillstream.streaming.settings import CHECKPOINT_DIR


@dataclass(frozen=True)
class JoinSideState:
    """State store rows for one side of a stream-stream join; ``name`` is 'left' or 'right'."""

    name: str

    def rows(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return (
            spark.read.format("statestore")
            .option("joinSide", self.name)
            .load(checkpoint)
            .select("value.*")
        )


@dataclass(frozen=True)
class AggregationState:
    """Aggregation state keys that belong to the input stream ``name``, selected by the ``is_own`` predicate."""

    name: str
    is_own: Column

    def rows(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return (
            spark.read.format("statestore")
            .load(checkpoint)
            .select("key.*")
            .where(self.is_own)
        )


def with_persistent_watermark(
    stream_df: DataFrame,
    time_col: str,
    apply_watermark: Callable[[DataFrame], DataFrame],
    path: str,
    state: JoinSideState | AggregationState,
) -> DataFrame:
    """Call ``apply_watermark`` on one input of the job at ``path``, restoring its watermark after a restart.

    An input's latest row is ahead of every watermark, so it is always retained in ``state``. On restart, its
    ``time_col`` is read from the state store and replayed in a sentinel row that only advances the watermark.
    Join keys must be numeric, and the event time must be the stream's only timezone-aware timestamp column.
    """
    spark = stream_df.sparkSession
    sentinel_dir = Folder(spark, f"{path}/_marks/{state.name}").create()
    if Folder(spark, f"{path}/{CHECKPOINT_DIR}/commits").names():
        max_time_df = state.rows(spark, f"{path}/{CHECKPOINT_DIR}").agg(
            F.max(time_col).alias(time_col)
        )
        clock.to_timestamp_ntz(max_time_df).dropna().write.mode("append").parquet(
            sentinel_dir.path
        )
    # Spark pushes filters below the watermark, even the join's null-key filter, unless they reference the event time.
    sentinel_df = read_parquet_stream(
        spark, sentinel_dir.path, stream_df.schema, files_per_delivery=None
    ).fillna(0)
    union_df = stream_df.withColumn("_skip", lit(0)).unionByName(
        sentinel_df.withColumn("_skip", lit(1))
    )
    watermarked_df = apply_watermark(union_df)
    (event_time_col,) = (
        name
        for name in watermarked_df.columns
        if clock.is_zoned_timestamp(watermarked_df, name)
    )
    return watermarked_df.where(get(array(event_time_col), "_skip").isNotNull()).drop(
        "_skip"
    )
