"""Impression and click feed definitions, with validation and lateness rules for batch and streaming data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.operators.filters import keyed_sample
from tillstream.sources import schemas


@dataclass(frozen=True)
class Feed:
    """Schema, validation rules and allowed lateness of an ad event feed.

    Attributes:
        time: name of the event time column, as recorded by the client's clock.
        lateness: maximum delay between event time and arrival for a row to be on time.
        needs_positive_id: whether non-positive IDs, such as the fallback ad's, are invalid.
    """

    name: str
    schema: StructType
    time: str
    lateness: timedelta
    needs_positive_id: bool

    @property
    def key(self) -> str:
        """Join key name: ``ad_id`` prefixed with the feed name to avoid ambiguity."""
        return f"{self.name}_ad_id"

    def has_valid_id(self) -> Column:
        has_id = col("ad_id").isNotNull()
        return has_id & (col("ad_id") > 0) if self.needs_positive_id else has_id

    def is_valid(self) -> Column:
        return self.has_valid_id() & col(self.time).isNotNull()

    def is_on_time(self) -> Column:
        """Check that a row is valid and its arrival lag is between zero and the allowed lateness.

        When streamed in arrival order, these rows always stay ahead of the watermark set by ``watermarked``,
        so results do not depend on micro-batch boundaries.
        """
        return self.is_valid() & ~self._is_ahead() & ~self._is_late()

    def status(self) -> Column:
        """Return the first applicable status: 'invalid', 'ahead', 'late' or 'on_time'."""
        error_status = (
            when(~self.is_valid(), "invalid")
            .when(self._is_ahead(), "ahead")
            .when(self._is_late(), "late")
        )
        return error_status.otherwise("on_time")

    def join_side(self, df: DataFrame) -> DataFrame:
        """Select the feed-specific join key and event time, adding a watermark if the input is streaming."""
        join_input = df.select(col("ad_id").alias(self.key), self.time)
        return self.watermarked(join_input) if df.isStreaming else join_input

    def watermarked(self, stream: DataFrame) -> DataFrame:
        """Apply a watermark of the allowed lateness plus 1 ms, because Spark drops rows exactly at the watermark."""
        return clock.with_watermark(
            stream, self.time, self.lateness + clock.MILLISECOND
        )

    def lag(self) -> Column:
        """Return the arrival lag (received time minus event time) in microseconds."""
        return clock.to_micros("received_time") - clock.to_micros(self.time)

    def as_events(self, df: DataFrame) -> DataFrame:
        """Add a ``feed`` name column and rename the time column to ``event_time``."""
        return df.select(lit(self.name).alias("feed"), "*").withColumnRenamed(
            self.time, "event_time"
        )

    def _is_ahead(self) -> Column:
        return col("received_time") < col(self.time)

    def _is_late(self) -> Column:
        return col("received_time") > col(self.time) + lit(self.lateness)


IMPRESSIONS = Feed(
    "impression",
    schemas.AD_IMPRESSIONS,
    "impression_time",
    10 * clock.SECOND,
    needs_positive_id=False,
)
CLICKS = Feed(
    "click", schemas.AD_CLICKS, "click_time", 20 * clock.SECOND, needs_positive_id=True
)


class AllowedLateness(NamedTuple):
    """Maximum allowed arrival lag for each feed."""

    impressions: timedelta = IMPRESSIONS.lateness
    clicks: timedelta = CLICKS.lateness

    def feeds(self) -> tuple[Feed, Feed]:
        """Return the impression and click feeds configured with these lateness thresholds."""
        if any(
            lateness < timedelta(0) or lateness % clock.MILLISECOND for lateness in self
        ):
            raise ValueError(
                f"allowances must be whole milliseconds and not negative; got {self}"
            )
        return replace(IMPRESSIONS, lateness=self.impressions), replace(
            CLICKS, lateness=self.clicks
        )


DEFAULT_ALLOWED_LATENESS = AllowedLateness()


def union_feeds(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union both feeds, keeping ``feed``, ``ad_id``, ``event_time`` and ``received_time``."""
    events = IMPRESSIONS.as_events(impressions).unionByName(
        CLICKS.as_events(clicks), allowMissingColumns=True
    )
    return events.select("feed", "ad_id", "event_time", "received_time")


def on_time(impressions: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter each feed to valid rows that arrived on time."""
    return impressions.where(IMPRESSIONS.is_on_time()), clicks.where(
        CLICKS.is_on_time()
    )


def filter_valid(
    impressions: DataFrame, clicks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter each feed to valid rows, regardless of arrival time."""
    return impressions.where(IMPRESSIONS.is_valid()), clicks.where(CLICKS.is_valid())


def sample_ads(
    impressions: DataFrame, clicks: DataFrame, sample_every: int = 10
) -> DataFrame:
    """Return all events for one in ``sample_every`` positive ad IDs, so sampled clicks keep their impressions."""
    return keyed_sample(
        union_feeds(impressions, clicks).where(col("ad_id") > 0), "ad_id", sample_every
    )


def impressions_from_events(
    events: DataFrame, id_col: str = "event_id", time_col: str = "ts"
) -> DataFrame:
    """Derive an impression from each sequentially numbered event, using ``id_col`` as the ad ID."""
    return events.select(
        col(id_col).alias("ad_id"), col(time_col).alias(IMPRESSIONS.time)
    )


def clicks_from_events(
    events: DataFrame,
    id_col: str = "event_id",
    time_col: str = "ts",
    sample_every: int = 10,
    id_offset: int = 50,
) -> DataFrame:
    """Derive a click from one in ``sample_every`` events, using ``id_col`` minus ``id_offset`` as the ad ID."""
    # Filter on the ID before applying the offset to allow predicate pushdown.
    sampled_events = keyed_sample(
        events.where(col(id_col) > id_offset), id_col, sample_every
    )
    return sampled_events.select(
        (col(id_col) - id_offset).alias("ad_id"), col(time_col).alias(CLICKS.time)
    )
