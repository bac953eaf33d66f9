"""A persisted attribution table that supports merging late-arriving impressions and clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.types import StructType

from tillstream.ads import feeds
from tillstream.ads.attribution import ATTRIBUTION_WINDOW
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.operators.aggregates import count_by
from tillstream.operators.interval_join import IntervalJoin
from tillstream.sources.folders import materialize
from tillstream.sources.result_tables import VersionedTable

_KEYS = ["ad_id", IMPRESSIONS.time, CLICKS.time]
_SCHEMA = (
    StructType()
    .add("ad_id", "long")
    .add(IMPRESSIONS.time, "timestamp_ntz")
    .add(CLICKS.time, "timestamp_ntz")
    .add("copies", "long")
)


class AttributionTable:
    """Impression-click pairs stored at ``path``, including unclicked impressions with a null ``click_time``.

    Identical rows are stored once with a ``copies`` count, so duplicates do not cause join fan-out.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = ATTRIBUTION_WINDOW,
        name: str | None = None,
    ):
        self.table = VersionedTable(spark, path, _SCHEMA, _KEYS, name)
        self._rule = IntervalJoin(
            "ad_id", IMPRESSIONS.time, CLICKS.key, CLICKS.time, within
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def build_from_on_time_rows(
        self, impressions: DataFrame, clicks: DataFrame
    ) -> None:
        """Overwrite the table using only on-time rows, matching what a streaming job would produce."""
        self.table.replace(
            self._attribute(
                *_count_distinct_events(*feeds.on_time(impressions, clicks))
            )
        )

    def merge_late_rows(self, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
        """Merge the late and future-dated rows from the full feeds and return the changed table rows.

        Only the ads and time buckets these rows can affect are recomputed, and only changes are upserted.
        The merge is idempotent. The result includes ``copies_before`` and ``copies_after``.
        """
        impressions, clicks = feeds.filter_valid(impressions, clicks)
        late_inputs = impressions.where(~IMPRESSIONS.is_on_time()), CLICKS.join_side(
            clicks.where(~CLICKS.is_on_time())
        )
        existing = self._rule.causes_near(self.table.read(), *late_inputs)
        impression_counts, click_counts = _count_distinct_events(impressions, clicks)
        recomputed = self._attribute(
            self._rule.causes_near(impression_counts, *late_inputs), click_counts
        )
        changes = materialize(
            _get_changed_rows(existing, recomputed), "attribution-changes"
        )
        if not changes.isEmpty():
            self.table.upsert(
                changes.withColumnRenamed("copies_after", "copies"),
                delete_where=col("copies") == 0,
            )
        return changes

    def _attribute(
        self, impression_counts: DataFrame, click_counts: DataFrame
    ) -> DataFrame:
        row_count = col("shown") * coalesce("clicked", lit(1))
        return self._rule.join(impression_counts, click_counts, "left_outer").select(
            *_KEYS, row_count.alias("copies")
        )


def _count_distinct_events(
    impressions: DataFrame, clicks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count rows per ad ID and event time, as ``shown`` for impressions and ``clicked`` for clicks."""
    impression_counts = count_by(impressions, ["ad_id", IMPRESSIONS.time], "shown")
    return impression_counts, count_by(
        CLICKS.join_side(clicks), [CLICKS.key, CLICKS.time], "clicked"
    )


def _get_changed_rows(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    combined = existing.withColumnRenamed("copies", "copies_before").unionByName(
        recomputed, allowMissingColumns=True
    )
    counts = combined.groupBy(_KEYS).agg(
        zeroifnull(F.sum("copies_before")).alias("copies_before"),
        zeroifnull(F.sum("copies")).alias("copies_after"),
    )
    return counts.where(col("copies_before") != col("copies_after"))
