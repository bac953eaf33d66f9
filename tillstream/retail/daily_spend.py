"""A table of daily spend per customer, updated incrementally per file as late lines arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstream.functions.money import MONEY
from tillstream.retail.spend import invoice_day, spend_aggregates
from tillstream.sources.folders import materialize
from tillstream.sources.result_tables import VersionedTable

_SCHEMA = (
    StructType()
    .add("customer_id", "long")
    .add("invoice_day", "date")
    .add("line_count", "long")
    .add("total_cost", MONEY)
    .add("last_file_date", "date")
)
_KEYS = ("invoice_day", "customer_id")
_MERGE_AGGREGATES = {"line_count": F.sum, "total_cost": F.sum, "last_file_date": F.max}
_HISTORY_LABEL = "before-"


class DailySpend:
    """The daily spend table at ``path``. It tracks which daily files are loaded, so loads are idempotent."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.table = VersionedTable(spark, path, _SCHEMA, _KEYS, name)

    def load_history(self, lines: DataFrame, before: date) -> None:
        """Initialize the table by backfilling all daily files before a date in one pass."""
        label = f"{_HISTORY_LABEL}{before}"
        if self.table.labels and not self.table.has(label):
            raise ValueError(f"{self.table.path} has already been started")
        self.table.replace(
            _spend_per_day(lines.where(col("file_date") < before)), label
        )

    def merge_files(self, lines: DataFrame) -> list[date]:
        """Merge the complete daily files in ``lines`` in date order, and return the newly merged file dates.

        Only the customer-day rows affected by a file are written.
        """
        new_lines = lines.where(~self._is_held())
        if new_lines.isEmpty():
            return []
        changes = materialize(
            _spend_per_day(new_lines, "file_date").sortWithinPartitions("file_date"),
            "day-files",
        )
        file_dates = sorted(
            row.file_date for row in changes.select("file_date").distinct().collect()
        )
        for file_date in file_dates:
            self.table.merge(
                changes.where(col("file_date") == file_date).drop("file_date"),
                file_date,
                _MERGE_AGGREGATES,
            )
        return file_dates

    def read(self) -> DataFrame:
        return self.table.read()

    def _is_held(self) -> Column:
        """Build a predicate for lines whose file was already backfilled or merged, based on the commit labels."""
        history_labels = {
            label for label in self.table.labels if label.startswith(_HISTORY_LABEL)
        }
        is_loaded = col("file_date").isin(
            [date.fromisoformat(label) for label in self.table.labels - history_labels]
        )
        for label in history_labels:
            is_loaded |= col("file_date") < date.fromisoformat(
                label.removeprefix(_HISTORY_LABEL)
            )
        return is_loaded


def _spend_per_day(lines: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = lines.where(col("invoice_date").isNotNull()).groupBy(
        "customer_id", invoice_day(), *extra_keys
    )
    return grouped.agg(*spend_aggregates(), F.max("file_date").alias("last_file_date"))
