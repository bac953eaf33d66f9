"""Parquet result tables that support concurrent reads and idempotent retries after a failure.

Each write is staged in a hidden directory and committed with a single rename, under a label chosen
by the caller. Readers therefore never see a partial write, and a write whose label is already
committed is skipped. Committed files are never modified or deleted. A table supports one writer at
a time and, like a streaming checkpoint, requires a file system with atomic renames.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, substring_index, when
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from tillstream.operators.filters import min_max_filter
from tillstream.operators.joins import join_null_safe
from tillstream.sources.folders import Folder
from tillstream.sources.schemas import create_empty_df

_DEFINITION_FILE = "_table.json"
_LAYOUT_VERSION = 2
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPACTION = "fold"
_DAY_COLUMN = "table_day"
_DAYS_METADATA_FILE = "_days.json"
_UNDATED_PARTITION = "undated"
_DELETED_COLUMN = "_deleted"


class ResultTable(ABC):
    """A directory of committed writes. If ``name`` is set, a temp view always exposes the latest data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str] | None,
        name: str | None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema.toNullable()
        self.keys = keys
        self.name = name
        self._define()

    @abstractmethod
    def has(self, label: object) -> bool:
        """Return whether a write with this label has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""

    def _define(self) -> None:
        definition = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "layout": _LAYOUT_VERSION,
        }
        metadata = self.folder.first_value(_DEFINITION_FILE, lambda: definition)
        if metadata["keys"] and metadata.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.path} was written in an older layout; build it again in a new folder"
            )
        stored_schema = StructType.fromJson(metadata["schema"]).simpleString()
        if (stored_schema, metadata["keys"]) != (self.schema.simpleString(), self.keys):
            raise ValueError(
                f"{self.path} holds another table: {stored_schema} with keys {metadata['keys']}"
            )

    def _write_draft(self, rows: DataFrame, *partition_by: str) -> str:
        """Write rows to a new hidden staging directory and return its name."""
        staging_dir = f"_draft-{uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_dir}")
        return staging_dir


class AppendTable(ResultTable):
    """An append-only table, stored as a plain Parquet directory partitioned by ``delivery`` (the batch ID)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema, None, name)
        self._is_empty = not self.folder.names()
        self._offer_to_sql()

    def has(self, label: int) -> bool:
        return self.folder.contains(f"delivery={label:d}")

    def read(self) -> DataFrame:
        return self.read_deliveries().drop("delivery")

    def read_deliveries(self) -> DataFrame:
        """Read all rows, including the ``delivery`` partition column."""
        read_schema = StructType(list(self.schema)).add("delivery", "long")
        if self._is_empty and not self.folder.names():
            return create_empty_df(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(self.path)

    def read_delivery(self, delivery: int) -> DataFrame:
        """Read the rows of one committed micro-batch."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/delivery={delivery:d}"
        )

    def append(self, rows: DataFrame, delivery: int) -> None:
        """Append a micro-batch, unless it has already been committed."""
        if self.has(delivery):
            return
        self.folder.rename(
            self._write_draft(rows.to(self.schema)), f"delivery={delivery:d}"
        )
        if self._is_empty:
            self._is_empty = False
            self._offer_to_sql()

    def _offer_to_sql(self) -> None:
        if self.name and self._is_empty:
            create_empty_df(self.spark, self.schema).createOrReplaceTempView(self.name)
        elif self.name:
            # A SQL-defined view lists the directory on every query, so it needs no refresh after later appends.
            columns = ", ".join(map(_quote_identifier, self.schema.names))
            select_sql = f"SELECT {columns} FROM parquet.{_quote_identifier(self.path)}"
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {_quote_identifier(self.name)} AS {select_sql}"
            )


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> _Version:
        number, kind, label = folder_name.removeprefix("version=").split("-", 2)
        return cls(int(number), kind, label)

    @property
    def folder_name(self) -> str:
        return f"version={self.number:010d}-{self.kind}-{self.label}"


class VersionedTable(ResultTable):
    """A table that supports full overwrites and, if it has ``keys``, merge-on-read upserts.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the table size.
    Base files are partitioned by day on the first date or timestamp key. Reads merge the change files into
    the affected partitions, and after ``max_changes`` upserts only those partitions are compacted.
    Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        name: str | None = None,
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema, list(keys), name)
        self._max_changes = max_changes
        self._no_rows = create_empty_df(spark, self.schema)
        date_keys = [
            key
            for key in self.keys
            if isinstance(self.schema[key].dataType, (DateType, TimestampNTZType))
        ]
        self._day_key = date_keys[0] if date_keys else None
        self._labels: set[str] = set()
        self._next_number = 0
        self._settled_folder_of_day: dict[str, str] = {}
        self._days_of_changes: dict[str, set[str]] = {}
        self._superseded: list[str] = []
        for folder_name in self.folder.names():
            self._note(_Version.parse(folder_name))
        self._offer_to_sql()

    @property
    def labels(self) -> set[str]:
        """The labels of all committed writes."""
        return {unquote(label) for label in self._labels if label}

    def has(self, label: object) -> bool:
        return label is not None and _encode_label(label) in self._labels

    def read(self) -> DataFrame:
        return self._read(None, lambda rows: rows)

    def read_near(self, lookup_df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the current rows that satisfy ``where`` and match ``lookup_df`` on the key columns it contains.

        The scan is pruned to the days in ``lookup_df`` or, without a day key, to the range of its first key.
        ``where`` is pushed down to the files, so once a key satisfies it, all later writes of that key must too.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        days = self._days_in(lookup_df) if self._day_key in join_keys else None
        predicate = (
            min_max_filter(lookup_df, join_keys[0]) if days is None else lit(True)
        )
        if where is not None:
            predicate &= where
        keys_df = lookup_df.select(join_keys).distinct()
        return self._read(
            days,
            lambda rows: join_null_safe(
                rows.where(predicate), keys_df, join_keys, "left_semi"
            ),
        )

    def superseded_files(self) -> list[str]:
        """Return glob patterns for files that new reads no longer need, so that an external cleanup can expire them.

        Their directories must be kept, because the directory names serve as the commit log.
        """
        return [f"{self.path}/{name}/*.parquet" for name in self._superseded]

    def replace(self, rows: DataFrame, label: object = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows.to(self.schema), _SNAPSHOT, label)

    def upsert(
        self, rows: DataFrame, label: object = None, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys, so it can only be replaced")
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        if delete_where is not None:
            columns.append(when(delete_where, True).alias(_DELETED_COLUMN))
        self._commit(rows.select(columns), _CHANGES, label)
        if len(self._days_of_changes) >= self._max_changes:
            self._commit(
                self._read(
                    set().union(*self._days_of_changes.values()), lambda rows: rows
                ),
                _COMPACTION,
                None,
            )

    def merge(
        self,
        rows: DataFrame,
        label: object,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge partial aggregates into the existing rows by key, using one aggregate function per column."""
        if self.has(label):
            return
        union_df = rows.unionByName(self.read_near(rows))
        self.upsert(
            union_df.groupBy(self.keys).agg(
                *[fn(name).alias(name) for name, fn in agg_funcs.items()]
            ),
            label,
        )

    def _day(self) -> Column:
        return coalesce(
            col(self._day_key).cast("date").cast("string"), lit(_UNDATED_PARTITION)
        ).alias(_DAY_COLUMN)

    def _days_in(self, rows: DataFrame) -> list[str]:
        return [day for (day,) in rows.select(self._day()).distinct().collect()]

    def _read(
        self,
        days: Collection[str] | None,
        scan_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read the current rows for ``days`` (all days if None), applying ``scan_filter`` before merging changes."""
        base_dirs = {
            day: name
            for day, name in self._settled_folder_of_day.items()
            if days is None or day in days
        }
        change_dirs = [
            name
            for name, change_days in self._days_of_changes.items()
            if days is None or not change_days.isdisjoint(days)
        ]
        affected_days = set().union(
            *(self._days_of_changes[name] for name in change_dirs)
        )
        unaffected_df = scan_filter(
            self._scan(
                [name for day, name in base_dirs.items() if day not in affected_days]
            )
        )
        if not change_dirs:
            return unaffected_df
        changes_df = self._newest(scan_filter(self._scan_changes(change_dirs)))
        affected_df = scan_filter(
            self._scan(
                [name for day, name in base_dirs.items() if day in affected_days]
            )
        )
        unchanged_df = join_null_safe(
            affected_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        return (
            changes_df.where(col(_DELETED_COLUMN).isNull())
            .select(self.schema.names)
            .union(unchanged_df)
            .union(unaffected_df)
        )

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._no_rows
        )

    def _scan_changes(self, change_dirs: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_DELETED_COLUMN, "boolean")
            .add("version", "string")
        )
        paths = [f"{self.path}/{name}" for name in change_dirs]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        version_number = substring_index("version", "-", 1).cast("long")
        value_cols = [
            name
            for name in [*self.schema.names, _DELETED_COLUMN]
            if name not in self.keys
        ]
        return changes_df.groupBy(self.keys).agg(
            *[max_by(name, version_number).alias(name) for name in value_cols]
        )

    def _commit(self, rows: DataFrame, kind: str, label: object) -> None:
        if self.has(label):
            return
        version = _Version(
            self._next_number, kind, "" if label is None else _encode_label(label)
        )
        partition_cols = [_DAY_COLUMN] if self._day_key and kind != _CHANGES else []
        if partition_cols:
            rows = rows.select("*", self._day()).hint("rebalance", _DAY_COLUMN)
        # Sorting by key lets Parquet skip pages when filtering on the leading key.
        staging_dir = self._write_draft(
            (
                rows.sortWithinPartitions(partition_cols + self.keys)
                if self.keys
                else rows
            ),
            *partition_cols,
        )
        if kind == _CHANGES:
            days = (
                self._days_in(self._scan([f"{staging_dir}/*.parquet"]))
                if self._day_key
                else [_UNDATED_PARTITION]
            )
            self.folder.child(staging_dir).write_text(
                _DAYS_METADATA_FILE, json.dumps(days)
            )
        self.folder.rename(staging_dir, version.folder_name)
        self._note(version)
        self._offer_to_sql()

    def _note(self, version: _Version) -> None:
        name = version.folder_name
        folder = self.folder.child(version.folder_name)
        self._labels.add(version.label)
        self._next_number = version.number + 1
        if version.kind == _CHANGES:
            self._days_of_changes[name] = set(
                json.loads(folder.read_text(_DAYS_METADATA_FILE))
            )
            return
        new_dirs = (
            {day.partition("=")[2]: f"{name}/{day}" for day in folder.names()}
            if self._day_key
            else {_UNDATED_PARTITION: name}
        )
        base_dirs = self._settled_folder_of_day
        rewritten_days = (
            set(base_dirs)
            if version.kind == _SNAPSHOT
            else set().union(*self._days_of_changes.values())
        )
        self._superseded += [
            *(base_dirs.pop(day) for day in sorted(rewritten_days & base_dirs.keys())),
            *self._days_of_changes,
        ]
        self._days_of_changes = {}
        base_dirs.update(new_dirs)

    def _offer_to_sql(self) -> None:
        if self.name:
            self.read().createOrReplaceTempView(self.name)


def write_result_table(
    rows: DataFrame, path: str, name: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with a batch job's result and return the stored rows."""
    table = VersionedTable(rows.sparkSession, path, rows.schema, name=name)
    table.replace(rows)
    return table.read()


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any result table, even while a job is still writing to it."""
    metadata = json.loads(Folder(spark, path).read_text(_DEFINITION_FILE))
    schema = StructType.fromJson(metadata["schema"])
    keys = metadata["keys"]
    return (
        AppendTable(spark, path, schema)
        if keys is None
        else VersionedTable(spark, path, schema, keys)
    ).read()


def _encode_label(label: object) -> str:
    return quote(str(label), safe="")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
