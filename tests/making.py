"""Helpers for building small test rows, DataFrames and streams. All data is synthetic."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.operators import salting
from tillstream.session import session_conf
from tillstream.sources import schemas
from tillstream.sources.file_streams import read_parquet_stream
from tillstream.streaming.settings import StreamSettings

START = datetime(2024, 1, 1)
HEADER = ",".join(schemas.INVOICE_CSV_HEADER)
IN_MEMORY_SETTINGS = StreamSettings(state_partitions=2, state_on_disk=False)


def time_at(
    hours: float = 0, minutes: float = 0, seconds: float = 0, days: int = 0
) -> datetime:
    """Return the timestamp at the given offset from 00:00 on Monday, 1 January 2024."""
    return START + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return time_at(days=offset).date()


class Line(NamedTuple):
    """An invoice line with valid defaults that tests can override."""

    line_id: int = 0
    file_date: date = START.date()
    invoice_no: str | None = "1"
    stock_code: str | None = "A"
    description: str | None = "mug"
    quantity: int | None = 1
    invoice_date: datetime | None = START
    unit_price: float | None = 1.0
    customer_id: int | None = 1


def make_impression(ad_id: int | None, offset_seconds: float, lag: float = 1) -> tuple:
    return (
        ad_id,
        time_at(seconds=offset_seconds),
        time_at(seconds=offset_seconds + lag),
        "/news/today",
        "phone",
    )


def make_click(ad_id: int | None, offset_seconds: float, lag: float = 1) -> tuple:
    return ad_id, time_at(seconds=offset_seconds), time_at(seconds=offset_seconds + lag)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    return make_df(spark, lines, schemas.RETAIL_LINES)


def write_parquet(path: Path, rows: Iterable[tuple], schema: StructType) -> None:
    pq.write_table(_arrow_table(rows, schema), path)


def _arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-input code paths: shuffle joins and salted batch joins."""
    with (
        session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(salting, "MIN_ROWS_PER_SALT", 1),
    ):
        yield


class LandingDirectory:
    """A streaming source directory whose files are added with increasing modification times."""

    def __init__(self, directory: Path, schema: StructType = schemas.RETAIL_LINES):
        directory.mkdir()
        self.folder = directory
        self.path = str(directory)
        self.schema = schema
        self._stamp = int(time.time())

    def put(self, *rows: tuple) -> Path:
        """Add a Parquet file."""
        return self._arrive(
            f"{self._stamp}.parquet",
            lambda staging_path: write_parquet(staging_path, rows, self.schema),
        )

    def put_csv(self, file_name: str, *lines: str) -> Path:
        """Add a CSV file with the invoice header."""
        text = "".join(f"{line}\n" for line in (HEADER, *lines))
        return self._arrive(
            file_name, lambda staging_path: staging_path.write_bytes(text.encode())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.path, self.schema)

    def _arrive(self, file_name, write_fn) -> Path:
        staging_path = self.folder / f"_{file_name}"
        write_fn(staging_path)
        os.utime(staging_path, (self._stamp, self._stamp))
        self._stamp += 1
        return staging_path.rename(self.folder / file_name)
