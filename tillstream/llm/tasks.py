"""Running array code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tillstream.llm.ragged import Ragged, run_lengths, is_run_start
from tillstream.sources.folders import Folder, create_scratch_folder

# Working arrays take some tens of bytes for each byte of text.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship this package, and have Spark hand it two slices at a time unless the session sets a batch size itself.

    Spark's own batches reach 64 MB, of which every task holds several copies outside the executor's heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    _ship_library(spark)


def release_memory() -> None:
    """Give freed arrays back to the system. A Python worker outlives its task, and would stay at its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _ship_library(spark: SparkSession) -> None:
    """Let the executors import this package. One that was itself loaded from an archive is already shipped."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.write_bytes(name, content.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def text_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a text; none for a null."""
    return coalesce(col(text).cast("binary"), lit(b""))


def make_binary_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function of a binary column without nulls and any further ones.

    ``compute`` gets the bytes as a ``Ragged`` and the rest as Arrow arrays, and returns one value per row.
    """

    def over_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for arguments in _slice_columns(
                columns if isinstance(columns, tuple) else [columns], SLICE_BYTES
            ):
                yield compute(*arguments)
        release_memory()

    prepare_session(spark)
    over_batches.__name__ = compute.__name__
    # It is repeatable, but Spark would otherwise run it once for a filter on its result and again for the result.
    return arrow_udf(over_batches, result_type).asNondeterministic()


def map_bytes(
    rows: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``bytes_function`` over all columns of ``rows``, but ``compute`` returns columns of any length by name."""

    def over_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(compute(*arguments))
            for arguments in slice_batches(batches, slice_bytes)
        )

    return map_batches(rows, over_batches, schema)


def map_batches(rows: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """Turn each partition's Arrow batches into others."""

    def over_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        release_memory()

    prepare_session(rows.sparkSession)
    return rows.mapInArrow(over_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple]:
    """The columns of batches in slices of about ``slice_bytes`` of the first. A longer value stays whole."""
    for batch in batches:
        yield from _slice_columns(batch.columns, slice_bytes)


def _slice_columns(columns: Iterable[pa.Array], slice_bytes: int) -> Iterator[tuple]:
    content, *others = columns
    is_first = is_run_start(Ragged.from_binary(content).starts // slice_bytes)
    for start, count in zip(np.flatnonzero(is_first), run_lengths(is_first)):
        yield Ragged.from_binary(content.slice(start, count)), *(
            other.slice(start, count) for other in others
        )
