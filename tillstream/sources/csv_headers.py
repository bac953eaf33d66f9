"""CSV parsing that resolves columns by name using each file's own header.

Columns may appear in any order and case, and extra columns are allowed. Lines end with LF, CRLF or CR.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstream.functions.csv_fields import split_all_fields
from tillstream.sources.csv_files import MALFORMED, file_name
from tillstream.sources.folders import materialize

NO_HEADER = "no header with the needed columns"


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every non-empty line, including headers, as ``raw_line`` and ``file_path``."""
    lines = reader.text(folder, recursiveFileLookup=True).where(col("value") != "")
    return lines.select("value", "_metadata.file_path").toDF("raw_line", "file_path")


def headers(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and a ``header`` array for each file with a line containing all ``required`` names.

    A file may repeat its header, but files with conflicting headers are omitted. The result is materialized
    so that Spark knows whether it is small enough to broadcast.
    """
    header_lines = _with_fields(lines.where(_line_contains(required[0]))).where(
        _contains_all("_fields", required)
    )
    file_headers = header_lines.groupBy("file_path").agg(
        F.min("_fields").alias("header"), F.max("_fields").alias("other")
    )
    return materialize(
        file_headers.where(col("header") == col("other")).drop("other"), "headers"
    )


def is_header(required: Sequence[str]) -> Column:
    """Return a predicate that is true when ``headers`` would treat ``raw_line`` as a header."""
    return _line_contains(required[0]) & _contains_all(
        split_all_fields(col("raw_line")), required
    )


def heading_names(file_headers: DataFrame) -> list[str]:
    """Return the column names in the output of ``headers``, deduplicated case-insensitively and ordered by position."""
    names = (
        file_headers.select("header")
        .distinct()
        .select(posexplode("header").alias("place", "name"))
    )
    distinct_names = (
        names.where(col("name") != "")
        .groupBy(lower("name"))
        .agg(F.min("place"), F.min("name"))
    )
    return [name for _, name in sorted(row[1:] for row in distinct_names.collect())]


def split_by_header(
    lines: DataFrame, file_headers: DataFrame, headings: Mapping[str, str]
) -> DataFrame:
    """Split data lines into string columns, where ``headings`` maps each output column to its header name.

    Each line also gets ``file_name`` and ``problem`` (null if valid). Columns missing from a file are null.
    """
    fields, header = col("_fields"), col("header")
    positions = array(
        [
            array_position(_lowercase_names(header), heading.lower()) - 1
            for heading in headings.values()
        ]
    )
    # Decoding a file name is expensive, so do it once per file, and per line only for files without a header.
    header_lookup = file_headers.withColumns(
        {"_places": positions.cast("array<int>"), "_name": file_name("file_path")}
    )
    source_file = coalesce("_name", file_name("file_path")).alias("file_name")
    data_rows = (
        _with_fields(lines)
        .join(header_lookup, "file_path", "left")
        .where(~fields.eqNullSafe(header))
    )
    problem = when(header.isNull(), NO_HEADER).when(
        size(fields) != size(header), MALFORMED
    )
    text_cols = [
        nullif(get(fields, col("_places")[index]), lit("")).alias(name)
        for index, name in enumerate(headings)
    ]
    return data_rows.select(
        source_file, "raw_line", problem.alias("problem"), *text_cols
    )


def _line_contains(name: str) -> Column:
    return col("raw_line").rlike(rf"(?i)\Q{name}\E")


def _contains_all(fields: Column | str, names: Sequence[str]) -> Column:
    return (
        size(
            array_except(
                lit([name.lower() for name in names]), _lowercase_names(fields)
            )
        )
        == 0
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    # A generator stops the optimizer from inlining the split into every downstream filter and projection.
    return lines.withColumn(
        "_fields", explode(array(split_all_fields(col("raw_line"))))
    )


def _lowercase_names(names: Column | str) -> Column:
    return transform(names, lambda name: lower(name))
