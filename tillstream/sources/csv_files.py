"""Batch and streaming I/O for folders of CSV files with a header line.

``read_csv`` and ``stream_csv`` use Spark's built-in permissive reader. The ``*_lines`` readers return
raw text, so that ``parse_lines`` can accept or reject each line as a whole.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    lit,
    nullif,
    replace,
    row_number,
    size,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tillstream.functions.csv_fields import parse_as, split_fields
from tillstream.session import task_width
from tillstream.sources.file_streams import create_stream_reader

MALFORMED = "wrong field count or broken quoting"
# Metadata columns included with every parsed line.
LINE_COLUMNS = ("file_name", "raw_line", "problem")

_RFC_4180 = {"header": True, "escape": '"', "timeZone": "UTC"}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# With a separator and quote character that cannot occur in a line, the CSV reader yields whole lines.
# Unlike the text reader, it identifies each file's header, even when the file is split across tasks.
_RAW_LINE_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\n",
    "recursiveFileLookup": True,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder or glob of CSV files. Without a schema, an extra pass infers the types."""
    return spark.read.options(**_RFC_4180).csv(
        path, schema=schema, inferSchema=schema is None
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_delivery: int | None = 1,
) -> DataFrame:
    """Stream a folder or glob of CSV files with the given schema, such as one inferred by ``read_csv``."""
    return (
        create_stream_reader(spark, files_per_delivery)
        .options(**_RFC_4180)
        .csv(path, schema=schema)
    )


def write_csv(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), line_end: str = "\n"
) -> None:
    """Write CSV files that round-trip through ``read_csv``. The output folder must not already exist."""
    rows.write.partitionBy(*partition_by).options(**_RFC_4180, **_WRITE_OPTIONS).csv(
        folder, lineSep=line_end
    )


def read_lines(spark: SparkSession, folder: str, header: Sequence[str]) -> DataFrame:
    """Read lines as ``file_name`` and ``raw_line``, skipping blank lines and each file's first line.

    Only LF terminates a line. Spark logs a warning for each file that does not begin with ``header``.
    """
    return data_lines(spark.read, folder, header)


def data_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    header: Sequence[str],
    line_end: str = "\n",
) -> DataFrame:
    """Read the same rows as ``read_lines`` with a batch or streaming reader and a single configurable line separator."""
    line_schema = StructType().add(",".join(header), StringType())
    lines = (
        reader.options(**_RAW_LINE_OPTIONS)
        .schema(line_schema)
        .csv(folder, lineSep=line_end)
    )
    return lines.select(file_name(), "*").toDF("file_name", "raw_line")


def file_name(path: str = "_metadata.file_path") -> Column:
    """Extract the file name from ``path``, or the original file name for a part written by ``restore_files``."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_dir = substring_index(substring_index(path, "/", -3), "/", 1)
    # The directory name is escaped twice: once as a partition value and again in the path.
    original_name = unescape(unescape(substring_index(partition_dir, "=", -1)))
    return when(partition_dir.startswith("file_name="), original_name).otherwise(
        unescape(substring_index(path, "/", -1))
    )


def split_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split ``raw_line`` into one string column per name, setting ``problem`` on a wrong field count or bad quoting."""
    # A generator stops the optimizer from inlining the split into every downstream filter and projection.
    split = lines.withColumn(
        "_fields", explode(array(split_fields(col("raw_line"), len(names))))
    )
    text_cols = [
        nullif(get("_fields", position), lit("")).alias(name)
        for position, name in enumerate(names)
    ]
    return split.select(
        *lines.columns,
        when(size("_fields") != len(names), MALFORMED).alias("problem"),
        *text_cols,
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``problem`` column with the line's first error, or null if valid.

    Whitespace is not trimmed, and an empty field is a valid null.
    """
    return type_fields(split_lines(lines, text_columns(schema)), schema)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the raw string columns that ``type_fields`` expects, one per schema field."""
    return [f"_text_{position}" for position in range(len(schema))]


def type_fields(
    split: DataFrame,
    schema: StructType,
    loose: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Cast split fields to ``schema``. An unparseable value sets ``problem`` unless its column is ``optional``."""
    text_cols = text_columns(schema)
    values = [
        parse_as(col(text_col), field.dataType.simpleString(), loose).alias(field.name)
        for text_col, field in zip(text_cols, schema)
    ]
    typed = split.withColumn("_values", explode(array(struct(values))))
    parse_errors = [
        when(
            col(text_col).isNotNull() & col("_values")[name].isNull(),
            f"unreadable {name}",
        )
        for text_col, name in zip(text_cols, schema.names)
        if name not in optional
    ]
    return typed.select(
        "file_name",
        "raw_line",
        "_values.*",
        coalesce("problem", *parse_errors).alias("problem"),
    )


def mark_rejected(parsed: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark valid lines that match ``condition`` as rejected with the given reason."""
    return parsed.withColumn("problem", coalesce("problem", when(condition, reason)))


def clear_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid lines, so that raw text is stored only for rejected lines."""
    return parsed.withColumn(
        "raw_line", when(col("problem").isNotNull(), col("raw_line"))
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``parse_lines``."""
    return parsed.where(col("problem").isNull()).drop("raw_line", "problem")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, raw text and rejection reason."""
    return parsed.where(col("problem").isNotNull()).select(*LINE_COLUMNS)


def restore_files(
    archive: DataFrame,
    folder: str,
    header: Sequence[str],
    lines_per_part: int = 250_000,
) -> None:
    """Restore CSV files from an archive of ``(file_name, line_no, raw_line)`` rows.

    Each file becomes a folder of parts, so that large files can be written in parallel. ``header`` is
    prepended to any part that does not begin with the file's own header line.
    """
    parts = archive.withColumn("part", floor((col("line_no") - 1) / lines_per_part))
    repartitioned = parts.repartition(
        task_width(archive.sparkSession), "file_name", "part"
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy("file_name", "part").orderBy("line_no"))
        == 1
    )
    is_header = (col("line_no") == 1) & col("raw_line").rlike(r"[^\x00-\x20]")
    header_prefix = when(
        is_first_in_part & ~is_header, ",".join(header) + "\n"
    ).otherwise("")
    output_lines = repartitioned.select(
        "file_name", "part", concat(header_prefix, "raw_line")
    )
    output_lines.write.partitionBy("file_name", "part").option(
        "maxRecordsPerFile", 0
    ).text(folder)
