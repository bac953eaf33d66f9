"""Exchange clean daily CSV files with tools that rely on schema inference."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.functions import clock
from tillstream.sources import csv_files
from tillstream.sources.schemas import INVOICE_CSV_HEADER, INVOICE_LINE


def export_day_files(lines: DataFrame, folder: str) -> None:
    """Write lines to a new folder as CSV with the shops' header, partitioned by ``file_date``.

    Multiline records are not allowed, so line breaks in string columns are replaced with spaces.
    """

    def replace_line_breaks(field: StructField) -> Column:
        return (
            regexp_replace(field.name, r"[\r\n]", " ")
            if field.dataType == StringType()
            else col(field.name)
        )

    columns = [
        replace_line_breaks(field).alias(header_name)
        for field, header_name in zip(INVOICE_LINE, INVOICE_CSV_HEADER)
    ]
    csv_files.write_csv(
        lines.select("file_date", *columns), folder, partition_by=["file_date"]
    )


def read_day_files(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines from a folder or glob of clean files, allowing any column order and extra columns."""
    return _as_invoice_lines(
        csv_files.read_csv(spark, path, _infer_schema(spark, path))
    )


def stream_day_files(
    spark: SparkSession, path: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream invoice lines from clean files, using the schema inferred from the existing files."""
    return _as_invoice_lines(
        csv_files.stream_csv(spark, path, _infer_schema(spark, path), files_per_batch)
    )


def _infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the CSV schema, falling back to our own export schema if there are no files yet.

    Codes, names and invoice numbers remain strings even when they look numeric.
    """
    string_columns = {
        name.lower()
        for name, field in zip(INVOICE_CSV_HEADER, INVOICE_LINE)
        if field.dataType == StringType()
    }
    try:
        inferred_schema = csv_files.read_csv(spark, path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(INVOICE_CSV_HEADER, INVOICE_LINE)
            ]
        )
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name.lower() in string_columns
                else field
            )
            for field in inferred_schema
        ]
    )


def _as_invoice_lines(df: DataFrame) -> DataFrame:
    columns = zip(INVOICE_CSV_HEADER, INVOICE_LINE)
    return clock.to_timestamp_ntz(df).select(
        [col(name).cast(field.dataType).alias(field.name) for name, field in columns]
    )
