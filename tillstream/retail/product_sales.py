"""Streaming sales totals per product from a CSV export with an inferred schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_sum
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillstream.functions.money import MAX_COST, cost_sum
from tillstream.retail.csv_load import (
    QUARANTINE,
    COST_TOO_LARGE,
    ParseFastPath,
    for_each_parsed_delivery,
)
from tillstream.session import cached
from tillstream.sources import csv_files, csv_headers, csv_schema
from tillstream.sources.file_streams import create_stream_reader
from tillstream.sources.result_tables import VersionedTable
from tillstream.sources.schemas import INVOICE_LINE, create_empty_df
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import LiveTable

PRODUCT_SALES = "product_sales"

# Maps each required CSV header name to its target column.
_REQUIRED_COLUMNS = {
    "stockcode": "stock_code",
    "quantity": "quantity",
    "unitprice": "unit_price",
    "invoicedate": "invoice_date",
}
# These types are never inferred: codes may all look numeric, prices may all be integers so far, and
# one bad line must be quarantined rather than widen its column to string.
_TYPE_OVERRIDES = {
    "stockcode": StringType(),
    "invoiceno": StringType(),
    "quantity": LongType(),
    "unitprice": DoubleType(),
    "invoicedate": TimestampNTZType(),
}
_MERGE_AGGREGATES = {
    "line_count": F.sum,
    "total_quantity": try_sum,
    "total_cost": try_sum,
    "last_time": F.max,
}
# All reused headers are broadcast for every micro-batch. Above this file count, each batch scans its own files instead.
_MAX_REUSED_HEADERS = 10_000


class HeaderScan(NamedTuple):
    """A snapshot of the lines in a folder's files and the headers detected in them."""

    lines: DataFrame
    headers: DataFrame


def start_product_sales(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Stream a folder of CSV files and maintain per-product totals in ``product_sales``.

    The first run infers the schema from the existing files and saves it in ``output_folder``. Files
    need the columns StockCode, Quantity, UnitPrice and InvoiceDate, in any order and case. Invalid
    lines go to ``product_sales_quarantine``.
    """
    header_scan = None
    try:
        schema = csv_schema.load_schema(spark, output_folder)
    except FileNotFoundError:
        header_scan = scan_export_headers(spark, input_folder)
        schema = infer_export_schema(spark, input_folder, header_scan)
        csv_schema.save_schema(spark, schema, output_folder)
    totals_schema = sales_per_product(create_empty_df(spark, INVOICE_LINE)).schema
    table = VersionedTable(
        spark,
        f"{output_folder}/{PRODUCT_SALES}",
        totals_schema,
        ["stock_code"],
        PRODUCT_SALES,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.select(
            [col(heading).alias(name) for heading, name in _REQUIRED_COLUMNS.items()]
        )
        with cached(sales_per_product(lines)) as sales:
            table.merge(sales, batch_id, _MERGE_AGGREGATES)

    # Spark cannot prune the columns of a cached micro-batch, and optional columns never invalidate a line.
    required_schema = StructType(
        [field for field in schema if field.name.lower() in _REQUIRED_COLUMNS]
    )
    raw_lines = csv_headers.text_lines(
        create_stream_reader(spark, settings.files_per_delivery), input_folder
    )
    quarantine_path = f"{output_folder}/{PRODUCT_SALES}_{QUARANTINE}"
    fast_path = (
        _cached_headers_fast_path(header_scan, required_schema) if header_scan else None
    )
    return for_each_parsed_delivery(
        raw_lines,
        lambda lines: _parse(lines, required_schema),
        quarantine_path,
        table,
        merge_batch,
        settings,
        fast_path,
    )


def sales_per_product(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity, revenue and latest sale time per product."""
    return lines.groupBy("stock_code").agg(
        count("*").alias("line_count"),
        try_sum("quantity").alias("total_quantity"),
        cost_sum().alias("total_cost"),
        F.max("invoice_date").alias("last_time"),
    )


def scan_export_headers(spark: SparkSession, folder: str) -> HeaderScan:
    """Detect the header of each file in a folder. This requires a full scan."""
    lines = csv_headers.text_lines(spark.read, folder)
    return HeaderScan(lines, csv_headers.headers(lines, list(_REQUIRED_COLUMNS)))


def infer_export_schema(
    spark: SparkSession, folder: str, searched: HeaderScan | None = None
) -> StructType:
    """Infer a schema from a folder's files, giving each header column the narrowest type that fits unless overridden."""
    lines, headers = searched or scan_export_headers(spark, folder)
    headings = {
        f"column_{index}": name
        for index, name in enumerate(
            csv_headers.heading_names(headers) or _REQUIRED_COLUMNS
        )
    }
    columns_to_infer = {
        column: name
        for column, name in headings.items()
        if name.lower() not in _TYPE_OVERRIDES
    }
    types = dict(_TYPE_OVERRIDES)
    if columns_to_infer:
        fields = csv_headers.split_by_header(lines, headers, columns_to_infer)
        inferred_schema = csv_schema.merge_file_schemas(
            csv_schema.infer_types(fields, list(columns_to_infer), loose=True),
            list(columns_to_infer),
        )
        types.update(
            {
                columns_to_infer[field.name].lower(): field.dataType
                for field in inferred_schema
            }
        )
    return StructType(
        [StructField(name, types[name.lower()]) for name in headings.values()]
    )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the export's valid rows as a batch DataFrame, using the same schema as the stream."""
    return csv_files.valid_rows(
        _parse(csv_headers.text_lines(spark.read, folder), schema)
    )


def _cached_headers_fast_path(
    searched: HeaderScan, schema: StructType
) -> ParseFastPath | None:
    """Build a fast path that reuses scanned headers, so the first micro-batches do not rescan the same files.

    A file that was added or changed layout since the scan is detected when its header is rejected as a data line.
    """
    if not 0 < len(searched.lines.inputFiles()) <= _MAX_REUSED_HEADERS:
        return None
    headers = broadcast(searched.headers)
    return ParseFastPath(
        lambda lines: _parse(lines, schema, headers),
        refuted_by=csv_headers.is_header(list(_REQUIRED_COLUMNS)),
    )


def _parse(
    lines: DataFrame, schema: StructType, headers: DataFrame | None = None
) -> DataFrame:
    """Parse lines by header. An unparseable value rejects the line if its column is required, and is null otherwise."""
    if headers is None:
        headers = csv_headers.headers(lines, list(_REQUIRED_COLUMNS))
    data_schema = StructType(
        [field for field in schema if field.name.lower() not in csv_files.LINE_COLUMNS]
    )
    headings = dict(zip(csv_files.text_columns(data_schema), data_schema.names))
    fields = csv_headers.split_by_header(lines, headers, headings)
    optional = [
        name for name in data_schema.names if name.lower() not in _REQUIRED_COLUMNS
    ]
    parsed = csv_files.type_fields(fields, data_schema, loose=True, optional=optional)
    return csv_files.mark_rejected(
        parsed, F.abs(col("quantity") * col("unitprice")) >= MAX_COST, COST_TOO_LARGE
    )
