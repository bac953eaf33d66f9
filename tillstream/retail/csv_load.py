"""Parse the shops' CSV exports into invoice lines and load them nightly into one typed table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import bool_or, count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.functions.money import is_cost_overflow
from tillstream.session import cached
from tillstream.sources import csv_files, csv_headers
from tillstream.sources.file_streams import create_stream_reader
from tillstream.sources.result_tables import AppendTable, ResultTable
from tillstream.sources.schemas import INVOICE_CSV_HEADER, INVOICE_LINE
from tillstream.streaming.settings import StreamSettings
from tillstream.streaming.sinks import LiveTable, for_each_delivery

RETAIL_TABLE = "retail_table"
QUARANTINE = "quarantine"
COST_TOO_LARGE = "cost too large"

_ALL_NEW_FILES = StreamSettings(files_per_delivery=None)
_LOADED_LINE_SCHEMA = StructType(
    [*StructType().add("file_name", "string"), *INVOICE_LINE]
)
_REJECTED_LINE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("raw_line", "string")
    .add("problem", "string")
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvLayout:
    """Layout of the seven invoice line columns in a daily file. Defaults to the shops' export format.

    Attributes:
        headings: column names used in the files, in ``INVOICE_LINE`` order.
        by_header: resolve columns from each file's header, ignoring order, case and extra columns, and accept any
            line separator, scientific notation and fractional seconds. Otherwise expect exactly these fields, in order.
        line_end: line separator used when ``by_header`` is false.
    """

    headings: tuple[str, ...] = INVOICE_CSV_HEADER
    by_header: bool = False
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if len(self.headings) != len(INVOICE_LINE):
            raise ValueError(f"give one heading for each of {INVOICE_LINE.names}")

    def lines(
        self, reader: DataFrameReader | DataStreamReader, folder: str
    ) -> DataFrame:
        """Read the raw text lines of a folder or glob as a batch or streaming DataFrame."""
        if self.by_header:
            return csv_headers.text_lines(reader, folder)
        return csv_files.data_lines(reader, folder, self.headings, self.line_end)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``lines`` of complete files into typed rows or rejection reasons, like ``csv_files.parse_lines``."""
        if self.by_header:
            column_to_header = dict(
                zip(csv_files.text_columns(INVOICE_LINE), self.headings)
            )
            fields = csv_headers.split_by_header(
                lines, csv_headers.headers(lines, self.headings), column_to_header
            )
            parsed = csv_files.type_fields(fields, INVOICE_LINE, loose=True)
        else:
            parsed = csv_files.parse_lines(lines, INVOICE_LINE)
        return csv_files.mark_rejected(parsed, is_cost_overflow(), COST_TOO_LARGE)


SHOP_LAYOUT = CsvLayout()


def start_csv_load(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StreamSettings = _ALL_NEW_FILES,
    layout: CsvLayout = SHOP_LAYOUT,
) -> LiveTable:
    """Append valid lines from new daily files to ``retail_table`` and rejected lines to ``quarantine``.

    Both are folders in ``output_folder``, and ``retail_table`` can be queried by name in SQL. Processed
    files are checkpointed, so a rerun loads only new files.
    """
    lines = layout.lines(
        create_stream_reader(spark, settings.files_per_delivery), input_folder
    )
    table = AppendTable(
        spark, f"{output_folder}/{RETAIL_TABLE}", _LOADED_LINE_SCHEMA, RETAIL_TABLE
    )
    return for_each_parsed_delivery(
        lines,
        layout.parse,
        f"{output_folder}/{QUARANTINE}",
        table,
        table.append,
        settings,
    )


@dataclass(frozen=True)
class ParseFastPath:
    """A cheaper parser for the initial micro-batches of a stream.

    Attributes:
        refuted_by: true for a rejected line that shows ``parse`` cannot handle its micro-batch. That
            micro-batch and all later ones fall back to the regular parser.
    """

    parse: Callable[[DataFrame], DataFrame]
    refuted_by: Column


def for_each_parsed_delivery(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    quarantine_path: str,
    table: ResultTable,
    write: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    fast_path: ParseFastPath | None = None,
) -> LiveTable:
    """Like ``for_each_delivery``, but parse raw text and write the valid rows. Quarantine, count and log the rest."""
    quarantine = AppendTable(lines.sparkSession, quarantine_path, _REJECTED_LINE_SCHEMA)

    def write_batch(valid_df: DataFrame, rejected_df: DataFrame, batch_id: int) -> None:
        quarantine.append(rejected_df, batch_id)
        if rejected_count := quarantine.read_delivery(batch_id).count():
            _log.warning(
                "%d lines of delivery %d were rejected; see %s",
                rejected_count,
                batch_id,
                quarantine.path,
            )
        write(valid_df, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal fast_path
        if fast_path:
            with cached(
                csv_files.clear_valid_raw_lines(fast_path.parse(batch_df))
            ) as parsed:
                rejected_df = csv_files.rejected_lines(parsed)
                rejected_count, needs_fallback = rejected_df.agg(
                    count("*"), bool_or(fast_path.refuted_by)
                ).first()
                if not needs_fallback:
                    write_batch(
                        csv_files.valid_rows(parsed),
                        rejected_df if rejected_count else rejected_df.limit(0),
                        batch_id,
                    )
                    return
            fast_path = None
        with cached(csv_files.clear_valid_raw_lines(parse(batch_df))) as parsed:
            write_batch(
                csv_files.valid_rows(parsed), csv_files.rejected_lines(parsed), batch_id
            )

    return for_each_delivery(lines, table, process_batch, settings)
