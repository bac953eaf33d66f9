"""Batch job that builds the purchase summary and per-invoice reports from a folder of daily CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.filters import drop_incomplete
from tillstream.retail import summaries
from tillstream.retail.csv_load import RETAIL_TABLE, SHOP_LAYOUT, CsvLayout
from tillstream.retail.estimates import stock_code_estimates
from tillstream.session import run_concurrently
from tillstream.sources import csv_files
from tillstream.sources.folders import materialize
from tillstream.sources.result_tables import write_result_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """The stored reports keyed by folder name, and the number of rejected lines."""

    tables: dict[str, DataFrame]
    rejected_count: int

    @property
    def summary(self) -> DataFrame:
        return self.tables["purchase_summary"]


def run_batch_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rsd_percent: int = 2,
    layout: CsvLayout = SHOP_LAYOUT,
) -> BatchReport:
    """Parse the daily files once, register the valid lines as the ``retail_table`` view, and write each report.

    Rerunning the job overwrites the reports.
    """
    parsed = materialize(
        csv_files.clear_valid_raw_lines(
            layout.parse(layout.lines(spark.read, input_folder))
        ),
        "parsed",
    )
    lines = csv_files.valid_rows(parsed)
    lines.createOrReplaceTempView(RETAIL_TABLE)

    reports = {
        "rejected_lines": csv_files.rejected_lines(parsed),
        "purchase_summary": summaries.purchase_summary(lines),
        "lines_per_invoice_customer": summaries.lines_per_invoice_customer(lines),
        "invoice_quantity_stats": summaries.invoice_quantity_stats(lines),
        "stock_code_estimate": stock_code_estimates(lines, [rsd_percent]),
        "lines_without_nulls": drop_incomplete(lines),
    }
    stored_reports = run_concurrently(
        spark,
        lambda name: write_result_table(reports[name], f"{output_folder}/{name}"),
        reports,
    )
    tables = dict(zip(reports, stored_reports))
    rejected_count = tables["rejected_lines"].count()
    level = logging.WARNING if rejected_count else logging.INFO
    _log.log(level, "%d lines rejected in %s", rejected_count, input_folder)
    return BatchReport(tables, rejected_count)
