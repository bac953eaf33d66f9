"""Queries over daily CSV files, either restored from archived store exports or exported from the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.money import decimals_to_doubles
from tillstream.plans.retail import (
    COST_SQL,
    COSTED_LINES_SQL,
    format_spend_report,
    purchase_summary_sql,
    window_spend_sql,
)
from tillstream.retail.batch_report import run_batch_report
from tillstream.retail.csv_export import (
    export_day_files,
    read_day_files,
    stream_day_files,
)
from tillstream.retail.csv_load import start_csv_load
from tillstream.retail.live_totals import start_daily_takings, start_purchase_stream
from tillstream.retail.spend import daily_takings
from tillstream.session import task_width
from tillstream.sources import csv_files, csv_schema
from tillstream.sources.folders import create_scratch_folder
from tillstream.sources.schemas import INVOICE_CSV_HEADER
from tillstream.sources.tables import read_retail_csv_lines, read_retail_lines
from tillstream.streaming.replay import estimate_state_partitions
from tillstream.streaming.settings import StreamSettings

_FILES_PER_TASK = 4

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_FIELDS_SQL = f"""(
    SELECT file_name, [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)] AS f
    FROM retail_csv_lines
    WHERE line_no > 1 AND regexp_full_match(raw_line, '{",".join([_FIELD_PATTERN] * 7)}'))"""

VALID_CSV_LINES_SQL = f"""
    SELECT file_name, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           CASE WHEN regexp_full_match(f[4], '{_INTEGER_PATTERN}') THEN try_cast(f[4] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(f[5], '{_TIME_PATTERN}') THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
           CASE WHEN regexp_full_match(f[6], '{_DECIMAL_PATTERN}') THEN try_cast(f[6] AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(f[7], '{_INTEGER_PATTERN}') THEN try_cast(f[7] AS BIGINT) END AS customer_id
    FROM {_FIELDS_SQL}
    WHERE (f[4] IS NULL OR quantity IS NOT NULL) AND (f[5] IS NULL OR invoice_date IS NOT NULL)
      AND (f[6] IS NULL OR unit_price IS NOT NULL) AND (f[7] IS NULL OR customer_id IS NOT NULL)"""


def _restore_day_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = f"{create_scratch_folder(spark, 'day-files')}/csv"
    csv_files.restore_files(
        read_retail_csv_lines(spark, data_dir), csv_dir, INVOICE_CSV_HEADER
    )
    return csv_dir


def _export_day_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = f"{create_scratch_folder(spark, 'export')}/csv"
    export_day_files(read_retail_lines(spark, data_dir), csv_dir)
    return csv_dir


def catch_up_settings(lines: DataFrame) -> StreamSettings:
    """Build stream settings sized for ``lines``, capping micro-batches at a few files per task for any backlog."""
    spark = lines.sparkSession
    num_partitions = estimate_state_partitions(spark, lines.count())
    return StreamSettings(
        _FILES_PER_TASK * task_width(spark), state_partitions=num_partitions
    )


def retail_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily CSV files into a typed table and return it, quarantining malformed rows."""
    csv_dir = _restore_day_files(spark, data_dir)
    settings = catch_up_settings(read_retail_csv_lines(spark, data_dir))
    return start_csv_load(
        spark, csv_dir, create_scratch_folder(spark, "csv-load"), settings
    ).finish()


CSV_PURCHASE_SUMMARY_SQL = purchase_summary_sql(f"({VALID_CSV_LINES_SQL})")


def retail_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over the daily CSV files and return its purchase summary."""
    return run_batch_report(
        spark,
        _restore_day_files(spark, data_dir),
        create_scratch_folder(spark, "batch-report"),
    ).summary


_COSTED_CSV_LINES_SQL = f"(SELECT *, {COST_SQL} AS cost FROM ({VALID_CSV_LINES_SQL}))"
CSV_HOURLY_SPEND_SQL = (
    f"SELECT * FROM {window_spend_sql('1 hour', _COSTED_CSV_LINES_SQL)}"
)


def purchase_stream_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily CSV files into the live table of hourly customer spend and return its final state."""
    csv_dir = _restore_day_files(spark, data_dir)
    settings = catch_up_settings(read_retail_csv_lines(spark, data_dir))
    job = start_purchase_stream(
        spark,
        csv_dir,
        create_scratch_folder(spark, "purchase-stream"),
        settings=settings,
    )
    return format_spend_report(job.finish())


CSV_COLUMN_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_name, unnest({list(INVOICE_CSV_HEADER)}) AS column_name, unnest(f) AS v FROM {_FIELDS_SQL}),
    scopes AS (
        FROM cells UNION ALL SELECT NULL, column_name, v FROM cells
        UNION ALL SELECT NULL, unnest({list(INVOICE_CSV_HEADER)}), NULL)
    SELECT file_name, column_name,
           CASE count(v)
               WHEN 0 THEN 'string'
               WHEN count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '{_INTEGER_PATTERN}')) THEN 'int'
               WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '{_INTEGER_PATTERN}')) THEN 'bigint'
               WHEN count(v) FILTER (regexp_full_match(v, '{_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?')) THEN 'double'
               WHEN count(try_cast(v AS TIMESTAMP)) FILTER (regexp_full_match(v, '{_TIME_PATTERN}')) THEN 'timestamp'
               ELSE 'string'
           END AS inferred_type,
           count(v) AS filled_count
    FROM scopes GROUP BY file_name, column_name"""


def retail_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types per file and across all files, saving the overall schema for downstream readers."""
    lines = read_retail_csv_lines(spark, data_dir).where(col("line_no") > 1)
    return csv_schema.run_inference(
        lines, INVOICE_CSV_HEADER, create_scratch_folder(spark, "csv-schema")
    )


DAILY_TAKINGS_SQL = f"""
    SELECT invoice_day, count(*) AS line_count, sum(cost)::DOUBLE AS total_cost
    FROM {COSTED_LINES_SQL} GROUP BY invoice_day"""


def csv_scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export invoice lines to daily CSV files, read them back with schema inference and compute daily revenue."""
    return decimals_to_doubles(
        daily_takings(read_day_files(spark, _export_day_files(spark, data_dir)))
    )


def csv_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exported daily CSV files using their inferred schema and return the final daily revenue."""
    csv_dir = _export_day_files(spark, data_dir)
    settings = catch_up_settings(read_retail_lines(spark, data_dir))
    lines = stream_day_files(spark, csv_dir, settings.files_per_delivery)
    return decimals_to_doubles(
        start_daily_takings(
            lines, create_scratch_folder(spark, "takings"), "daily_takings", settings
        ).finish()
    )
