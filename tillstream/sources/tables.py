"""Readers for the input tables, each stored as a Parquet file or directory in a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import schemas


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but uncleaned invoice lines; ``(file_date, line_id)`` defines the arrival order."""
    return spark.read.schema(schemas.RETAIL_LINES).parquet(
        f"{data_dir}/retail_lines.parquet"
    )


def read_retail_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shops' archived CSV exports, one row per raw line."""
    return spark.read.schema(schemas.RETAIL_CSV_LINES).parquet(
        f"{data_dir}/retail_csv_lines.parquet"
    )


def read_ad_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad impression events; ``received_time`` defines the arrival order."""
    return spark.read.schema(schemas.AD_IMPRESSIONS).parquet(
        f"{data_dir}/ad_impressions.parquet"
    )


def read_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad click events; ``received_time`` defines the arrival order."""
    return spark.read.schema(schemas.AD_CLICKS).parquet(f"{data_dir}/ad_clicks.parquet")


def read_ad_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both ad feeds as ``(impressions, clicks)``."""
    return read_ad_impressions(spark, data_dir), read_ad_clicks(spark, data_dir)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the generic user event log, numbered by ``event_id``."""
    return spark.read.schema(schemas.EVENTS).parquet(f"{data_dir}/events.parquet")
