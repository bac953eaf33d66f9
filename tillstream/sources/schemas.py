"""Explicit schemas shared by the batch and streaming readers of each dataset."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

INVOICE_LINE = (
    StructType()
    .add("invoice_no", StringType())
    .add("stock_code", StringType())
    .add("description", StringType())
    .add("quantity", IntegerType())
    .add("invoice_date", TimestampNTZType())
    .add("unit_price", DoubleType())
    .add("customer_id", LongType())
)

# Header names of the INVOICE_LINE columns in the shops' CSV exports.
INVOICE_CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
)

RETAIL_LINES = StructType(
    [
        *StructType().add("line_id", LongType()).add("file_date", DateType()),
        *INVOICE_LINE,
    ]
)

RETAIL_CSV_LINES = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("raw_line", StringType())
)

AD_IMPRESSIONS = (
    StructType()
    .add("ad_id", LongType())
    .add("impression_time", TimestampNTZType())
    .add("received_time", TimestampNTZType())
    .add("page_path", StringType())
    .add("device", StringType())
)

AD_CLICKS = (
    StructType()
    .add("ad_id", LongType())
    .add("click_time", TimestampNTZType())
    .add("received_time", TimestampNTZType())
)

EVENTS = (
    StructType()
    .add("event_id", LongType())
    .add("ts", TimestampNTZType())
    .add("user_id", LongType())
    .add("event_type", StringType())
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ValueError if any required column is missing. Matching is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"the source lacks the columns {missing_cols}; it has {df.columns}"
        )
