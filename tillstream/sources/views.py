"""Run SQL queries against DataFrames registered as temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temp views and run the SQL ``text``. Streaming inputs yield a streaming result."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
