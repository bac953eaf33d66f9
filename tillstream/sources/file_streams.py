"""Streaming file sources. A delivery is the set of files read in one micro-batch, oldest first."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark silently skips files a week older than the newest one, which can drop restored or copied files.
_MAX_FILE_AGE = "36500d"


def create_stream_reader(
    spark: SparkSession, files_per_delivery: int | None
) -> DataStreamReader:
    """Create a stream reader limited to ``files_per_delivery`` files per micro-batch, or unlimited if None."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if files_per_delivery is None
        else reader.option("maxFilesPerTrigger", files_per_delivery)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_delivery: int | None = 1,
) -> DataFrame:
    """Recursively stream the Parquet files under ``path`` with an explicit schema."""
    return (
        create_stream_reader(spark, files_per_delivery)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files currently under ``path``; the batch equivalent of ``read_parquet_stream``."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def with_source_row_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Add a hash of each row's Parquet file name and row index, or 0 for rows from any other source.

    The hash distinguishes exact duplicates and is stable when a micro-batch is reprocessed.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            output_col, xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return df.withColumn(output_col, lit(0).cast("long"))
