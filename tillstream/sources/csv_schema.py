"""Per-file CSV schema inference, used to identify files whose types conflict with the common schema."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillstream.functions.csv_fields import parse_as
from tillstream.sources.csv_files import split_lines
from tillstream.sources.folders import Folder
from tillstream.sources.result_tables import write_result_table

# The candidate types, from the most to the least preferred.
_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(_TYPES)}


def run_inference(lines: DataFrame, names: Sequence[str], output_dir: str) -> DataFrame:
    """Infer types from ``file_name`` and ``raw_line`` rows, then save ``column_types`` and the merged schema."""
    types_df = write_result_table(
        infer_types(split_lines(lines, names), names), f"{output_dir}/column_types"
    )
    save_schema(lines.sparkSession, merge_file_schemas(types_df, names), output_dir)
    return types_df


def infer_types(
    split: DataFrame, names: Sequence[str], loose: bool = False
) -> DataFrame:
    """Infer the narrowest type of each column, both per file and across all files (null ``file_name``).

    ``split`` has one string column per entry in ``names``. Rows with a ``problem`` and empty values are ignored.
    If ``loose`` is set, timestamps may have fractional seconds.
    """
    valid_df = split.where(col("problem").isNull())
    file_stats_df = (
        valid_df.groupBy("file_name")
        .agg(array([_type_stats(name, loose) for name in names]).alias("columns"))
        .select("file_name", inline("columns"))
    )
    all_columns_df = split.sparkSession.range(1).select(
        explode(lit(list(names))).alias("column_name")
    )
    scoped_stats_df = file_stats_df.withColumn(
        "file_name", explode(array("file_name", lit(None)))
    )
    type_mask = bit_and("fits")
    candidate_types = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return (
        scoped_stats_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("file_name", "column_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            zeroifnull(F.sum("filled_count")).alias("filled_count"),
        )
    )


def _type_stats(name: str, loose: bool) -> Column:
    """Aggregate a column's non-null count and a bitmask of the non-string types that fit all its values."""
    raw_value = col(name)
    # An overflowing cast throws inside Spark, which is slow, so check the high bits to see if a value fits an int.
    fits_int = shiftright(parse_as(raw_value, "bigint"), 31).isin(0, -1)
    type_mask = coalesce(
        fits_int.cast("int") * _TYPE_BITS["int"]
        + (_TYPE_BITS["bigint"] | _TYPE_BITS["double"]),
        when(
            parse_as(raw_value, "double", loose=True).isNotNull(), _TYPE_BITS["double"]
        ),
        when(
            parse_as(raw_value, "timestamp_ntz", loose).isNotNull(),
            _TYPE_BITS["timestamp"],
        ),
        when(raw_value.isNotNull(), 0),
    )
    non_null_count = count(raw_value).alias("filled_count")
    return struct(
        lit(name).alias("column_name"), bit_and(type_mask).alias("fits"), non_null_count
    )


def merge_file_schemas(types_df: DataFrame, names: Sequence[str]) -> StructType:
    """Build a schema compatible with all files from the output of ``infer_types``."""
    inferred = dict(
        types_df.where(col("file_name").isNull())
        .select("column_name", "inferred_type")
        .collect()
    )
    return StructType([StructField(name, _TYPES[inferred[name]]) for name in names])


def save_schema(spark: SparkSession, schema: StructType, folder: str) -> None:
    """Save a schema as a new versioned JSON file, keeping earlier versions to track schema drift."""
    schema_dir = Folder(spark, folder)
    schema_dir.write_text(
        f"schema-{len(_list_schema_files(schema_dir)):06d}.json", schema.json()
    )


def load_schema(spark: SparkSession, folder: str) -> StructType:
    """Load the latest saved schema for use with a batch or streaming reader."""
    schema_dir = Folder(spark, folder)
    schema_files = _list_schema_files(schema_dir)
    if not schema_files:
        raise FileNotFoundError(f"no schema has been saved in {folder}")
    return StructType.fromJson(json.loads(schema_dir.read_text(schema_files[-1])))


def _list_schema_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith("schema-")]
