"""Shuffle many small records efficiently by packing each batch into one row of arrays per group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.ragged import lengths_to_offsets, run_lengths, is_run_start
from tillstream.session import task_width


def choose_group_count(
    spark: SparkSession, num_records: int, records_per_group: int
) -> int:
    """Return a group count large enough for each group to fit in memory, rounded up to a multiple of the task count."""
    num_tasks = task_width(spark)
    return num_tasks * max(1, -(-num_records // (records_per_group * num_tasks)))


def grouped_array_schema(**element_types: str) -> str:
    return ", ".join(
        [
            "group int",
            *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
        ]
    )


def pack(group_ids: np.ndarray, **columns: np.ndarray | pa.Array) -> dict:
    """Pack the columns into one row of arrays per non-empty group."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_ids = group_ids[order]
    is_first = is_run_start(group_ids)
    offsets = pa.array(lengths_to_offsets(run_lengths(is_first)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column.take(order))
        for name, column in columns.items()
    }
    return {"group": group_ids[is_first].astype(np.int32), **list_columns}


def apply_per_group(
    packed_df: DataFrame, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group's records, passed as one flat Arrow array per column, and combine the results."""

    def process_group(table: pa.Table) -> pa.Table:
        return pa.table(
            func(
                *(
                    column.combine_chunks().flatten()
                    for column in table.drop_columns("group").columns
                )
            )
        )

    # Partition by id to avoid skew: hash partitioning would give some tasks several times as many groups as others.
    partitioned_df = packed_df.repartitionById(
        task_width(packed_df.sparkSession), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(process_group, schema)
