"""Key salting for skewed joins that adaptive query execution (AQE) cannot handle.

AQE does not run on streams, never splits the nullable side of an outer join, and detects skew by
compressed size, which hides large groups of exact duplicates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

from tillstream.session import task_width

# Fewer rows than this do not justify a separate task.
MIN_ROWS_PER_SALT = 10_000
_MIN_SAMPLES_PER_SHARE = 1000

# Below this many rows across both sides, a key produces fewer than a million pairs.
HOT_KEY_THRESHOLD = 2000
_MIN_SAMPLES_PER_HOT_KEY = 40
MAX_HOT_KEYS = 256


@dataclass(frozen=True)
class Salts:
    """Salt counts for the hot keys on one side of a join; all other keys use ``default``.

    Each row on that side is assigned one of its key's salts, and each row on the other side is replicated
    to all of them. Every pair therefore matches exactly once, whichever salt is assigned.
    """

    counts: Mapping[int | str, int]
    default: int = 1

    @classmethod
    def for_every_key(cls, count: int) -> Salts:
        """Salt every key of a stream, since any key may become hot after the salts are fixed in its state."""
        if count < 1:
            raise ValueError(f"there must be at least one salt, not {count}")
        return cls({}, count)

    @classmethod
    def for_crowded_keys(
        cls, count: int, rows: DataFrame, key: str, extra_keys: Sequence[str] = ()
    ) -> Salts:
        """Salt only the hot keys of a stream whose ``rows`` are known in advance.

        A key is hot if a group of ``key`` and ``extra_keys`` is estimated to reach ``HOT_KEY_THRESHOLD`` rows.
        A micro-batch may be any subset of the rows, so absolute group size matters rather than relative size.
        If there are too many hot keys to inline in a query plan, every key is salted.
        """
        group_counts = (
            rows.sample(_MIN_SAMPLES_PER_HOT_KEY / HOT_KEY_THRESHOLD, seed=0)
            .groupBy(key, *extra_keys)
            .count()
        )
        hot_keys_df = (
            group_counts.where(col("count") >= _MIN_SAMPLES_PER_HOT_KEY)
            .select(key)
            .dropna()
            .distinct()
        )
        hot_keys = sorted(value for (value,) in hot_keys_df.take(MAX_HOT_KEYS + 1))
        return (
            cls.for_every_key(count)
            if len(hot_keys) > MAX_HOT_KEYS
            else cls(dict.fromkeys(hot_keys, count))
        )

    @property
    def spread_anything(self) -> bool:
        return bool(self.counts) or self.default > 1

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, extra_keys: Sequence[str] = ()
    ) -> Salts:
        """Choose salt counts so no group of ``key`` and ``extra_keys`` exceeds half a task's rows per salt.

        The result is bounded: at most twice as many keys as there are tasks can need salting. Salts affect
        only partitioning, never the join result, so estimated sizes are sufficient.
        """
        row_count = rows.count()
        num_splits = min(
            2 * task_width(rows.sparkSession), row_count // MIN_ROWS_PER_SALT
        )
        if num_splits < 2:
            return cls({})
        sample_size = min(row_count, num_splits * _MIN_SAMPLES_PER_SHARE)
        group_counts = (
            rows.sample(sample_size / row_count, seed=0)
            .groupBy(key, *extra_keys)
            .count()
        )
        salt_counts = group_counts.select(
            key, ceil(col("count") * num_splits / sample_size).alias("salts")
        )
        hot_key_salts = salt_counts.where(
            col(key).isNotNull() & (col("salts") > 1)
        ).collect()
        # Sorting puts each key's largest salt count last, so that is the one the dict keeps.
        return cls(dict(sorted(hot_key_salts)))

    def count(self, key: str) -> Column:
        """Return the salt count for each row's key."""
        keys_by_count = defaultdict(list)
        for value, count in self.counts.items():
            keys_by_count[count].append(value)
        hot_key_cases = [
            when(col(key).isin(hot_keys), count)
            for count, hot_keys in keys_by_count.items()
        ]
        return coalesce(*hot_key_cases, lit(self.default))

    def draw(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Assign each row one of its key's salts, deterministically across task and micro-batch retries.

        Streaming rows are salted by a hash of all columns, so exact duplicates are spread only if
        ``with_source_row_hash`` distinguishes them. Batch rows get random salts, assigned in an order
        that does not depend on an upstream shuffle.
        """
        if not self.spread_anything:
            return rows.withColumn(name, lit(0))
        row_hash = xxhash64(*rows.columns)
        if rows.isStreaming:
            return rows.withColumn(name, pmod(row_hash, self.count(key)).cast("int"))
        return rows.sortWithinPartitions(row_hash).withColumn(
            name, (rand() * self.count(key)).cast("int")
        )

    def copy(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        exploded_salts = explode(sequence(lit(0), self.count(key) - 1))
        return rows.withColumn(name, exploded_salts if self.spread_anything else lit(0))


NO_SALTS = Salts({})


def salted_join(
    left: DataFrame, right: DataFrame, key: str, left_salts: Salts, right_salts: Salts
) -> DataFrame:
    """Inner join on ``key``, distributing each key's pairs over a grid of left salts by right salts."""
    left = right_salts.copy(left_salts.draw(left, key, "_row"), key, "_column")
    right = left_salts.copy(right_salts.draw(right, key, "_column"), key, "_row")
    return left.join(right, [key, "_row", "_column"]).drop("_row", "_column")
