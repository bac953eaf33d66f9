"""Batch and streaming interval joins of causes (left) to the effects (right) that follow them.

Joining on the key alone would compare all rows of a hot key in a single task. Time is therefore bucketed
into slots one join interval long, and the slot is added to the join key: a cause is assigned to its own
slot, and an effect is replicated to its own slot and the previous one. This spreads a key over as many
tasks as it has slots, and only rows in the same or adjacent slots are compared. If a single slot is still
too large, salting splits it into a grid. If replication costs more than comparison, a slot can span several
intervals, and only the effects in its first interval are replicated to the previous slot.

Bucketing and salting replicate rows. Each pair still matches once, but an outer join emits every unmatched
replica. ``settle`` reconciles these, emitting a row as unmatched once, and only if none of its replicas matched.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from tillstream.functions import clock
from tillstream.operators.joins import join_null_safe, join_summary
from tillstream.operators.salting import NO_SALTS, Salts
from tillstream.session import run_concurrently

JoinType = Literal["inner", "left_outer", "right_outer", "full_outer"]

# In the output of ``unsettled``, these columns hold the index of an unmatched replica and are otherwise null.
_UNMATCHED_LEFT_FLAG = "_lone_cause_copy"
_UNMATCHED_RIGHT_FLAG = "_lone_effect_copy"


@dataclass(frozen=True)
class IntervalJoin:
    """Join each effect to the causes with the same key that precede it by 0 to ``within``, inclusive.

    Causes are the left side, and the two sides must not share a column name. A null key or timestamp
    never matches. On streams both time columns need a watermark, which Spark uses to determine when a
    row can no longer match.

    The on-disk state store is sorted by join key. With ``slot_first``, rows that arrive together are stored
    together, making lookups and writes cheaper. This setting cannot change once a stream has started.
    """

    cause_key: str
    cause_time: str
    effect_key: str
    effect_time: str
    within: timedelta
    cause_salts: Salts = NO_SALTS
    effect_salts: Salts = NO_SALTS
    limits_per_slot: int = 1
    slot_first: bool = False

    def __post_init__(self) -> None:
        if self.within <= timedelta(0):
            raise ValueError(f"within must be positive, not {self.within}")
        if self.limits_per_slot < 1:
            raise ValueError(
                f"a slot must be at least one limit long, not {self.limits_per_slot}"
            )

    def salted_for(self, causes: DataFrame, effects: DataFrame) -> IntervalJoin:
        """Return a copy of this join that salts the keys with too many rows per slot in either table."""
        sides = [
            (self._slotted(causes, self.limits_per_slot), self.cause_key, ["_slot"]),
            (
                self._offers(effects, self.limits_per_slot),
                self.effect_key,
                ["_offered_slot"],
            ),
        ]
        cause_salts, effect_salts = run_concurrently(
            causes.sparkSession, lambda side: Salts.measure(*side), sides
        )
        return replace(self, cause_salts=cause_salts, effect_salts=effect_salts)

    def join(
        self, causes: DataFrame, effects: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Return one row per matching pair, plus one null-padded row per unmatched row of an outer side.

        Streams can be joined in one step if no reconciliation is needed: in an inner join, or in a left
        outer join without effect salts. Otherwise pass each micro-batch of ``unsettled`` to ``settle``.
        """
        return self.settle(self.unsettled(causes, effects, how))

    def unsettled(
        self, causes: DataFrame, effects: DataFrame, how: JoinType
    ) -> DataFrame:
        """Return the raw join, in which a replicated row of an outer side appears once per unmatched replica."""
        if how not in get_args(JoinType):
            raise ValueError(f"how must be one of {get_args(JoinType)}, not {how!r}")
        left = self._slotted(
            self.cause_salts.draw(causes, self.cause_key, "_row"), self.limits_per_slot
        )
        left = self.effect_salts.copy(left, self.cause_key, "_column")
        right = self._offers(
            self.effect_salts.draw(effects, self.effect_key, "_offered_column"),
            self.limits_per_slot,
        )
        right = self.cause_salts.copy(right, self.effect_key, "_offered_row")
        # Spark derives state eviction from the two time comparisons. An inclusive comparison retains a row
        # a millisecond longer, so use strict comparisons against the next microsecond instead.
        left = left.withColumn(
            "_after_cause", col(self.cause_time) + lit(clock.MICROSECOND)
        )
        right = right.withColumn(
            "_after_effect", col(self.effect_time) + lit(clock.MICROSECOND)
        )
        same_key = [col(self.cause_key) == col(self.effect_key)]
        same_slot_and_salt = [
            col(column) == col(f"_offered{column}")
            for column in ("_slot", "_row", "_column")
        ]
        condition = [
            *(
                same_slot_and_salt + same_key
                if self.slot_first
                else same_key + same_slot_and_salt
            ),
            col(self.cause_time) < col("_after_effect"),
            col(self.effect_time) < col("_after_cause") + lit(self.within),
        ]
        flag_cols = []
        if how in ("left_outer", "full_outer") and self.effect_salts.spread_anything:
            is_replicated = self.effect_salts.count(self.cause_key) > 1
            flag_cols.append(
                when(col("_slots_back").isNull() & is_replicated, col("_column")).alias(
                    _UNMATCHED_LEFT_FLAG
                )
            )
        if how in ("right_outer", "full_outer"):
            replica_index = 2 * col("_offered_row") + col("_slots_back")
            flag_cols.append(
                when(col("_column").isNull(), replica_index).alias(
                    _UNMATCHED_RIGHT_FLAG
                )
            )
        return left.join(right, condition, how).select(
            *causes.columns, *effects.columns, *flag_cols
        )

    def settle(self, joined: DataFrame, measured: bool = False) -> DataFrame:
        """Reconcile the unmatched replicas in the output of ``unsettled``. Scans ``joined`` several times.

        A stream evicts all replicas of a row in the same micro-batch, since they share a timestamp.

        If the salts were ``measured`` by ``salted_for``, the duplicate rows of an unsalted key fit in one
        task. Its unmatched rows are then rebuilt from their count, which saves a scan and a join.
        """
        cause_replicas = self.effect_salts.count(self.cause_key)
        effect_replicas = self.cause_salts.count(self.effect_key)
        effect_replicas *= self._slots_reached(joined, self.limits_per_slot)
        sides = {
            _UNMATCHED_LEFT_FLAG: (
                self.cause_key,
                self.cause_time,
                cause_replicas,
                self.cause_salts,
            ),
            _UNMATCHED_RIGHT_FLAG: (
                self.effect_key,
                self.effect_time,
                effect_replicas,
                self.effect_salts,
            ),
        }
        flag_cols = [flag_col for flag_col in sides if flag_col in joined.columns]
        unflagged = joined.where(coalesce(*flag_cols).isNull()) if flag_cols else joined
        unmatched = [
            _unmatched_in_all_copies(joined, flag_col, *sides[flag_col], measured)
            for flag_col in flag_cols
        ]
        return reduce(DataFrame.unionByName, unmatched, unflagged).drop(*flag_cols)

    def flag_causes(
        self, causes: DataFrame, effects: DataFrame, flag_col: str
    ) -> DataFrame:
        """Flag whether each cause has a matching effect, without generating all pairs. Batch only.

        Only the last effect in the cause's own slot and the first in the next slot need to be checked.
        """
        is_own_slot = col("_slots_back") == 0
        effect_bounds = (
            self._offers(effects)
            .groupBy(
                col(self.effect_key).alias(self.cause_key),
                col("_offered_slot").alias("_slot"),
            )
            .agg(
                F.max(when(is_own_slot, col(self.effect_time))).alias("_last_in_slot"),
                F.min(when(~is_own_slot, col(self.effect_time))).alias(
                    "_first_in_next"
                ),
            )
        )
        has_match = (col("_last_in_slot") >= col(self.cause_time)) | (
            col("_first_in_next") <= self._deadline()
        )
        joined = join_summary(
            self._slotted(causes), effect_bounds, [self.cause_key, "_slot"], "left"
        )
        return joined.select(
            *causes.columns, coalesce(has_match, lit(False)).alias(flag_col)
        )

    def flag_effects(
        self, causes: DataFrame, effects: DataFrame, flag_col: str
    ) -> DataFrame:
        """Flag whether each effect has a matching cause, without generating all pairs. Batch only.

        If any cause in a slot matches, then so does the slot's earliest or latest cause.
        """
        time_bounds = array_distinct(
            array(F.min(self.cause_time), F.max(self.cause_time))
        )
        slots = (
            self._slotted(causes)
            .groupBy(self.cause_key, "_slot")
            .agg(time_bounds.alias("_ends"))
        )
        boundary_causes = slots.select(
            self.cause_key, explode("_ends").alias(self.cause_time)
        )
        join_keys = [self.effect_key, self.effect_time]
        matched = (
            self.join(boundary_causes, effects.select(join_keys).distinct())
            .select(join_keys)
            .distinct()
        )
        joined = join_summary(
            effects, matched.withColumn(flag_col, lit(True)), join_keys, "left"
        )
        return joined.select(
            *effects.columns, col(flag_col).isNotNull().alias(flag_col)
        )

    def causes_near(
        self, causes: DataFrame, new_causes: DataFrame, new_effects: DataFrame
    ) -> DataFrame:
        """Return the causes in slots whose matches may be affected by the new rows. Batch only."""
        join_keys = [self.cause_key, "_slot"]
        effect_slots = self._offers(new_effects).select(
            self.effect_key, "_offered_slot"
        )
        affected_slots = (
            self._slotted(new_causes).select(join_keys).union(effect_slots).distinct()
        )
        return join_summary(
            self._slotted(causes), affected_slots, join_keys, "left_semi"
        ).select(causes.columns)

    def _deadline(self) -> Column:
        return col(self.cause_time) + lit(self.within)

    def _slotted(self, causes: DataFrame, limits_per_slot: int = 1) -> DataFrame:
        return causes.withColumn(
            "_slot", clock.slot(causes, self.cause_time, limits_per_slot * self.within)
        )

    def _offers(self, effects: DataFrame, limits_per_slot: int = 1) -> DataFrame:
        slot = clock.slot(effects, self.effect_time, limits_per_slot * self.within)
        replicated = effects.select(
            "*", posexplode(array(slot, slot - 1)).alias("_slots_back", "_offered_slot")
        )
        return replicated.where(
            col("_slots_back") < self._slots_reached(effects, limits_per_slot)
        )

    def _slots_reached(self, effects: DataFrame, limits_per_slot: int) -> Column:
        """Return how many slots, each ``limits_per_slot`` intervals long, can contain an effect's causes."""
        if limits_per_slot == 1:
            return lit(2)
        return when(
            clock.slot(effects, self.effect_time, self.within) % limits_per_slot == 0, 2
        ).otherwise(1)


def _unmatched_in_all_copies(
    joined: DataFrame,
    flag_col: str,
    key: str,
    time_col: str,
    num_replicas: Column,
    salts: Salts,
    measured: bool,
) -> DataFrame:
    """Return the first replica of each fully unmatched row. Rows with equal key and time have the same matches."""
    flagged = joined.where(col(flag_col).isNotNull())
    is_first = col(flag_col) == 0
    all_unmatched = (count("*") == count_if(is_first) * num_replicas).alias("_all_lone")
    maybe_skewed = flagged.where(salts.count(key) > 1) if measured else flagged
    unmatched_keys = salts.copy(
        maybe_skewed.groupBy(key, time_col).agg(all_unmatched).where("_all_lone"),
        key,
        "_salt",
    )
    first_replicas = salts.draw(maybe_skewed.where(is_first), key, "_salt")
    unmatched = join_null_safe(
        first_replicas, unmatched_keys, [key, time_col, "_salt"], "left_semi"
    ).drop("_salt")
    if not measured:
        return unmatched
    unsalted_groups = flagged.where(salts.count(key) == 1).groupBy(
        flagged.drop(flag_col).columns
    )
    row_counts = unsalted_groups.agg(
        all_unmatched, count_if(is_first).cast("int").alias("_rows")
    ).where("_all_lone")
    rebuilt = row_counts.withColumn(flag_col, explode(array_repeat(lit(0), "_rows")))
    return unmatched.unionByName(rebuilt.drop("_all_lone", "_rows"))
