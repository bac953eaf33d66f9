"""Tests for interval, as-of and salted joins against nested-loop reference implementations."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_rows_equal
from tests.making import time_at, make_df
from tillstream.functions import clock
from tillstream.operators.asof import asof_join, asof_lookup
from tillstream.operators.interval_join import IntervalJoin
from tillstream.operators.joins import join_null_safe
from tillstream.operators.salting import (
    HOT_KEY_THRESHOLD,
    MAX_HOT_KEYS,
    NO_SALTS,
    Salts,
    salted_join,
)

INTERVAL_JOIN = IntervalJoin(
    "cause_key", "cause_time", "effect_key", "effect_time", clock.MINUTE
)
NULL_ROW = (None, None, None)


def make_timestamped_rows(seed):
    """Generate numbered rows with many ties, duplicates and nulls, on and near time bucket boundaries."""
    choice = Random(seed).choice
    timestamps = [
        None,
        *(
            time_at(seconds=30 * step + offset)
            for step in range(-6, 14)
            for offset in (0, 0, 1e-6)
        ),
    ]
    rows = [
        (choice([None, 1, 1, 1, 2, 3, 4 + seed]), choice(timestamps), row_id)
        for row_id in range(70)
    ]
    return rows + rows[:10]


CAUSES = make_timestamped_rows(1)
EFFECTS = make_timestamped_rows(2)


def matches_interval(left, right, within=clock.MINUTE):
    is_candidate = None not in (*left, *right) and left[0] == right[0]
    return is_candidate and timedelta(0) <= right[1] - left[1] <= within


MATCHED_PAIRS = [
    left + right
    for left in CAUSES
    for right in EFFECTS
    if matches_interval(left, right)
]
UNMATCHED_LEFT_ROWS = [
    left + NULL_ROW
    for left in CAUSES
    if not any(matches_interval(left, right) for right in EFFECTS)
]
UNMATCHED_RIGHT_ROWS = [
    NULL_ROW + right
    for right in EFFECTS
    if not any(matches_interval(left, right) for left in CAUSES)
]


@pytest.fixture
def sides(spark):
    return (
        make_df(spark, CAUSES, "cause_key int, cause_time timestamp_ntz, cause_no int"),
        make_df(
            spark, EFFECTS, "effect_key int, effect_time timestamp_ntz, effect_no int"
        ),
    )


@pytest.mark.parametrize(
    "cause_salts",
    [NO_SALTS, Salts({1: 5, 2: 2})],
    ids=["plain causes", "salted causes"],
)
@pytest.mark.parametrize(
    "effect_salts",
    [NO_SALTS, Salts({1: 3, 3: 2})],
    ids=["plain effects", "salted effects"],
)
def test_inner_and_outer_interval_joins_match_reference(
    sides, cause_salts, effect_salts
):
    assert {
        right_time - left_time for _, left_time, _, _, right_time, _ in MATCHED_PAIRS
    } >= {timedelta(0), clock.MINUTE}
    interval_join = replace(
        INTERVAL_JOIN, cause_salts=cause_salts, effect_salts=effect_salts
    )
    assert_rows_equal(interval_join.join(*sides), MATCHED_PAIRS)
    assert_rows_equal(
        interval_join.join(*sides, "left_outer"), MATCHED_PAIRS + UNMATCHED_LEFT_ROWS
    )
    assert_rows_equal(
        interval_join.join(*sides, "right_outer"), MATCHED_PAIRS + UNMATCHED_RIGHT_ROWS
    )
    assert_rows_equal(
        interval_join.join(*sides, "full_outer"),
        MATCHED_PAIRS + UNMATCHED_LEFT_ROWS + UNMATCHED_RIGHT_ROWS,
    )


@pytest.mark.parametrize(
    "cause_salts",
    [NO_SALTS, Salts({1: 5, 2: 2})],
    ids=["plain causes", "salted causes"],
)
@pytest.mark.parametrize(
    "effect_salts",
    [NO_SALTS, Salts({1: 3, 3: 2})],
    ids=["plain effects", "salted effects"],
)
def test_unmatched_rows_rebuilt_from_counts_preserve_duplicates_and_nulls(
    sides, cause_salts, effect_salts
):
    interval_join = replace(
        INTERVAL_JOIN, cause_salts=cause_salts, effect_salts=effect_salts
    )
    assert_rows_equal(
        interval_join.settle(
            interval_join.unsettled(*sides, "full_outer"), measured=True
        ),
        MATCHED_PAIRS + UNMATCHED_LEFT_ROWS + UNMATCHED_RIGHT_ROWS,
    )


def test_match_flags_are_consistent_with_joined_pairs(sides):
    assert_rows_equal(
        INTERVAL_JOIN.flag_causes(*sides, "flag"),
        [(*left, left + NULL_ROW not in UNMATCHED_LEFT_ROWS) for left in CAUSES],
    )
    assert_rows_equal(
        INTERVAL_JOIN.flag_effects(*sides, "flag"),
        [(*right, NULL_ROW + right not in UNMATCHED_RIGHT_ROWS) for right in EFFECTS],
    )


def test_causes_near_prunes_left_rows_without_losing_matches(sides):
    left_df, right_df = sides
    candidates = set(
        map(
            tuple,
            INTERVAL_JOIN.causes_near(
                left_df, left_df.limit(0), right_df.where("effect_no < 8")
            ).collect(),
        )
    )
    assert (
        {pair[:3] for pair in MATCHED_PAIRS if pair[5] < 8} <= candidates < set(CAUSES)
    )


def test_interval_join_rejects_unknown_join_type(sides):
    with pytest.raises(ValueError, match="how must be"):
        INTERVAL_JOIN.join(*sides, "outer")


def test_interval_join_requires_positive_interval():
    with pytest.raises(ValueError, match="within"):
        IntervalJoin("a", "b", "c", "d", timedelta(0))


def get_asof_candidates(lookup_row):
    return [
        event[1:]
        for event in CAUSES
        if matches_interval(event, lookup_row, within=timedelta.max)
    ]


@pytest.mark.parametrize("block", [clock.SECOND, clock.MINUTE, clock.DAY], ids=str)
def test_asof_join_finds_latest_event_for_any_bucket_size(sides, block):
    events_df = sides[0].toDF("key", "time", "cause_no")
    lookups_df = sides[1].toDF("key", "time", "effect_no")
    expected = [
        (*row, *max(get_asof_candidates(row), default=(None, None))) for row in EFFECTS
    ]
    assert_rows_equal(
        asof_join(lookups_df, events_df, ["key"], "time", block).select(
            *lookups_df.columns, "latest.*"
        ),
        expected,
    )


def test_asof_lookup_counts_events_at_or_before_lookup_time(sides):
    events_df = sides[0].toDF("key", "time", "cause_no")
    lookups_df = sides[1].toDF("key", "time", "effect_no")
    counts_df = asof_lookup(lookups_df, events_df, ["key"], "time", clock.MINUTE).drop(
        "latest"
    )
    assert_rows_equal(
        counts_df, [(*row, len(get_asof_candidates(row))) for row in EFFECTS]
    )


def test_salted_join_emits_each_pair_once_with_both_sides_salted(sides):
    left_df, right_df = (df.withColumnRenamed(df.columns[0], "key") for df in sides)
    expected = [
        left + right[1:]
        for left in CAUSES
        for right in EFFECTS
        if left[0] and left[0] == right[0]
    ]
    assert_rows_equal(
        salted_join(left_df, right_df, "key", Salts({1: 3, 2: 2}), Salts({1: 4, 3: 2})),
        expected,
    )


def test_only_hot_keys_are_salted_unless_max_hot_keys_is_exceeded(spark):
    def compute_salts(num_groups, key_expr, bucket_expr):
        df = spark.range(num_groups * 3 * HOT_KEY_THRESHOLD).selectExpr(
            f"{key_expr} AS key", f"{bucket_expr} AS slot"
        )
        return Salts.for_crowded_keys(4, df, "key", ["slot"])

    assert compute_salts(
        3, "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END", "0"
    ) == Salts({-1: 4})
    assert compute_salts(3, "1", "id % 100") == compute_salts(0, "1", "0") == NO_SALTS
    assert compute_salts(
        MAX_HOT_KEYS + 1, f"id div {3 * HOT_KEY_THRESHOLD}", "0"
    ) == Salts.for_every_key(4)


def test_measured_salts_distribute_duplicate_rows_evenly(spark, configure):
    configure({"spark.sql.shuffle.partitions": "6"})
    skewed_key = when(col("id") < 60_000, -1).when(col("id") < 150_000, col("id"))
    df = spark.range(200_000).select(
        skewed_key.alias("key"), (col("id") % 100).alias("slot")
    )
    salts = Salts.measure(df, "key")
    assert salts == Salts({-1: 4})
    rows_per_salt = Counter(
        row.salt for row in salts.draw(df.where("key = -1"), "key", "salt").collect()
    )
    assert (
        sorted(rows_per_salt) == [0, 1, 2, 3]
        and max(rows_per_salt.values()) < 1.1 * 15_000
    )
    assert (
        Salts.measure(df, "key", ["slot"])
        == Salts.measure(df.limit(1000), "key")
        == NO_SALTS
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(None, "guest"), (1, "known")], "key int, kind string")
    right_df = make_df(spark, [(None, 5)], "key int, total int")
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, "guest", 5), (1, "known", None)],
    )
