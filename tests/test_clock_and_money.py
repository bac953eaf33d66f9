"""Tests for time-zone-independent timestamp arithmetic and exact decimal cost calculations."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.making import Line, time_at, make_df, make_lines_df
from tillstream.functions import clock
from tillstream.functions.money import cost_sum, exact_cost, rounded_cost

NEW_YORK_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 1)
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 59, 999_999)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps_df = make_df(
        spark, [(NEW_YORK_DST_GAP_TIME,), (PRE_EPOCH_TIME,), (None,)], "t timestamp_ntz"
    )
    round_trip = clock.from_micros(clock.to_micros("t"))
    assert_rows_equal(
        timestamps_df.select(
            round_trip,
            clock.floor_time("t", clock.HOUR),
            clock.day_of("t"),
            clock.week_of("t"),
        ),
        [
            (
                NEW_YORK_DST_GAP_TIME,
                datetime(2024, 3, 10, 2),
                date(2024, 3, 10),
                date(2024, 3, 4),
            ),
            (
                PRE_EPOCH_TIME,
                datetime(1969, 12, 31, 23),
                date(1969, 12, 31),
                date(1969, 12, 29),
            ),
            (None, None, None, None),
        ],
    )


def test_millis_between_floors_positive_and_negative_durations(spark):
    intervals_df = make_df(
        spark,
        [(time_at(), time_at(seconds=0.0019)), (time_at(), time_at(seconds=-0.0001))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows_equal(
        intervals_df.select(clock.millis_between("a", "b")), [(1,), (-1,)]
    )


COST_CASES = [
    (3, 0.1, "0.3"),
    (-3, 2.555, "-7.665"),
    (1, 0.00004, "0"),
    (1, 0.03125, "0.0313"),
    (-1, 0.03125, "-0.0313"),
    (1, 99_999.99999, "100000"),
    (60_000, 29.421, "1765260"),
    (7, 123_456.789, "864197.523"),
    (2**31 - 1, 2.0**30, str((2**31 - 1) * 2**30)),
    (None, 1.0, None),
    (1, None, None),
    (1, math.nan, None),
    (1, -math.inf, None),
    (0, math.inf, None),
]


def test_line_cost_is_quantity_times_price_to_four_decimals(spark):
    lines_df = make_lines_df(
        spark,
        [
            Line(i, quantity=qty, unit_price=price)
            for i, (qty, price, _) in enumerate(COST_CASES)
        ],
    )
    actual = lines_df.orderBy("line_id").select(exact_cost(), rounded_cost()).collect()
    assert list(map(tuple, actual)) == [
        (Decimal(cost), float(cost)) if cost else (None, None)
        for _, _, cost in COST_CASES
    ]


def test_cost_sum_is_exact_across_small_and_large_costs(spark):
    lines_df = make_lines_df(
        spark, [Line(quantity=qty, unit_price=price) for qty, price, _ in COST_CASES]
    )
    costs = [Decimal(cost) for _, _, cost in COST_CASES if cost]
    sums_df = lines_df.agg(
        cost_sum(),
        cost_sum(where=col("quantity") < 0),
        cost_sum(where=col("quantity") == 0),
    )
    assert_rows_equal(
        sums_df, [(sum(costs), sum(cost for cost in costs if cost < 0), None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cost_sum_does_not_raise_on_decimal_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    prices = {
        "huge": [1e30, 1e19, 0.0001],
        "beyond any amount": [1e34, 2.0],
        "sum beyond any amount": [9e33, 9e33],
    }
    lines_df = make_lines_df(
        spark,
        [
            Line(stock_code=code, unit_price=price)
            for code in prices
            for price in prices[code]
        ],
    )
    expected_sums = [Decimal(f"{10**30 + 10**19}.0001"), 2, None]
    assert_rows_equal(
        lines_df.groupBy("stock_code").agg(cost_sum()), zip(prices, expected_sums)
    )
