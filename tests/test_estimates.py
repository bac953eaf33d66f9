"""Tests comparing sketch estimates with exact results on sample and edge-case datasets."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc, expr, lit

from tests.comparing import assert_rows_equal, fetch_rows
from tests.making import Line, time_at, day, make_lines_df
from tillstream.functions import clock
from tillstream.plans import ads, retail, retail_streams
from tillstream.retail import estimates


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir):
    return [Line(*row) for row in fetch_rows(data_dir, "SELECT * FROM retail_lines")]


def distinct(lines, column):
    return len({getattr(line, column) for line in lines} - {None})


def group_by_day(lines):
    lines_by_day = defaultdict(list)
    for line in lines:
        if line.invoice_date:
            lines_by_day[line.invoice_date.date()].append(line)
    return lines_by_day


def test_approx_stock_code_count_within_three_standard_deviations(
    spark, data_dir, lines
):
    non_null_count = sum(line.stock_code is not None for line in lines)
    distinct_count = distinct(lines, "stock_code")
    expected = [
        (
            rsd_pct,
            non_null_count,
            pytest.approx(distinct_count, rel=0.03 * rsd_pct, abs=2),
        )
        for rsd_pct in (10, 2, 1)
    ]
    assert (
        list(map(tuple, retail.approx_stock_code_count(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("codes", [0, 300, 50_000])
def test_stock_code_estimates_ignore_duplicates_and_row_order(spark, codes):
    unique_df = spark.range(0, codes, 1, 1).selectExpr("string(id) AS stock_code")
    duplicated_df = (
        unique_df.union(unique_df)
        .repartition(7)
        .sortWithinPartitions(desc("stock_code"))
    )
    actual_df, expected_df = (
        estimates.stock_code_estimates(df).drop("stock_code_count")
        for df in (duplicated_df, unique_df)
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_streaming_daily_distinct_counts_within_eight_percent(spark, data_dir, lines):
    actual = {
        row[0]: row[1:]
        for row in retail_streams.stream_approx_daily_distinct(
            spark, data_dir
        ).collect()
    }
    columns = ("customer_id", "invoice_no", "stock_code")
    assert actual == {
        date: (
            len(day_lines),
            *[
                pytest.approx(distinct(day_lines, column), rel=0.08, abs=3)
                for column in columns
            ],
        )
        for date, day_lines in group_by_day(lines).items()
    }


def test_approx_active_customers_within_five_percent(spark, data_dir, lines):
    lines_by_day = group_by_day(line for line in lines if line.customer_id is not None)

    def count_active(end_date, window_days):
        return len(
            {
                line.customer_id
                for date in lines_by_day
                if 0 <= (end_date - date).days < window_days
                for line in lines_by_day[date]
            }
        )

    actual = {
        row[0]: list(row[1:])
        for row in retail.approx_active_customers(spark, data_dir).collect()
    }
    assert actual == {
        date: [
            pytest.approx(count_active(date, window_days), rel=0.05, abs=3)
            for window_days in (1, 7, 28)
        ]
        for date in lines_by_day
    }


def test_upserted_sketches_count_late_and_duplicate_rows_once_per_date_range(
    spark, output
):
    def make_visits_df(day_offset, customer_ids):
        return make_lines_df(
            spark,
            [
                Line(invoice_date=time_at(days=day_offset), customer_id=customer_id)
                for customer_id in customer_ids
            ],
        )

    for batch_df in (
        make_visits_df(0, [1, 2]),
        make_visits_df(1, [2, 3]),
        make_visits_df(0, [1, 4]),
        make_visits_df(5, [9]),
    ):
        sketches_df = estimates.upsert_customer_sketches(batch_df, output)
    assert_rows_equal(
        estimates.active_customers_between(sketches_df, day(0), day(4)), [(4,)]
    )


def test_best_sellers_include_all_frequent_products_and_exclude_rare_ones(
    spark, data_dir, lines
):
    counts_by_week = defaultdict(Counter)
    for date, day_lines in group_by_day(
        line for line in lines if (line.quantity or 0) > 0
    ).items():
        counts_by_week[date - timedelta(date.weekday())].update(
            line.stock_code for line in day_lines if line.stock_code is not None
        )
    best_sellers = retail_streams.stream_approx_best_sellers(spark, data_dir).collect()

    for week, code, line_count, estimate in best_sellers:
        assert line_count == counts_by_week[week].total()
        assert (
            counts_by_week[week][code] >= 0.004 * line_count
            and abs(estimate - counts_by_week[week][code]) <= line_count / 1000
        )
    required_keys = {
        (week, code)
        for week, counts in counts_by_week.items()
        for code in counts
        if counts[code] * 200 >= counts.total()
    }
    assert required_keys <= {(row.week_start, row.stock_code) for row in best_sellers}


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    stock_code = expr(
        "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 300 = 1 THEN 'too rare' ELSE string(id) END"
    )
    lines_df = spark.range(120_000).select(stock_code, lit(1), clock.literal(time_at()))
    weekly_df = estimates.weekly_best_sellers(
        lines_df.toDF("stock_code", "quantity", "invoice_date")
    )
    best_sellers = list(map(tuple, estimates.explode_best_sellers(weekly_df).collect()))
    assert best_sellers == [
        (day(0), "just enough", 120_000, pytest.approx(600, abs=120))
    ]


def test_arrival_lag_quantiles_within_rank_error_bound(spark, data_dir):
    lags_by_feed_hour = defaultdict(list)
    for feed, _, event_time, arrival_time in fetch_rows(
        data_dir, f"FROM {ads.BOTH_FEEDS_SQL} WHERE event_time IS NOT NULL"
    ):
        hour = arrival_time.replace(minute=0, second=0, microsecond=0)
        lags_by_feed_hour[feed, hour].append(
            (arrival_time - event_time) // clock.MILLISECOND
        )
    quantiles = ads.approx_arrival_lag_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 4 * len(lags_by_feed_hour)
    for feed, hour, percentile, count, lag in quantiles:
        lags = sorted(lags_by_feed_hour[feed, hour])
        rank = count * percentile / 100
        tolerance = 1 + count / 1000
        assert count == len(lags) and lag in lags
        assert (
            bisect_left(lags, lag) + 1 - tolerance
            <= rank
            <= bisect_right(lags, lag) + tolerance
        )
