"""Tests for grouped aggregations, sampling and row filters."""

import math

import pytest
from pyspark.sql.functions import col, count, lit

from tests.comparing import assert_rows_equal
from tests.making import Line, time_at, make_df, make_lines_df
from tillstream.operators import aggregates, filters
from tillstream.plans.retail import random_line_sample
from tillstream.sources.tables import read_retail_lines


def test_aggregate_pairs_supports_multiple_statistics_per_column(spark):
    quantities = {"1": [1, 3, None], None: [7] * 9, "2": [None]}
    lines_df = make_lines_df(
        spark,
        [
            Line(invoice_no=invoice, quantity=qty)
            for invoice in quantities
            for qty in quantities[invoice]
        ],
    )
    pairs = [
        ("Quantity", "count"),
        ("Quantity", "avg"),
        ("Quantity", "mean"),
        ("Quantity", "stddev_pop"),
    ]
    stats_df = aggregates.aggregate_pairs(lines_df, ["invoice_no"], pairs)
    assert stats_df.columns[1:] == [
        "count(Quantity)",
        "avg(Quantity)",
        "mean(Quantity)",
        "stddev_pop(Quantity)",
    ]
    assert_rows_equal(
        stats_df,
        [("1", 2, 2.0, 2.0, 1.0), (None, 9, 7.0, 7.0, 0.0), ("2", 0, None, None, None)],
    )


@pytest.mark.parametrize("pairs", [[], [("quantity", "vibe")]])
def test_aggregate_pairs_rejects_unknown_or_missing_statistics(spark, pairs):
    with pytest.raises(ValueError, match="statistics"):
        aggregates.aggregate_pairs(make_lines_df(spark, []), [], pairs)


def test_first_by_and_last_by_use_ordering_columns(spark):
    df = make_df(
        spark,
        [(2, "b"), (None, "unplaced"), (3, None), (1, "a")],
        "position int, value string",
    )
    first_and_last = aggregates.first_by("value", ["position"]), aggregates.last_by(
        "value", ["position"]
    )
    last_non_null = aggregates.last_by(
        "value", ["position"], where=col("value").isNotNull()
    )
    assert_rows_equal(df.agg(*first_and_last, last_non_null), [("a", None, "b")])


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark,
        [(1, value) for value in ["c", "c", "b", "b", "a", None, None, None]],
        "key int, value string",
    )
    assert_rows_equal(aggregates.most_frequent(df, ["key"], "value"), [(1, "b")])


def test_distinct_counts_skip_null_values_but_keep_null_keys(spark):
    df = make_df(
        spark,
        [(1, "a", 5), (1, "a", 6), (1, "", None), (None, None, None)],
        "key int, code string, id int",
    )
    counts_df = aggregates.distinct_counts(df, ["key"], {"codes": "code", "ids": "id"})
    assert_rows_equal(counts_df, [(1, 2, 2), (None, 0, 0)])


def test_column_profile_normalizes_signed_zero_and_nan(spark):
    prices_df = make_df(
        spark, zip([0.0, -0.0, math.nan, -math.nan, None]), "price double"
    )
    assert_rows_equal(
        aggregates.column_profile(prices_df, ["price"]), [("price", 4, 1, 2)]
    )


@pytest.mark.parametrize("rsd", [0.00001, 0.5])
def test_approx_distinct_rejects_out_of_range_rsd(rsd):
    with pytest.raises(ValueError, match="rsd"):
        aggregates.approx_distinct("stock_code", rsd)


def test_drop_incomplete_drops_only_rows_with_null_or_nan(spark):
    lines = [
        Line(1, description="", quantity=0),
        Line(2, unit_price=math.nan),
        Line(3, customer_id=None),
    ]
    assert_rows_equal(filters.drop_incomplete(make_lines_df(spark, lines)), lines[:1])
    assert_rows_equal(
        filters.drop_incomplete(make_lines_df(spark, lines), ["customer_id"]), lines[:2]
    )


@pytest.mark.parametrize(
    ("wanted", "kept"),
    [([1, 3], [1, 2, 3]), ([2, None], [2, None]), ([None], [None]), ([], [])],
)
def test_min_max_filter_keeps_rows_within_column_range(spark, wanted, kept):
    def make_hour_rows(hours):
        return [(None if hour is None else time_at(hour),) for hour in hours]

    predicate = filters.min_max_filter(
        make_df(spark, make_hour_rows(wanted), "hour timestamp_ntz"), "hour"
    )
    assert_rows_equal(
        make_df(
            spark, make_hour_rows([0, 1, 2, 3, 4, None]), "hour timestamp_ntz"
        ).where(predicate),
        make_hour_rows(kept),
    )


def test_random_line_sample_keeps_about_ten_percent_per_day_and_customer(
    spark, medium_dir
):
    lines_df = read_retail_lines(spark, medium_dir)
    sample_df = random_line_sample(spark, medium_dir)
    assert sample_df.exceptAll(lines_df).isEmpty()
    flagged_df = lines_df.join(
        sample_df.select("line_id", lit(True).alias("kept")), "line_id", "left"
    )
    for keys in ([], ["file_date"], ["customer_id"]):
        for *_, row_count, sampled_count in (
            flagged_df.groupBy(*keys).agg(count("*"), count("kept")).collect()
        ):
            assert abs(sampled_count - row_count / 10) <= 3 + 1.5 * math.sqrt(row_count)


def test_random_sample_by_id_depends_on_seed_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return set(
            filters.random_sample(
                spark.range(0, 1000, 1, num_partitions), 0.1, seed, ["id"]
            ).collect()
        )

    assert (
        collect_sample(1, seed=5)
        == collect_sample(7, seed=5)
        != collect_sample(7, seed=6)
    )


@pytest.mark.parametrize("identity", [[], ["id"]])
def test_random_sample_approximates_requested_fraction(spark, identity):
    sizes = [
        filters.random_sample(spark.range(10_000), fraction, identity=identity).count()
        for fraction in (0, 0.1, 1)
    ]
    assert sizes == [0, pytest.approx(1000, abs=150), 10_000]


def test_keyed_sample_keeps_all_or_no_rows_per_key(spark):
    df = make_df(spark, zip([10, 10, 11, 20, None]), "key long")
    assert_rows_equal(filters.keyed_sample(df, "key", one_in=10), zip([10, 10, 20]))


def test_sampling_rejects_invalid_rates(spark):
    with pytest.raises(ValueError, match="share"):
        filters.random_sample(spark.range(1), 10)
    with pytest.raises(ValueError, match="one_in"):
        filters.keyed_sample(spark.range(1), "id", 0)
