"""Query plan tests for performance at scale: column pruning, predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import broadcast, col, floor, lit, spark_partition_id, when

from tests.comparing import assert_rows_equal
from tests.making import Line, time_at, make_df, make_lines_df
from tillstream.ads import attribution, diagnostics, feeds
from tillstream.functions import clock
from tillstream.operators.filters import time_range_filter, min_max_filter
from tillstream.operators.running import with_running_aggregates
from tillstream.operators.salting import NO_SALTS, Salts, salted_join
from tillstream.plans import ads, retail
from tillstream.retail import audit
from tillstream.sources import tables
from tillstream.sources.folders import materialize

NUM_ROWS = 60_000


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, configure, as_if_large):
    """Return a skewed DataFrame where a third of the rows share one key, and scale down AQE thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 1).otherwise(col("id")).alias("key")
    return spark.range(NUM_ROWS).select(
        "id",
        key,
        (clock.literal(time_at()) + lit(clock.SECOND) * col("id")).alias("time"),
    )


def to_ad_feeds(df):
    clicks = df.where("id % 10 = 0").selectExpr("key AS ad_id", "time AS click_time")
    return df.selectExpr("key AS ad_id", "time AS impression_time"), clicks


def max_partition_size(df):
    row_fractions = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts(normalize=True)
    )
    return row_fractions.max()


def test_top_spenders_prunes_columns_and_shuffles_only_partial_sums(
    spark, small_dir, plan_of
):
    plan = plan_of(retail.top_spenders(spark, small_dir))
    assert (
        "struct<quantity:int,invoice_date:timestamp_ntz,unit_price:double,customer_id:bigint>"
        in plan
    )
    assert (
        plan.count("Exchange") == 1
        and "partial_try_sum" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_top_customers_per_day_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(retail.top_customers_per_day(spark, small_dir)),
    )


def test_filter_on_shifted_ids_is_pushed_down(spark, small_dir, plan_of):
    assert "GreaterThan(event_id,50)" in plan_of(
        feeds.clicks_from_events(tables.read_events(spark, small_dir))
    )


def test_min_max_filter_is_pushed_down(spark, small_dir, plan_of):
    impressions = tables.read_ad_impressions(spark, small_dir)
    plan = plan_of(
        impressions.where(min_max_filter(impressions.limit(5), "impression_time"))
    )
    assert (
        "GreaterThanOrEqual(impression_time" in plan
        and "LessThanOrEqual(impression_time" in plan
    )


def test_time_range_filter_pushes_down_separate_range_for_outlier(
    spark, small_dir, plan_of
):
    times = [
        time_at(minutes=0.5),
        None,
        *(time_at(days=2, minutes=2 * n) for n in range(40)),
    ]
    predicate = time_range_filter(
        "impression_time",
        make_df(spark, zip(times), "time timestamp_ntz"),
        "time",
        clock.MINUTE,
    )
    minutes_df = make_df(
        spark,
        [(time_at(minutes=n), n) for n in range(-9, 3000)],
        "impression_time timestamp_ntz, n int",
    )
    assert sorted(row.n for row in minutes_df.where(predicate).collect()) == [
        -1,
        0,
        1,
        *range(2879, 2960),
    ]
    assert "Or(And(GreaterThanOrEqual(impression_time" in plan_of(
        tables.read_ad_impressions(spark, small_dir).where(predicate)
    )


@pytest.mark.parametrize(
    "query",
    [retail.max_line_cost_per_day, retail.deduplicated_lines, retail.product_summary],
)
def test_hash_aggregation_runs_before_any_sort(spark, small_dir, plan_of, query):
    operators = re.findall(
        r"\b(HashAggregate|Sort|Exchange|FileScan)\b", plan_of(query(spark, small_dir))
    )
    if query is retail.deduplicated_lines:
        assert operators == ["HashAggregate", "HashAggregate", "Exchange", "FileScan"]
    else:
        assert {
            parent
            for parent, child in zip(operators, operators[1:])
            if child == "FileScan"
        } == {"HashAggregate"}


def to_invoice_lines(df, invoice_expr):
    defaults_df = make_lines_df(df.sparkSession, [Line()]).drop("line_id", "invoice_no")
    return df.selectExpr(
        "id AS line_id", f"string({invoice_expr}) AS invoice_no"
    ).crossJoin(broadcast(defaults_df))


def test_deduplication_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(audit, "_LINES_PER_TASK", NUM_ROWS // 40)
    assert (
        max_partition_size(
            audit.deduplicate_lines(to_invoice_lines(spark.range(NUM_ROWS), "id"))
        )
        < 1 / 30
    )


def test_deduplication_counts_duplicates_in_skewed_input(hot_rows):
    deduplicated_df = audit.deduplicate_lines(to_invoice_lines(hot_rows, "key")).select(
        "line_id", "copy_count"
    )
    assert_rows_equal(deduplicated_df.where("copy_count > 1"), [(0, NUM_ROWS // 3 + 1)])
    assert deduplicated_df.count() == NUM_ROWS - NUM_ROWS // 3


@pytest.mark.parametrize(
    "query",
    [
        retail.daily_trade_summary,
        retail.customer_summary,
        retail.product_summary,
        retail.returns_matched_to_purchases,
        retail.quantity_outliers,
        ads.attributed_pairs,
        ads.view_click_attribution,
        ads.click_rate_by_page_device,
        ads.last_impression_attribution,
        ads.unattributed_clicks,
        ads.attribution_window_sweep,
    ],
)
def test_joins_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, small_dir, plan_of, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", plan_of(query(spark, small_dir))
    )


def test_attribution_distributes_skewed_ad_across_partitions(hot_rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max_partition_size(attribution.attribute_clicks(*to_ad_feeds(hot_rows))) < 0.1
    )


@pytest.mark.parametrize("copied_feed", [0, 1], ids=["impressions", "clicks"])
def test_attribution_distributes_exact_duplicates_in_either_feed(
    hot_rows, configure, copied_feed
):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = hot_rows.select(col("key").alias("ad_id"), clock.literal(time_at()))
    impressions, clicks = (
        duplicates_df if feed == copied_feed else duplicates_df.distinct()
        for feed in (0, 1)
    )
    attributed_df = attribution.attribute_clicks(
        impressions.toDF("ad_id", "impression_time"), clicks.toDF("ad_id", "click_time")
    )
    assert max_partition_size(attributed_df) < 0.1


def test_settle_without_skew_uses_two_scans_and_no_join(spark, small_dir, plan_of):
    attribution_join = attribution.build_attribution_join()
    joined_df = attribution_join.unsettled(
        *attribution.prepare_join_inputs(*tables.read_ad_feeds(spark, small_dir)),
        "right_outer",
    )
    plan = plan_of(
        attribution_join.settle(materialize(joined_df, "joined"), measured=True)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_settle_distributes_duplicate_unmatched_clicks(hot_rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    clicks = hot_rows.select(
        col("key").alias("ad_id"), clock.literal(time_at()).alias("click_time")
    )
    later_impressions = clicks.distinct().select(
        "ad_id", clock.literal(time_at(hours=1)).alias("impression_time")
    )
    join_inputs = attribution.prepare_join_inputs(later_impressions, clicks)
    attribution_join = attribution.build_attribution_join().salted_for(*join_inputs)
    assert (
        max_partition_size(
            attribution_join.settle(
                attribution_join.unsettled(*join_inputs, "right_outer"), measured=True
            )
        )
        < 0.1
    )


def test_salted_join_sorts_before_salting_for_deterministic_retries(hot_rows, plan_of):
    plan = plan_of(
        salted_join(hot_rows, hot_rows.select("key"), "key", Salts({1: 4}), NO_SALTS)
    )
    assert re.search(r"rand\(.*\n.*Sort \[xxhash64", plan)


def test_running_sums_redistribute_skewed_key_from_single_partition(hot_rows):
    running_df = with_running_aggregates(
        hot_rows.repartition("key"),
        ["key"],
        ["id"],
        floor(col("id") / 100),
        {"total": "id"},
    )
    assert max_partition_size(running_df) < 0.1


def test_asof_join_uses_aqe_skew_join_for_skewed_ad(hot_rows, plan_of, monkeypatch):
    # Materializing the timeline would hide its upstream join from the final plan.
    monkeypatch.setattr(
        "tillstream.operators.asof.materialize", lambda timeline, purpose: timeline
    )
    sweep = diagnostics.sweep_attribution_windows(*to_ad_feeds(hot_rows))
    sweep.collect()
    assert "skew=true" in plan_of(sweep)


def test_quantity_outliers_uses_aqe_skew_join_for_skewed_product(hot_rows, plan_of):
    lines = hot_rows.selectExpr(
        "id AS line_id", "string(key) AS stock_code", "int(id % 7) AS quantity"
    )
    outliers = audit.quantity_outliers(lines)
    outliers.collect()
    assert "skew=true" in plan_of(outliers)
