"""Check every query that has an exact result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tests.comparing import assert_matches_sql
from tests.making import large_input_paths
from tillstream.plans import (
    ad_streams,
    ads,
    baskets,
    retail,
    retail_csv,
    retail_streams,
)
from tillstream.session import session_conf

SQL_BY_QUERY = {
    retail_csv.retail_csv_load: retail_csv.VALID_CSV_LINES_SQL,
    retail_csv.retail_csv_schema_inference: retail_csv.CSV_COLUMN_TYPES_SQL,
    retail_csv.retail_batch_report: retail_csv.CSV_PURCHASE_SUMMARY_SQL,
    retail_csv.purchase_stream_live_table: retail_csv.CSV_HOURLY_SPEND_SQL,
    retail_csv.csv_scan_totals: retail_csv.DAILY_TAKINGS_SQL,
    retail_csv.csv_stream_totals: retail_csv.DAILY_TAKINGS_SQL,
    retail.retail_sql_projection: retail.INVOICE_COLUMNS_SQL,
    retail.line_cost: retail.LINE_COST_SQL,
    retail.lines_without_nulls: retail.LINES_WITHOUT_NULLS_SQL,
    retail.retail_column_profile: retail.COLUMN_PROFILE_SQL,
    retail.purchase_summary: retail.PURCHASE_SUMMARY_SQL,
    retail.lines_per_invoice_customer: retail.LINES_PER_INVOICE_CUSTOMER_SQL,
    retail.invoice_quantity_stats: retail.INVOICE_QUANTITY_STATS_SQL,
    retail.max_total_cost: retail.MAX_LINE_COST_SQL,
    retail.max_line_cost_per_day: retail.MAX_LINE_COST_PER_DAY_SQL,
    retail.spend_per_customer_hour: retail.SPEND_PER_CUSTOMER_HOUR_SQL,
    retail.spend_per_customer_day: retail.SPEND_PER_CUSTOMER_DAY_SQL,
    retail.customer_hours_ranked: retail.CUSTOMER_HOURS_RANKED_SQL,
    retail.top_spenders: retail.TOP_SPENDERS_SQL,
    retail.top_customers_per_day: retail.TOP_CUSTOMERS_PER_DAY_SQL,
    retail.customer_rolling_spend: retail.ROLLING_SPEND_SQL,
    retail.daily_spend_merge: retail.DAILY_SPEND_SQL,
    retail.daily_trade_summary: retail.DAILY_TRADE_SUMMARY_SQL,
    retail.customer_summary: retail.CUSTOMER_SUMMARY_SQL,
    retail.product_summary: retail.PRODUCT_SUMMARY_SQL,
    retail.weekly_cohort_retention: retail.COHORT_RETENTION_SQL,
    retail.deduplicated_lines: retail.DEDUPLICATED_LINES_SQL,
    retail.returns_matched_to_purchases: retail.MATCHED_RETURNS_SQL,
    retail.quantity_outliers: retail.QUANTITY_OUTLIERS_SQL,
    retail_streams.purchase_stream_leaderboard: retail_streams.LEADERBOARDS_SQL,
    retail_streams.purchase_stream_restart: retail_streams.RESTARTED_SPEND_SQL,
    retail_streams.purchase_totals_entry_point: retail_streams.BOTH_MODES_SPEND_SQL,
    retail_streams.stream_spend_closed_hours: retail_streams.CLOSED_HOURS_SQL,
    retail_streams.stream_customer_totals_upsert: retail_streams.CUSTOMER_TOTALS_SQL,
    retail_streams.stream_sliding_revenue: retail_streams.SLIDING_REVENUE_SQL,
    retail_streams.stream_customer_sessions: retail_streams.SESSIONS_SQL,
    retail_streams.product_price_history: retail_streams.PRICE_PERIODS_SQL,
    retail_streams.stream_spend_alerts: retail_streams.SPEND_ALERTS_SQL,
    ads.keyed_ad_sample: ads.KEYED_AD_SAMPLE_SQL,
    ads.attributed_pairs: ads.ATTRIBUTED_PAIRS_SQL,
    ads.attribution_backfill: ads.ATTRIBUTION_TABLE_SQL,
    ads.attribution_preview: ads.ATTRIBUTION_PREVIEW_SQL,
    ads.attribution_late_merge: ads.LATE_CHANGES_SQL,
    ads.conversion_funnel: ads.DAILY_FUNNEL_SQL,
    ads.view_click_attribution: ads.VIEW_CLICKS_SQL,
    ads.click_rate_by_page_device: ads.PAGE_CLICK_RATE_SQL,
    ads.last_impression_attribution: ads.LAST_IMPRESSION_SQL,
    ads.unattributed_clicks: ads.UNATTRIBUTED_CLICKS_SQL,
    ads.attribution_window_sweep: ads.LIMIT_SWEEP_SQL,
    ads.ad_feed_completeness: ads.FEED_COMPLETENESS_SQL,
    ad_streams.event_feed_to_ad_streams: ad_streams.DERIVED_FEEDS_SQL,
    ad_streams.ad_attribution_stream: ad_streams.STREAMED_ATTRIBUTION_SQL,
    ad_streams.stream_attribution_inner: ad_streams.STREAMED_PAIRS_SQL,
    ad_streams.attribution_calibrated_lateness: ad_streams.CALIBRATED_ATTRIBUTION_SQL,
    ad_streams.single_feed_to_attribution: ad_streams.SINGLE_FEED_ATTRIBUTION_SQL,
    ad_streams.ad_attribution_restart: ad_streams.RESTARTED_ATTRIBUTION_SQL,
    ad_streams.stream_attribution_full_outer: ad_streams.FULL_ACCOUNTING_SQL,
    ad_streams.stream_click_rate_per_window: ad_streams.WINDOW_CLICK_RATE_SQL,
    ad_streams.stream_join_on_ad_id: ad_streams.SAME_AD_PAIRS_SQL,
    ad_streams.stream_clicks_to_stored_impressions: ad_streams.DESCRIBED_CLICKS_SQL,
    ad_streams.stream_ad_feed_validation: ad_streams.FEED_STATUS_COUNTS_SQL,
    ad_streams.stream_impressions_closed_windows: ad_streams.CLOSED_IMPRESSION_WINDOWS_SQL,
    ad_streams.stream_click_dedup: ad_streams.DISTINCT_CLICKS_SQL,
    baskets.product_pairs: baskets.PRODUCT_PAIRS_SQL,
    baskets.frequent_product_sets: baskets.FREQUENT_SETS_SQL,
    baskets.product_families: baskets.PRODUCT_FAMILIES_SQL,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare each selected query with its reference SQL on one dataset and return the completed futures.

    Planning dominates the runtime of queries this small, so several run concurrently. The edge-case dataset
    is read in a time zone with daylight saving time and exercises the large-input code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with ExitStack() as stack:
        if request.param == "odd_dir":
            stack.enter_context(
                session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
            stack.enter_context(large_input_paths(spark))
        pool = stack.enter_context(ThreadPoolExecutor(4))
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
