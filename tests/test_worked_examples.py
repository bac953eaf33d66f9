"""Test reports on small datasets against hand-calculated expected values."""

from tests.comparing import assert_rows_equal
from tests.making import (
    Line,
    time_at,
    make_click,
    day,
    make_df,
    make_impression,
    make_lines_df,
)
from tillstream.ads import attribution, diagnostics
from tillstream.ads.completeness import feed_completeness
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.retail import audit, spend
from tillstream.sources.schemas import EVENTS

# Customer 1 buys on two Mondays and returns a mug in between. Line 3 duplicates line 1 but arrived in an earlier file.
LINES = [
    Line(1, day(1), "10", "A", "mug", 2, time_at(9, 30), 1.5, 1),
    Line(2, day(0), "11", "a", "jar", 1, time_at(11), 6.0, 1),
    Line(3, day(0), "10", "A", "mug", 2, time_at(9, 30), 1.5, 1),
    Line(4, day(6), "R10", "A", "Mug", -1, time_at(8, days=6), 1.5, 1),
    Line(5, day(7), "12", "A", "Mug", 4, time_at(8, days=7), 2.0, 1),
    Line(6, day(7), "13", "A", None, 1, time_at(8, days=7), 2.5, None),
    Line(7, day(0), None, "B", None, 3, time_at(12), None, 2),
    Line(8, day(0), None, None, "lost", 1, None, 9.0, 3),
]


def make_ad_feeds(spark, impressions, clicks):
    return make_df(spark, impressions, IMPRESSIONS.schema), make_df(
        spark, clicks, CLICKS.schema
    )


def test_rolling_week_includes_only_six_preceding_days(spark):
    expected = [
        (1, day(0), 12, 12, 12),
        (1, day(6), -1.5, 10.5, 10.5),
        (1, day(7), 8, 6.5, 18.5),
    ]
    assert_rows_equal(spend.rolling_spend(make_lines_df(spark, LINES)), expected)


def test_deduplication_keeps_row_from_earliest_file_regardless_of_line_id(spark):
    boundary_lines = [
        Line(line_id, day(-30_000), description="") for line_id in (2**63 - 1, -(2**63))
    ]
    expected = [(*line, 2 if line.line_id == 3 else 1) for line in LINES[1:]] + [
        (*boundary_lines[1], 2)
    ]
    assert_rows_equal(
        audit.deduplicate_lines(make_lines_df(spark, LINES + boundary_lines)), expected
    )


def test_impressions_stay_open_until_both_watermarks_pass_attribution_window(spark):
    impressions = [
        make_impression(1, 0),
        make_impression(2, 30),
        make_impression(3, 130),
        make_impression(4, 500, lag=-1),
    ]
    expected = [
        (time_at(minutes=1), time_at(seconds=20), None, None, 2),
        (
            time_at(minutes=2),
            time_at(seconds=20),
            time_at(seconds=90),
            time_at(seconds=20),
            2,
        ),
        (
            time_at(minutes=3),
            time_at(seconds=120),
            time_at(seconds=90),
            time_at(seconds=90),
            2,
        ),
    ]
    assert_rows_equal(
        feed_completeness(*make_ad_feeds(spark, impressions, [make_click(1, 110)])),
        expected,
    )


def test_unattributed_clicks_get_first_applicable_reason(spark):
    reason_by_click = {
        make_click(None, 10): "incomplete",
        make_click(2, 10): "never_shown",
        make_click(0, 9.999): "before_impression",
        make_click(0, 70.001): "expired",
    }
    feed_dfs = make_ad_feeds(
        spark,
        [make_impression(0, 10), make_impression(0, 500)],
        [make_click(0, 10), make_click(0, 70), *reason_by_click],
    )
    assert_rows_equal(
        diagnostics.unattributed_clicks(*feed_dfs),
        [(*row, reason) for row, reason in reason_by_click.items()],
    )


def test_preview_ranks_duplicates_separately_and_can_truncate_impression_matches(spark):
    impressions = [make_impression(2, 0), make_impression(0, 0), make_impression(1, 5)]
    feed_dfs = make_ad_feeds(
        spark,
        impressions,
        [make_click(2, 9), make_click(2, 3), make_click(2, 3), make_click(0, 1)],
    )
    expected = [
        (1, 0, time_at(), None, None),
        (2, 2, time_at(), 2, time_at(seconds=3)),
        (3, 2, time_at(), 2, time_at(seconds=3)),
    ]
    assert_rows_equal(attribution.preview(*feed_dfs, rows=3), expected)


def test_view_converts_through_any_of_its_clicks(spark):
    events_by_user = {
        1: [("view", 0), ("view", 0), ("click", 1), ("click", 24), ("purchase", 48)],
        2: [("view", 5), ("purchase", 6), ("click", 7)],
        3: [("view", 5), ("Click", 6), ("click", 29.001), ("purchase", 30)],
        None: [("view", 30)],
    }
    events = make_df(
        spark,
        [
            (1, time_at(hour), user_id, event_type)
            for user_id in events_by_user
            for event_type, hour in events_by_user[user_id]
        ],
        EVENTS,
    )
    assert_rows_equal(attribution.conversion_funnel(events), [(day(0), 4, 3, 2, 0.5)])
