"""Tests for the purchase streaming jobs across micro-batches and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal
from tests.making import (
    IN_MEMORY_SETTINGS,
    LandingDirectory,
    Line,
    time_at,
    day,
    make_lines_df,
)
from tillstream.functions import clock
from tillstream.retail import live_totals
from tillstream.retail.alerts import start_spend_alerts
from tillstream.retail.leaderboard import start_leaderboard
from tillstream.retail.price_history import start_price_history
from tillstream.retail.sessions import start_sessions
from tillstream.sources.result_tables import VersionedTable, read_result_table


@pytest.fixture
def inbox(tmp_path):
    return LandingDirectory(tmp_path / "inbox")


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the first upsert of a given micro-batch to a given table fail."""

    def inject_failure(table_name, delivery):
        original_upsert = VersionedTable.upsert

        def failing_upsert(table, df, label, **options):
            if table.path.endswith(table_name) and label == delivery:
                monkeypatch.setattr(VersionedTable, "upsert", original_upsert)
                raise OSError("power cut")
            original_upsert(table, df, label, **options)

        monkeypatch.setattr(VersionedTable, "upsert", failing_upsert)

    return inject_failure


def get_input_row_counts(job):
    return [
        progress.numInputRows
        for progress in job.queries[0].recentProgress
        if progress.numInputRows
    ]


def test_purchase_stream_reads_one_file_per_batch_and_resumes_from_checkpoint(
    spark, inbox, output
):
    # Synthetic records, one of which is malformed.
    inbox.put_csv(
        "monday.csv",
        "1,A,mug,2,2024-01-01 09:30:00,1.25,7",
        "1,A,mug,2,2024-01-01 09:30:00,1,25,7",
    )
    inbox.put_csv("tuesday.csv", "2,A,mug,1,2024-01-02 10:00:00,3,")
    first_run = live_totals.start_purchase_stream(spark, inbox.path, output)
    first_run.finish()
    inbox.put_csv("much_later.csv", "R1,A,mug,-1,2024-01-01 09:59:59,1.25,7")
    second_run = live_totals.start_purchase_stream(spark, inbox.path, output)
    second_run.finish()

    assert (get_input_row_counts(first_run), get_input_row_counts(second_run)) == (
        [2, 1],
        [1],
    )
    totals = spark.sql(
        "SELECT customer_id, window_start, total_cost FROM purchase_stream"
    )
    assert_rows_equal(
        totals, [(7, time_at(9), Decimal("1.25")), (None, time_at(10, days=1), 3)]
    )


def test_purchase_stream_handles_extreme_prices_and_quarantines_invalid_lines(
    spark, inbox, output, caplog
):
    # Synthetic records, most of which are invalid.
    line_prefix = "1,A,mug,1,2024-01-01 09:30:00"
    inbox.put_csv("huge.csv", f"{line_prefix},{10**19},7", f"{line_prefix},{10**34},7")
    inbox.put_csv("foreign.csv", f"{line_prefix},1,7\r", f"{line_prefix},1,7,eighth")
    inbox.put_csv("usual.csv", f"{line_prefix},0.5,7")
    totals = live_totals.start_purchase_stream(spark, inbox.path, output).finish()
    assert_rows_equal(totals.select("total_cost"), [(Decimal(f"{10**19}.5"),)])
    rejection_reasons = read_result_table(
        spark, f"{output}/purchase_stream_quarantine"
    ).select("problem")
    assert_rows_equal(
        rejection_reasons,
        zip(
            [
                "cost too large",
                "unreadable customer_id",
                "wrong field count or broken quoting",
            ]
        ),
    )
    assert "2 lines of delivery 1 were rejected" in caplog.text


def test_late_lines_split_and_merge_price_periods_across_crash(
    spark, inbox, output, crash_once
):
    def process_sales(*sales):
        inbox.put(
            *[
                Line(invoice_date=time_at(days=day_offset), unit_price=price)
                for day_offset, price in sales
            ]
        )
        return (
            start_price_history(inbox.stream(spark), output).finish().drop("stock_code")
        )

    assert_rows_equal(
        process_sales((0, 2.0), (4, 2.0), (5, 0.0)), [(day(0), None, 2.0, 2)]
    )
    split_periods = [
        (day(0), day(2), 2.0, 1),
        (day(2), day(4), 3.0, 2),
        (day(4), None, 2.0, 1),
    ]
    assert_rows_equal(process_sales((2, 3.0), (2, 2.0)), split_periods)
    crash_once("price_history", delivery=2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        process_sales((2, 2.0))
    assert_rows_equal(process_sales(), [(day(0), None, 2.0, 5)])


def test_restart_rejects_different_window_duration(spark, inbox, output):
    live_totals.start_spend_totals(inbox.stream(spark), output, clock.HOUR).finish()
    with pytest.raises(ValueError, match="was started with"):
        live_totals.start_spend_totals(inbox.stream(spark), output, clock.DAY)


def test_rejects_source_missing_required_column(spark, output):
    with pytest.raises(ValueError, match="unit_price"):
        live_totals.publish_spend_totals(
            make_lines_df(spark, []).drop("unit_price"), clock.DAY, output
        )


def test_closed_hours_emits_final_windows_evicts_state_and_quarantines_late_lines(
    spark, inbox, output
):
    inbox.put(
        Line(1, day(0), invoice_date=time_at(9, 30)),
        Line(2, day(0), invoice_date=time_at(10)),
    )
    inbox.put(
        Line(3, day(1), invoice_date=time_at(9, 45)), Line(4, day(1), invoice_date=None)
    )
    inbox.put(
        Line(5, day(2), invoice_date=time_at(9, 50)),
        Line(6, day(2), invoice_date=time_at(10, days=2)),
    )
    job = live_totals.start_closed_hours(
        inbox.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(job.finish(), [(1, time_at(9), time_at(10), 2, 2)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/overdue_lines").select("line_id"), [(4,), (5,)]
    )
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_customer_totals_upserts_only_changed_customers_and_keeps_latest_invoice(
    spark, inbox, output
):
    inbox.put(
        Line(1, invoice_no="new", invoice_date=time_at(12)),
        Line(2, customer_id=2, invoice_date=None),
    )
    inbox.put(Line(3, invoice_no="late", invoice_date=time_at(8)))
    totals = live_totals.start_customer_totals(
        inbox.stream(spark), output, settings=IN_MEMORY_SETTINGS
    ).finish()
    assert_rows_equal(totals, [(1, 2, 2, time_at(12), "new"), (2, 1, 1, None, None)])
    assert_rows_equal(
        spark.read.parquet(*totals.inputFiles()).select("customer_id"),
        [(1,), (2,), (1,)],
    )


def test_unchanged_customer_hour_reenters_leaderboard_after_return(
    spark, inbox, output, crash_once
):
    inbox.put(
        *[
            Line(file_date=day(0), customer_id=customer_id, quantity=10 * customer_id)
            for customer_id in (1, 2, 3, 4)
        ]
    )
    inbox.put(Line(file_date=day(1), customer_id=5, quantity=1))
    inbox.put(Line(file_date=day(1), customer_id=1, quantity=25))
    inbox.put(
        Line(file_date=day(2), customer_id=4, quantity=-39),
        Line(file_date=day(3), invoice_date=None),
    )
    crash_once("hourly_totals", delivery=2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_leaderboard(
            inbox.stream(spark), output, size=2, settings=IN_MEMORY_SETTINGS
        ).finish()

    leaderboards = start_leaderboard(
        inbox.stream(spark), output, size=2, settings=IN_MEMORY_SETTINGS
    ).finish()
    entries_by_day = {
        0: [(4, 40), (3, 30)],
        1: [(4, 40), (1, 35)],
        2: [(1, 35), (3, 30)],
        3: [(1, 35), (3, 30)],
    }
    expected = [
        (day(day_offset), rank, *entry)
        for day_offset in entries_by_day
        for rank, entry in enumerate(entries_by_day[day_offset], 1)
    ]
    assert_rows_equal(leaderboards.drop("window_start"), expected)


def test_alert_is_emitted_exactly_once_in_its_batch_after_crash(
    spark, inbox, output, crash_once
):
    inbox.put(
        Line(1, quantity=600),
        Line(2, customer_id=2, quantity=-1),
        Line(3, customer_id=2, quantity=1000),
    )
    inbox.put(Line(4, quantity=400), Line(5, quantity=-900))
    inbox.put(Line(6, quantity=5000))
    crash_once("watched_hours", delivery=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_spend_alerts(
            inbox.stream(spark), output, settings=IN_MEMORY_SETTINGS
        ).finish()

    job = start_spend_alerts(inbox.stream(spark), output, settings=IN_MEMORY_SETTINGS)
    job.finish()
    assert_rows_equal(job.table.read_deliveries(), [(1, time_at(), 4, day(0), 1000, 1)])


def test_late_lines_merge_sessions_and_remove_superseded_rows(spark, inbox, output):
    def sessionize(*minutes):
        inbox.put(*[Line(invoice_date=time_at(minutes=minute)) for minute in minutes])
        sessions_df = start_sessions(
            inbox.stream(spark), output, settings=IN_MEMORY_SETTINGS
        ).finish()
        return sessions_df.select("first_time", "last_time", "line_count")

    separate_session = (time_at(minutes=150.001), time_at(minutes=150.001), 1)
    assert_rows_equal(
        sessionize(60, 120, 150.001),
        [(time_at(1), time_at(1), 1), (time_at(2), time_at(2), 1), separate_session],
    )
    assert_rows_equal(sessionize(90), [(time_at(1), time_at(2), 3), separate_session])
    assert_rows_equal(sessionize(30), [(time_at(0.5), time_at(2), 4), separate_session])
    assert_rows_equal(
        sessionize(180.001),
        [
            (time_at(0.5), time_at(2), 4),
            (separate_session[0], time_at(minutes=180.001), 2),
        ],
    )


def test_window_duration_must_be_multiple_of_slide_duration(spark):
    with pytest.raises(ValueError, match="multiple"):
        live_totals.sliding_revenue(
            make_lines_df(spark, []), clock.HOUR, 7 * clock.MINUTE
        )
