"""Tests for the invoice line batch jobs. All CSV records, including the malformed ones, are synthetic."""

import os
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal
from tests.making import LandingDirectory, Line, time_at, day, make_lines_df
from tillstream.functions import clock
from tillstream.plans.retail import retail_sql_projection
from tillstream.retail import audit, spend
from tillstream.retail.batch_report import run_batch_report
from tillstream.retail.csv_load import start_csv_load
from tillstream.retail.daily_spend import DailySpend
from tillstream.sources.result_tables import read_result_table


def test_csv_load_quarantines_malformed_lines_and_ingests_each_file_once(
    spark, tmp_path, output
):
    landing_dir = LandingDirectory(tmp_path / "in")
    landing_dir.put_csv(
        "monday.csv", "1,A,mug,2,2024-01-01 09:30:00,1.25,7", "", "1,A,mug,two,,,7"
    )
    start_csv_load(spark, landing_dir.path, output).finish()
    assert start_csv_load(spark, landing_dir.path, output).finish().count() == 1

    landing_dir.put_csv("tuesday.csv", "2,B,,,,,")
    start_csv_load(spark, landing_dir.path, output).finish()
    loaded_df = spark.sql("SELECT file_name, invoice_no FROM retail_table")
    assert_rows_equal(loaded_df, [("monday.csv", "1"), ("tuesday.csv", "2")])
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("delivery")
    assert_rows_equal(
        quarantine_df, [("monday.csv", "1,A,mug,two,,,7", "unreadable quantity")]
    )


def test_csv_load_ingests_file_with_old_modification_time(spark, tmp_path, output):
    landing_dir = LandingDirectory(tmp_path / "in")
    landing_dir.put_csv("today.csv", "1,A,,,,,")
    start_csv_load(spark, landing_dir.path, output).finish()
    os.utime(
        landing_dir.put_csv("restored.csv", "2,B,,,,,"), (1_000_000_000, 1_000_000_000)
    )
    assert start_csv_load(spark, landing_dir.path, output).finish().count() == 2


def test_batch_job_writes_all_reports_and_overwrites_on_rerun(spark, tmp_path, output):
    landing_dir = LandingDirectory(tmp_path / "in")
    landing_dir.put_csv("monday.csv", "1,B,jar,1,2024-01-01 09:00:00,2.5,7", "cut off")
    run_batch_report(spark, landing_dir.path, output)
    landing_dir.put_csv(
        "tuesday.csv", "1,A,mug,3,2024-01-02 09:00:00,1.5,", "R2,B,,-1,,2.5,7"
    )
    report = run_batch_report(spark, landing_dir.path, output)

    expected = {
        "purchase_summary": [(3, 3, 2, "B", "A", 3, 3, 1.0, 1.0, 4.5)],
        "lines_per_invoice_customer": [("1", 7, 1), ("1", None, 1), ("R2", 7, 1)],
        "invoice_quantity_stats": [("1", 2, 2.0, 1.0), ("R2", 1, -1.0, 0.0)],
        "stock_code_estimate": [(2, 3, 2)],
        "lines_without_nulls": [("monday.csv", "1", "B", "jar", 1, time_at(9), 2.5, 7)],
        "rejected_lines": [
            ("monday.csv", "cut off", "wrong field count or broken quoting")
        ],
    }
    for table_name, expected_rows in expected.items():
        assert_rows_equal(
            read_result_table(spark, f"{output}/{table_name}"), expected_rows
        )
    assert (report.rejected_count, spark.sql("SELECT * FROM retail_table").count()) == (
        1,
        3,
    )


def test_sql_identifiers_are_case_insensitive(spark, odd_dir):
    mixed_case_df = retail_sql_projection(
        spark, odd_dir, "SELECT INVOICE_NO, Description, invoice_DATE FROM Retail_Table"
    )
    assert_rows_equal(mixed_case_df, retail_sql_projection(spark, odd_dir).collect())


def test_line_on_window_boundary_belongs_to_next_window(spark):
    times = [time_at(10), time_at(10, 59, 59.999999), time_at(11), None]
    lines = [
        *(Line(invoice_date=time) for time in times),
        Line(invoice_date=time_at(10), customer_id=None, quantity=None),
    ]
    assert_rows_equal(
        spend.spend_per_window(make_lines_df(spark, lines), clock.HOUR),
        [
            (1, time_at(10), time_at(11), 2, 2),
            (1, time_at(11), time_at(12), 1, 1),
            (None, time_at(10), time_at(11), 1, None),
        ],
    )


def test_late_line_updates_only_its_invoice_day(spark, output):
    history = [
        Line(1, day(0), invoice_date=time_at(9)),
        Line(2, day(1), invoice_date=time_at(9, days=1)),
    ]
    lines = make_lines_df(
        spark, [*history, Line(3, day(2), invoice_date=time_at(17), quantity=4)]
    )
    DailySpend(spark, output).load_history(lines, before=day(2))
    files_before = set(Path(output).rglob("*.parquet"))

    assert DailySpend(spark, output).merge_files(lines) == [day(2)]
    assert DailySpend(spark, output).merge_files(lines) == []
    assert_rows_equal(
        read_result_table(spark, output),
        [(1, day(0), 2, 5, day(2)), (1, day(1), 1, 1, day(1))],
    )
    written_df = spark.read.parquet(
        *map(str, set(Path(output).rglob("*.parquet")) - files_before)
    )
    assert_rows_equal(written_df.select("invoice_day"), [(day(0),)])
    with pytest.raises(ValueError, match="already been started"):
        DailySpend(spark, output).load_history(lines, before=day(1))


def test_return_matches_latest_prior_purchase_with_line_id_tiebreaker(spark):
    purchases = [
        Line(line_id, invoice_date=time_at(days=days))
        for line_id, days in [(9, 0), (1, 3), (2, 3), (3, 400)]
    ]
    returns = [
        Line(4, quantity=-1, invoice_date=time_at(days=300)),
        Line(5, quantity=-1, stock_code="a"),
    ]
    matched_df = audit.match_returns(make_lines_df(spark, purchases + returns))
    assert_rows_equal(
        matched_df, [(4, -1, 2, time_at(days=3), 1), (5, -1, None, None, None)]
    )


@pytest.mark.parametrize(
    ("usual", "odd"), [(1, 8), (7, -60_000), (2**31 - 1, -(2**31))]
)
def test_quantity_at_exactly_three_standard_deviations_is_not_outlier(
    spark, usual, odd
):
    # A single differing value among n identical values lies sqrt(n) standard deviations from the mean.
    baseline_counts = {"on the edge": 9, "beyond": 10}
    lines = [
        Line(stock_code=code, quantity=units)
        for code in baseline_counts
        for units in [odd, *[usual] * baseline_counts[code]]
    ]
    assert_rows_equal(
        audit.quantity_outliers(make_lines_df(spark, lines)).select(
            "stock_code", "quantity"
        ),
        [("beyond", odd)],
    )
