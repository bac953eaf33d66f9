"""End-to-end CLI tests, from input directories to result tables. All CSV data is synthetic."""

import pytest

from tests.comparing import assert_rows_equal
from tests.making import (
    LandingDirectory,
    Line,
    time_at,
    make_click,
    day,
    make_impression,
)
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.cli import main
from tillstream.sources.result_tables import read_result_table


@pytest.fixture
def day_files(tmp_path):
    landing_dir = LandingDirectory(tmp_path / "csv")
    landing_dir.put_csv("monday.csv", "1,A,mug,2,2024-01-01 09:35:00,1.25,7")
    landing_dir.put_csv("tuesday.csv", "2,A,mug,4,2024-01-01 09:39:00,1.25,7")
    return landing_dir.path


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "top_spenders: The 20 customer-hours with the largest spend."
        in capsys.readouterr().out.splitlines()
    )


def test_query_rejects_unknown_name(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_sql_reads_saved_query_result(spark, small_dir, output, capsys):
    main(["--rows", "1", "query", "top_spenders", small_dir, "--output", output])
    main(
        [
            "sql",
            "SELECT concat(count(*), ' places') FROM board",
            "--table",
            "board",
            output,
        ]
    )
    assert "20 places" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("load-csv", "retail_table", 2),
        ("load-csv --by-header", "retail_table", 2),
        ("infer-schema", "column_types", 21),
        ("batch-report", "purchase_summary", 1),
        ("product-sales", "product_sales", 1),
    ],
)
def test_batch_commands_write_result_tables(
    spark, day_files, output, command, table, rows
):
    main([*command.split(), day_files, output])
    assert read_result_table(spark, f"{output}/{table}").count() == rows


def test_purchase_stream_watch_prints_totals_repeatedly(
    spark, day_files, output, capsys
):
    main(
        [
            "purchase-stream",
            day_files,
            output,
            "--window-minutes",
            "10",
            "--watch",
            "0.2",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("total_cost") > 1
    assert "2024-01-01 09:30:00|2024-01-01 09:40:00|2         |7.5000" in stdout


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (["merge-daily-spend"], "", 2),
        (["line-stream", "--job", "customer-totals"], "", 1),
        (
            ["line-stream", "--job", "closed-hours", "--files-per-delivery", "0"],
            "closed_hours",
            1,
        ),
    ],
)
def test_invoice_line_commands_write_result_tables(
    spark, tmp_path, output, command, table, rows
):
    landing_dir = LandingDirectory(tmp_path / "lines")
    landing_dir.put(Line(1), Line(2, day(5), invoice_date=time_at(days=5)))
    main([*command, landing_dir.path, output])
    assert read_result_table(spark, f"{output}/{table}").count() == rows


@pytest.fixture
def feed_folders(tmp_path):
    impressions_dir = LandingDirectory(tmp_path / "shown", IMPRESSIONS.schema)
    clicks_dir = LandingDirectory(tmp_path / "clicked", CLICKS.schema)
    impressions_dir.put(
        make_impression(1, 0), make_impression(2, 0), make_impression(3, 900)
    )
    clicks_dir.put(make_click(1, 90), make_click(2, 900))
    return impressions_dir.path, clicks_dir.path


def test_attribute_and_backfill_respect_within_seconds_option(
    spark, feed_folders, output
):
    main(["attribute", *feed_folders, output, "--within-seconds", "90", "--pairs-only"])
    main(["backfill", *feed_folders, f"{output}/backfill", "--within-seconds", "90"])
    expected = [(1, time_at(), 1, time_at(seconds=90))]
    assert_rows_equal(read_result_table(spark, f"{output}/ad_attribution"), expected)
    assert_rows_equal(read_result_table(spark, f"{output}/backfill").dropna(), expected)


def test_attribute_applies_lateness_reported_by_calibrate(
    spark, feed_folders, output, capsys
):
    main(["calibrate", *feed_folders])
    assert "|1.0        |1.0   |" in capsys.readouterr().out
    for seconds, expected_count in (("1", 1), ("0.999", 0)):
        main(
            [
                "attribute",
                *feed_folders,
                output + seconds,
                "--within-seconds=90",
                "--lateness-seconds",
                "1",
                seconds,
            ]
        )
        assert (
            read_result_table(spark, f"{output}{seconds}/ad_attribution")
            .dropna()
            .count()
            == expected_count
        )


def test_attribute_feed_accepts_single_numbered_feed(spark, feed_folders, output):
    main(
        [
            "attribute-feed",
            feed_folders[0],
            output,
            "--number-column",
            "ad_id",
            "--time-column",
            "impression_time",
        ]
    )
    assert_rows_equal(read_result_table(spark, f"{output}/ad_attribution"), [])


def test_screen_writes_status_counts_for_both_feeds(spark, feed_folders, output):
    main(["screen", *feed_folders, output])
    counts_df = read_result_table(spark, f"{output}/feed_status_counts")
    assert_rows_equal(
        counts_df,
        [("impression", time_at(), "on_time", 3), ("click", time_at(), "on_time", 2)],
    )
