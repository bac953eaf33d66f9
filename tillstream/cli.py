"""Command-line interface. See ``python -m tillstream --help``."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.ads.attribution import backfill
from tillstream.ads.calibration import calibrate_allowed_lateness
from tillstream.ads.feeds import (
    CLICKS,
    IMPRESSIONS,
    DEFAULT_ALLOWED_LATENESS,
    AllowedLateness,
)
from tillstream.ads.live_attribution import (
    DEFAULT_SALTS,
    start_attribution_job,
    start_feed_attribution,
)
from tillstream.ads.live_feeds import start_feed_validation
from tillstream.plans.catalog import named_queries
from tillstream.retail import live_totals
from tillstream.retail.alerts import start_spend_alerts
from tillstream.retail.batch_report import run_batch_report
from tillstream.retail.csv_load import CsvLayout, start_csv_load
from tillstream.retail.daily_spend import DailySpend
from tillstream.retail.leaderboard import start_leaderboard
from tillstream.retail.price_history import start_price_history
from tillstream.retail.product_sales import start_product_sales
from tillstream.retail.sessions import start_sessions
from tillstream.retail.spend import top_spenders
from tillstream.session import create_session
from tillstream.sources.csv_files import read_lines
from tillstream.sources.csv_schema import run_inference
from tillstream.sources.file_streams import read_parquet, read_parquet_stream
from tillstream.sources.result_tables import read_result_table, write_result_table
from tillstream.sources.schemas import INVOICE_CSV_HEADER, RETAIL_LINES
from tillstream.sources.views import run_sql
from tillstream.streaming.settings import StreamSettings
from tillstream.streaming.sinks import LiveTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}
_LINE_STREAM_JOBS = {
    "alerts": start_spend_alerts,
    "best-sellers": live_totals.start_best_sellers,
    "closed-hours": live_totals.start_closed_hours,
    "customer-totals": live_totals.start_customer_totals,
    "daily-distinct": live_totals.start_daily_distinct,
    "leaderboard": start_leaderboard,
    "price-history": start_price_history,
    "sessions": start_sessions,
    "sliding-revenue": live_totals.start_sliding_revenue,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    options.command(create_session(options.master), options).show(
        options.rows, truncate=False
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a directory of Parquet tables."""
    result = named_queries()[options.name](spark, options.data_dir)
    return write_result_table(result, options.output) if options.output else result


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL against result tables, even while another process is writing to them."""
    return run_sql(
        spark,
        options.text,
        **{name: read_result_table(spark, path) for name, path in options.table},
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new daily CSV files into a typed table and quarantine invalid lines."""
    return start_csv_load(
        spark, options.input, options.output, layout=_build_csv_layout(options)
    ).finish()


def _infer_schema(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Infer the column types of each daily CSV file and save the merged schema."""
    types = run_inference(
        read_lines(spark, options.input, INVOICE_CSV_HEADER),
        INVOICE_CSV_HEADER,
        options.output,
    )
    return types.orderBy("file_name", "column_name")


def _run_batch_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the purchase summary and per-invoice reports for a directory of daily CSV files."""
    return run_batch_report(
        spark, options.input, options.output, layout=_build_csv_layout(options)
    ).summary


def _run_purchase_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update spend per customer and window as daily CSV files arrive."""
    width = timedelta(minutes=options.window_minutes)
    settings = _build_stream_settings(options)
    job = live_totals.start_purchase_stream(
        spark,
        options.input,
        options.output,
        width,
        settings,
        _build_csv_layout(options),
    )
    return _monitor_job(job, options, top_spenders)


def _run_product_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update sales per product as CSV files arrive, inferring the schema from their headers and values."""
    return _monitor_job(
        start_product_sales(
            spark, options.input, options.output, _build_stream_settings(options)
        ),
        options,
    )


def _run_line_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on Parquet files of typed invoice lines as they arrive in a directory."""
    settings = _build_stream_settings(options)
    lines = read_parquet_stream(
        spark, options.input, RETAIL_LINES, settings.files_per_delivery
    )
    return _monitor_job(
        _LINE_STREAM_JOBS[options.job](lines, options.output, settings=settings),
        options,
    )


def _merge_daily_spend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge typed invoice lines into the daily spend table, processing each daily source file only once."""
    table = DailySpend(spark, options.output)
    table.merge_files(read_parquet(spark, options.input, RETAIL_LINES))
    return table.read()


def _validate_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Route both ad streams to clean and quarantine directories, and count rows per status and hour."""
    settings = _build_stream_settings(options)
    impressions = read_parquet_stream(
        spark, options.impressions, IMPRESSIONS.schema, settings.files_per_delivery
    )
    clicks = read_parquet_stream(
        spark, options.clicks, CLICKS.schema, settings.files_per_delivery
    )
    return _monitor_job(
        start_feed_validation(impressions, clicks, options.output, settings), options
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the full attribution table from the stored feeds, including late rows."""
    impressions = read_parquet(spark, options.impressions, IMPRESSIONS.schema)
    clicks = read_parquet(spark, options.clicks, CLICKS.schema)
    return backfill(
        impressions, clicks, options.output, timedelta(seconds=options.within_seconds)
    )


def _attribute(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Join the impression and click streams, and append each impression with its clicks."""
    paths = options.impressions, options.clicks, options.output
    flags = {
        "keep_unclicked": not options.pairs_only,
        "screened": not options.unscreened,
    }
    return _monitor_job(
        start_attribution_job(spark, *paths, **flags, **_build_join_options(options)),
        options,
        _earliest_rows,
    )


def _attribute_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Derive impressions and clicks from one numbered event stream, and append each impression with its clicks."""
    columns = options.number_column, options.time_column
    job = start_feed_attribution(
        spark, options.input, options.output, *columns, **_build_join_options(options)
    )
    return _monitor_job(job, options, _earliest_rows)


def _calibrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the allowed lateness, in seconds, that would cover 99 percent of each stored feed."""
    impressions = read_parquet(spark, options.impressions, IMPRESSIONS.schema)
    feeds = calibrate_allowed_lateness(
        impressions, read_parquet(spark, options.clicks, CLICKS.schema)
    ).feeds()
    return spark.range(1).select(
        [lit(feed.lateness.total_seconds()).alias(f"{feed.name}s") for feed in feeds]
    )


def _build_join_options(options: argparse.Namespace) -> dict[str, Any]:
    return {
        "within": timedelta(seconds=options.within_seconds),
        "allowances": AllowedLateness(
            *(timedelta(seconds=seconds) for seconds in options.lateness_seconds)
        ),
        "salts": options.salts,
        "settings": _build_stream_settings(options),
    }


def _build_csv_layout(options: argparse.Namespace) -> CsvLayout:
    return CsvLayout(
        tuple(options.headings.split(",")),
        options.by_header,
        _LINE_ENDS[options.line_end],
    )


def _build_stream_settings(options: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        files_per_delivery=options.files_per_delivery or None,
        interval=None if options.follow is None else timedelta(seconds=options.follow),
        state_partitions=options.state_partitions,
    )


def _limit_rows(rows: DataFrame, count: int) -> DataFrame:
    return rows.limit(count)


def _earliest_rows(attributed: DataFrame, count: int) -> DataFrame:
    return attributed.orderBy(IMPRESSIONS.time, IMPRESSIONS.key).limit(count)


def _monitor_job(
    job: LiveTable,
    options: argparse.Namespace,
    preview_fn: Callable[[DataFrame, int], DataFrame] = _limit_rows,
) -> DataFrame:
    """Wait for a job and return a preview of its final table. With ``--watch``, also print periodic previews."""
    with job:
        while options.watch and job.is_running:
            preview_fn(job.table.read(), options.rows).show(
                options.rows, truncate=False
            )
            time.sleep(options.watch)
        return preview_fn(job.finish(), options.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Purchase analytics and ad attribution on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="store the whole result in this folder")

    sql_parser = add_command("sql", _run_sql, "text")
    sql_parser.add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )

    load_parser = add_command("load-csv", _load_csv, "input", "output")
    add_command("infer-schema", _infer_schema, "input", "output")
    report_parser = add_command("batch-report", _run_batch_report, "input", "output")
    add_command("merge-daily-spend", _merge_daily_spend, "input", "output")

    purchases_parser = add_command(
        "purchase-stream", _run_purchase_stream, "input", "output"
    )
    purchases_parser.add_argument(
        "--window-minutes", type=int, default=60, help="width of a window (default: 60)"
    )
    products_parser = add_command(
        "product-sales", _run_product_sales, "input", "output"
    )
    lines_parser = add_command("line-stream", _run_line_stream, "input", "output")
    lines_parser.add_argument("--job", choices=_LINE_STREAM_JOBS, required=True)

    validate_parser = add_command(
        "screen", _validate_feeds, "impressions", "clicks", "output"
    )
    backfill_parser = add_command(
        "backfill", _backfill, "impressions", "clicks", "output"
    )
    attribute_parser = add_command(
        "attribute", _attribute, "impressions", "clicks", "output"
    )
    attribute_parser.add_argument(
        "--pairs-only",
        action="store_true",
        help="leave out impressions without a click",
    )
    attribute_parser.add_argument(
        "--unscreened",
        action="store_true",
        help="also try to match rows that were received late",
    )
    feed_parser = add_command("attribute-feed", _attribute_feed, "input", "output")
    feed_parser.add_argument(
        "--number-column",
        default="event_id",
        help="numbers the rows (default: %(default)s)",
    )
    feed_parser.add_argument(
        "--time-column", default="ts", help="holds their times (default: %(default)s)"
    )
    add_command("calibrate", _calibrate, "impressions", "clicks")

    for subparser in (load_parser, report_parser, purchases_parser):
        _add_layout_options(subparser)
    for subparser in (backfill_parser, attribute_parser, feed_parser):
        subparser.add_argument(
            "--within-seconds",
            type=float,
            default=60,
            help="how long a click may take (default: 60)",
        )
    for subparser in (attribute_parser, feed_parser):
        _add_join_options(subparser)
    for subparser in (
        purchases_parser,
        products_parser,
        lines_parser,
        validate_parser,
        attribute_parser,
        feed_parser,
    ):
        _add_stream_options(subparser)
    return parser


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="find the columns by name, with any line end",
    )
    parser.add_argument(
        "--headings",
        default=",".join(INVOICE_CSV_HEADER),
        help="their names (default: %(default)s)",
    )
    parser.add_argument(
        "--line-end",
        choices=_LINE_ENDS,
        default="lf",
        help="without --by-header (default: lf)",
    )


def _add_join_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lateness-seconds",
        type=float,
        nargs=2,
        default=[lateness.total_seconds() for lateness in DEFAULT_ALLOWED_LATENESS],
        metavar=("IMPRESSIONS", "CLICKS"),
        help="how late each feed's rows may be (default: 10 20)",
    )
    parser.add_argument(
        "--salts",
        type=int,
        default=DEFAULT_SALTS,
        help="tasks per ad and minute (default: %(default)s)",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-delivery",
        type=int,
        default=1,
        help="0 takes all new files (default: 1)",
    )
    parser.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="never stop; look for new files this often",
    )
    parser.add_argument(
        "--watch", type=float, metavar="SECONDS", help="print the live table this often"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state, fixed at the first run",
    )
