"""Purchase streaming jobs, run by replaying the stored invoice lines in file order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.functions import clock
from tillstream.functions.money import decimals_to_doubles
from tillstream.operators.joins import join_null_safe
from tillstream.plans.retail import (
    COSTED_LINES_SQL,
    LARGEST_SPEND_FIRST_SQL,
    format_spend_report,
    window_spend_sql,
)
from tillstream.retail import live_totals
from tillstream.retail.alerts import start_spend_alerts
from tillstream.retail.estimates import explode_best_sellers
from tillstream.retail.leaderboard import start_leaderboard
from tillstream.retail.price_history import PRICE_COLUMNS, start_price_history
from tillstream.retail.sessions import start_sessions
from tillstream.retail.spend import SPEND_COLUMNS, WINDOW_KEYS
from tillstream.session import task_width
from tillstream.sources.file_streams import read_parquet_stream
from tillstream.sources.folders import create_scratch_folder
from tillstream.sources.schemas import RETAIL_LINES
from tillstream.sources.tables import read_retail_lines
from tillstream.streaming.replay import Replay, assign_batches_by_span
from tillstream.streaming.sinks import LiveTable

# Maximum range of file dates in one replayed micro-batch.
DELIVERY_SPAN = 28 * clock.DAY


def replay_lines(
    spark: SparkSession, data_dir: str, columns: Sequence[str], span: timedelta
) -> Replay:
    """Prepare a replay of the given columns of all invoice lines as the ``lines`` source."""
    lines = read_retail_lines(spark, data_dir)
    return Replay(spark).prepare(
        assign_batches_by_span(lines, "file_date", span), columns, lines=lines
    )


def _run_to_completion(
    replay: Replay, start: Callable[..., LiveTable], **options: Any
) -> DataFrame:
    """Call ``start`` with the line stream and an output folder, and return its table once the replay ends."""
    output_folder = create_scratch_folder(
        replay.spark, start.__name__.removeprefix("start_")
    )
    return replay.finish(
        start(
            replay.stream("lines"), output_folder, settings=replay.settings, **options
        )
    )


LEADERBOARDS_SQL = f"""
    WITH standings AS (
        SELECT board.file_date, customer_id, date_trunc('hour', invoice_date) AS window_start,
               sum(cost)::DOUBLE AS total_cost
        FROM (SELECT DISTINCT file_date FROM retail_lines) board
        JOIN {COSTED_LINES_SQL} line ON line.file_date <= board.file_date
        WHERE invoice_date IS NOT NULL GROUP BY ALL)
    SELECT file_date, (row_number() OVER (PARTITION BY file_date ORDER BY {LARGEST_SPEND_FIRST_SQL}))::INT AS place,
           customer_id, window_start, total_cost
    FROM standings QUALIFY place <= 20"""


def purchase_stream_leaderboard(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Return the top 20 customer-hours by spend as of each daily file."""
    replay = replay_lines(spark, data_dir, ["file_date", *SPEND_COLUMNS], span)
    return decimals_to_doubles(_run_to_completion(replay, start_leaderboard))


RESTARTED_SPEND_SQL = f"""
    SELECT customer_id, time_bucket(INTERVAL 10 MINUTES, invoice_date) AS window_start,
           window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS line_count, sum(cost)::DOUBLE AS total_cost,
           (sum(cost) FILTER (file_date < DATE '2024-02-05'))::DOUBLE AS cost_at_stop
    FROM {COSTED_LINES_SQL} WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""


def purchase_stream_restart(
    spark: SparkSession, data_dir: str, stop_before: date = date(2024, 2, 5)
) -> DataFrame:
    """Stop and restart a stream at a date, returning spend per 10-minute window at the stop and at the end."""
    lines = read_retail_lines(spark, data_dir)
    replay = Replay(spark)
    path = create_scratch_folder(spark, "stream-table")
    batch_id = assign_batches_by_span(lines, "file_date", DELIVERY_SPAN)

    def run_stream() -> DataFrame:
        stream = replay.stream("lines")
        window_duration = 10 * clock.MINUTE
        return replay.finish(
            live_totals.start_spend_totals(
                stream, path, window_duration, "stream_table", replay.settings
            )
        )

    replay.prepare(
        batch_id, SPEND_COLUMNS, lines=lines.where(col("file_date") < stop_before)
    )
    totals_at_stop = run_stream().select(
        *WINDOW_KEYS, col("total_cost").alias("cost_at_stop")
    )
    replay.prepare(
        batch_id, SPEND_COLUMNS, lines=lines.where(col("file_date") >= stop_before)
    )
    run_stream()
    totals_after_idle_run = run_stream()
    return decimals_to_doubles(
        join_null_safe(totals_after_idle_run, totals_at_stop, WINDOW_KEYS, "left")
    )


BOTH_MODES_SPEND_SQL = f"SELECT unnest(['batch', 'stream']) AS run_mode, * FROM {window_spend_sql('1 day')}"


def purchase_totals_entry_point(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Compute daily spend per customer in both batch and streaming mode through the same entry point."""
    # The entry point processes all available input, and its totals do not depend on arrival order.
    replay = replay_lines(spark, data_dir, SPEND_COLUMNS, span)
    files_per_batch = task_width(spark)
    replay.play([])
    stream = read_parquet_stream(
        spark, replay.inbox("lines"), RETAIL_LINES, files_per_batch
    )
    settings = replace(
        replay.settings, files_per_delivery=files_per_batch, interval=None
    )
    output_folder = create_scratch_folder(spark, "spend-totals")

    def run_job(mode: str, source: DataFrame) -> DataFrame:
        daily_totals = live_totals.publish_spend_totals(
            source, clock.DAY, f"{output_folder}/{mode}", f"spend_from_{mode}", settings
        )
        return format_spend_report(daily_totals).select(
            lit(mode).alias("run_mode"), "*"
        )

    return run_job("batch", read_retail_lines(spark, data_dir)).unionByName(
        run_job("stream", stream)
    )


_ACCEPTED_LINES_SQL = (
    f"(FROM {COSTED_LINES_SQL} WHERE file_date - invoice_day IN (0, 1))"
)
CLOSED_HOURS_SQL = f"""
    SELECT * FROM {window_spend_sql("1 hour", _ACCEPTED_LINES_SQL)}
    WHERE window_end <= (SELECT max(invoice_date) - INTERVAL 48 HOURS FROM {_ACCEPTED_LINES_SQL})"""


def stream_spend_closed_hours(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Return finalized hourly spend per customer, using lines that arrived at most one day late."""
    replay = replay_lines(spark, data_dir, RETAIL_LINES.names, span)
    return format_spend_report(
        _run_to_completion(replay, live_totals.start_closed_hours)
    )


CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id, count(*) AS line_count, sum(cost)::DOUBLE AS total_cost, max(invoice_date) AS last_time,
           last(invoice_no ORDER BY invoice_date, line_id) FILTER (invoice_date IS NOT NULL) AS last_invoice_no
    FROM {COSTED_LINES_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def stream_customer_totals_upsert(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Return the current totals for each customer, upserted on every micro-batch."""
    replay = replay_lines(
        spark, data_dir, ["line_id", "invoice_no", *SPEND_COLUMNS], span
    )
    return decimals_to_doubles(
        _run_to_completion(
            replay, live_totals.start_customer_totals, name="customer_totals"
        )
    )


SLIDING_REVENUE_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTES, invoice_date) - steps * INTERVAL 10 MINUTES AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, count(*) AS line_count, sum(cost)::DOUBLE AS total_cost
    FROM (SELECT *, unnest(range(6)) AS steps FROM {COSTED_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1"""


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Compute revenue over one-hour windows that slide every ten minutes."""
    replay = replay_lines(
        spark, data_dir, ["invoice_date", "quantity", "unit_price"], span
    )
    return decimals_to_doubles(
        _run_to_completion(replay, live_totals.start_sliding_revenue, name="revenue")
    )


SESSIONS_SQL = f"""
    WITH pauses AS (
        SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS pause
        FROM {COSTED_LINES_SQL} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no
        FROM pauses)
    SELECT customer_id, min(invoice_date) AS first_time, max(invoice_date) AS last_time, count(*) AS line_count,
           sum(cost)::DOUBLE AS total_cost
    FROM numbered GROUP BY customer_id, session_no"""


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Sessionize each customer's lines, merging sessions that late-arriving lines connect."""
    replay = replay_lines(spark, data_dir, SPEND_COLUMNS, span)
    return decimals_to_doubles(
        _run_to_completion(replay, start_sessions, name="customer_sessions")
    )


SPEND_ALERTS_SQL = f"""
    WITH running AS (
        SELECT customer_id, date_trunc('hour', invoice_date) AS window_start, line_id, file_date,
               sum(cost) OVER (PARTITION BY customer_id, window_start ORDER BY file_date, line_id) AS running_cost
        FROM {COSTED_LINES_SQL} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND cost IS NOT NULL)
    SELECT * REPLACE (running_cost::DOUBLE AS running_cost) FROM running WHERE running_cost >= 1000
    QUALIFY row_number() OVER (PARTITION BY customer_id, window_start ORDER BY file_date, line_id) = 1"""


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Return the first line at which a customer's spend within a clock hour reaches 1000."""
    replay = replay_lines(
        spark, data_dir, ["file_date", "line_id", *SPEND_COLUMNS], span
    )
    return decimals_to_doubles(_run_to_completion(replay, start_spend_alerts))


PRICE_PERIODS_SQL = """
    WITH counts AS (
        SELECT stock_code, invoice_date::DATE AS day, unit_price, count(*) AS lines FROM retail_lines
        WHERE stock_code IS NOT NULL AND day IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
        GROUP BY ALL),
    days AS (
        SELECT stock_code, day, last(unit_price ORDER BY lines, unit_price) AS price, sum(lines) AS lines
        FROM counts GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
                  - row_number() OVER (PARTITION BY stock_code, price ORDER BY day) AS run FROM days)
    SELECT stock_code, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
           price AS unit_price, sum(lines)::BIGINT AS line_count
    FROM runs GROUP BY stock_code, price, run"""


def product_price_history(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Return the SCD Type 2 history of each product's most frequent daily price, corrected for late data."""
    return _run_to_completion(
        replay_lines(spark, data_dir, PRICE_COLUMNS, span), start_price_history
    )


def stream_approx_daily_distinct(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Estimate distinct customers, invoices and products per day from the stream."""
    replay = replay_lines(
        spark,
        data_dir,
        ["invoice_date", "customer_id", "invoice_no", "stock_code"],
        span,
    )
    return _run_to_completion(
        replay, live_totals.start_daily_distinct, name="daily_distinct"
    )


def stream_approx_best_sellers(
    spark: SparkSession, data_dir: str, span: timedelta = DELIVERY_SPAN
) -> DataFrame:
    """Find products that account for at least 0.5% of a week's purchase lines, using one sketch per week."""
    replay = replay_lines(
        spark, data_dir, ["invoice_date", "stock_code", "quantity"], span
    )
    return explode_best_sellers(
        _run_to_completion(replay, live_totals.start_best_sellers, name="best_sellers")
    )
