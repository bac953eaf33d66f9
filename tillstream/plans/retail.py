"""Batch queries over the stored invoice lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions import clock
from tillstream.functions.money import decimals_to_doubles
from tillstream.operators.aggregates import column_profile
from tillstream.operators.filters import drop_incomplete, random_sample
from tillstream.operators.ranking import rank_all
from tillstream.retail import audit, estimates, spend, summaries
from tillstream.retail.daily_spend import DailySpend
from tillstream.sources.folders import create_scratch_folder
from tillstream.sources.schemas import INVOICE_LINE
from tillstream.sources.tables import read_retail_lines
from tillstream.sources.views import run_sql

COST_SQL = "CASE WHEN isfinite(quantity * unit_price) THEN round(quantity * unit_price, 4)::DECIMAL(38, 4) END"
COSTED_LINES_SQL = f"(SELECT *, {COST_SQL} AS cost, invoice_date::DATE AS invoice_day FROM retail_lines)"
LARGEST_SPEND_FIRST_SQL = (
    "total_cost DESC NULLS LAST, customer_id NULLS FIRST, window_start"
)


def window_spend_sql(width: str, lines: str = COSTED_LINES_SQL) -> str:
    """Build a subquery that sums each customer's spend over tumbling windows of ``width``."""
    return f"""(
        SELECT customer_id, time_bucket(INTERVAL '{width}', invoice_date) AS window_start,
               window_start + INTERVAL '{width}' AS window_end, sum(cost)::DOUBLE AS total_cost
        FROM {lines} WHERE invoice_date IS NOT NULL GROUP BY 1, 2)"""


def format_spend_report(windowed_spend: DataFrame) -> DataFrame:
    """Format windowed customer spend for reporting by dropping ``line_count`` and casting decimals to doubles."""
    return decimals_to_doubles(windowed_spend.drop("line_count"))


INVOICE_COLUMNS_SQL = "SELECT invoice_no, description, invoice_date FROM retail_lines"


def retail_sql_projection(
    spark: SparkSession,
    data_dir: str,
    text: str = "SELECT invoice_no, description, invoice_date FROM retail_table",
) -> DataFrame:
    """Run a SQL query with the invoice lines available as ``retail_table``."""
    return run_sql(spark, text, retail_table=read_retail_lines(spark, data_dir))


LINE_COST_SQL = f"SELECT line_id, customer_id, cost::DOUBLE AS total_cost, invoice_date FROM {COSTED_LINES_SQL}"


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's total cost, customer and timestamp."""
    lines_with_cost = spend.with_total_cost(read_retail_lines(spark, data_dir))
    return lines_with_cost.select(
        "line_id", "customer_id", "total_cost", "invoice_date"
    )


LINES_WITHOUT_NULLS_SQL = (
    "SELECT * FROM retail_lines WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(unit_price)"
)


def lines_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with no null or NaN values."""
    return drop_incomplete(read_retail_lines(spark, data_dir))


def random_line_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a random sample of invoice lines (10% by default), deterministic for a given seed."""
    return random_sample(
        read_retail_lines(spark, data_dir), share, seed, identity=["line_id"]
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS filled_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count FROM retail_lines"""
    for name in INVOICE_LINE.names
)


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null, null and distinct values in each business column."""
    return column_profile(read_retail_lines(spark, data_dir), INVOICE_LINE.names)


def purchase_summary_sql(lines: str) -> str:
    """Build the SQL for a single-row purchase summary of the table or subquery ``lines``."""
    not_null_filter = "FILTER (invoice_date IS NOT NULL AND stock_code IS NOT NULL)"
    return f"""
        SELECT count(*) AS line_count, count(stock_code) AS stock_code_count,
               count(DISTINCT stock_code) AS distinct_stock_codes,
               first(stock_code ORDER BY invoice_date, stock_code) {not_null_filter} AS first_stock_code,
               last(stock_code ORDER BY invoice_date, stock_code) {not_null_filter} AS last_stock_code,
               count(quantity) AS total_transactions, sum(quantity)::BIGINT AS total_purchases,
               avg(quantity) AS avg_purchases, sum(quantity) / count(quantity) AS purchases_per_transaction,
               max({COST_SQL})::DOUBLE AS max_total_cost
        FROM {lines}"""


PURCHASE_SUMMARY_SQL = purchase_summary_sql("retail_lines")


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all lines in one row: product counts, first and last product sold, units per line and max cost."""
    return summaries.purchase_summary(read_retail_lines(spark, data_dir))


LINES_PER_INVOICE_CUSTOMER_SQL = "SELECT invoice_no, customer_id, count(*) AS line_count FROM retail_lines GROUP BY ALL"


def lines_per_invoice_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per invoice and customer."""
    return summaries.lines_per_invoice_customer(read_retail_lines(spark, data_dir))


INVOICE_QUANTITY_STATS_SQL = """
    SELECT invoice_no, count(quantity) AS quantity_count, avg(quantity) AS avg_quantity,
           stddev_pop(quantity) AS stddev_quantity
    FROM retail_lines GROUP BY ALL"""


def invoice_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and population standard deviation of quantities per invoice."""
    return summaries.invoice_quantity_stats(read_retail_lines(spark, data_dir))


_MAX_COST_AGGREGATES_SQL = """
    max(cost)::DOUBLE AS max_total_cost,
    first(line_id ORDER BY cost DESC, line_id) FILTER (cost IS NOT NULL) AS line_id"""
MAX_LINE_COST_SQL = f"SELECT {_MAX_COST_AGGREGATES_SQL} FROM {COSTED_LINES_SQL}"


def max_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall maximum line cost and its line ID."""
    return spend.costliest_line(read_retail_lines(spark, data_dir))


MAX_LINE_COST_PER_DAY_SQL = f"SELECT invoice_day, {_MAX_COST_AGGREGATES_SQL} FROM {COSTED_LINES_SQL} GROUP BY invoice_day"


def max_line_cost_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's maximum line cost and its line ID."""
    return spend.costliest_line(read_retail_lines(spark, data_dir), per_day=True)


SPEND_PER_CUSTOMER_HOUR_SQL = f"SELECT * FROM {window_spend_sql('1 hour')}"


def spend_per_customer_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's spend over one-hour tumbling windows."""
    return format_spend_report(
        spend.spend_per_window(read_retail_lines(spark, data_dir), clock.HOUR)
    )


SPEND_PER_CUSTOMER_DAY_SQL = f"SELECT * FROM {window_spend_sql('1 day')}"


def spend_per_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's spend by calendar day."""
    return format_spend_report(
        spend.spend_per_window(read_retail_lines(spark, data_dir), clock.DAY)
    )


_RANKED_HOURS_SQL = f"""(
    SELECT row_number() OVER (ORDER BY {LARGEST_SPEND_FIRST_SQL}) AS place, * FROM {window_spend_sql("1 hour")})"""
CUSTOMER_HOURS_RANKED_SQL = f"SELECT * EXCLUDE (window_end) FROM {_RANKED_HOURS_SQL}"


def customer_hours_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (customer, hour) pairs by descending spend."""
    hourly_spend = spend.spend_per_window(read_retail_lines(spark, data_dir)).select(
        "customer_id", "window_start", "total_cost"
    )
    # Rank on the doubles shown in the output; they sort a third faster than high-precision decimals.
    return rank_all(decimals_to_doubles(hourly_spend), spend.largest_spend_first())


TOP_SPENDERS_SQL = (
    f"SELECT * REPLACE (place::INT AS place) FROM {_RANKED_HOURS_SQL} WHERE place <= 20"
)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customer-hours with the largest spend."""
    return format_spend_report(
        spend.top_spenders(spend.spend_per_window(read_retail_lines(spark, data_dir)))
    )


_KNOWN_CUSTOMER_DAILY_SPEND_SQL = f"""(
    SELECT customer_id, invoice_day, sum(cost) AS cost FROM {COSTED_LINES_SQL}
    WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL AND cost IS NOT NULL GROUP BY 1, 2)"""
TOP_CUSTOMERS_PER_DAY_SQL = f"""
    SELECT invoice_day, (row_number() OVER (PARTITION BY invoice_day ORDER BY cost DESC, customer_id))::INT AS place,
           customer_id, cost::DOUBLE AS total_cost
    FROM {_KNOWN_CUSTOMER_DAILY_SPEND_SQL} QUALIFY place <= 20"""


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 customers by spend."""
    return decimals_to_doubles(
        spend.top_customers_per_day(read_retail_lines(spark, data_dir))
    )


ROLLING_SPEND_SQL = f"""
    SELECT customer_id, invoice_day, cost::DOUBLE AS day_cost,
           (sum(cost) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS week_cost,
           (sum(cost) OVER by_day)::DOUBLE AS running_cost
    FROM {_KNOWN_CUSTOMER_DAILY_SPEND_SQL} WINDOW by_day AS (PARTITION BY customer_id ORDER BY invoice_day)"""


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily spend with rolling seven-day and cumulative totals."""
    return decimals_to_doubles(spend.rolling_spend(read_retail_lines(spark, data_dir)))


DAILY_SPEND_SQL = f"""
    SELECT customer_id, invoice_day, count(*) AS line_count, sum(cost)::DOUBLE AS total_cost,
           max(file_date) AS last_file_date
    FROM {COSTED_LINES_SQL} WHERE invoice_day IS NOT NULL GROUP BY ALL"""


def daily_spend_merge(
    spark: SparkSession, data_dir: str, merge_from: date = date(2024, 3, 4)
) -> DataFrame:
    """Backfill daily customer spend, merge later files incrementally, then replay the last to exercise idempotency."""
    lines = read_retail_lines(spark, data_dir)
    table = DailySpend(
        spark, create_scratch_folder(spark, "daily-spend"), "daily_spend"
    )
    table.load_history(lines, before=merge_from)
    merged_file_dates = table.merge_files(lines.where(col("file_date") >= merge_from))
    table.merge_files(lines.where(col("file_date").isin(merged_file_dates[-1:])))
    return decimals_to_doubles(table.read())


DAILY_TRADE_SUMMARY_SQL = f"""
    SELECT invoice_day, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           count(DISTINCT customer_id) AS customer_count, count(DISTINCT stock_code) AS product_count,
           coalesce(sum(cost) FILTER (cost > 0), 0)::DOUBLE AS gross_cost,
           coalesce(sum(cost) FILTER (cost < 0), 0)::DOUBLE AS refund_cost,
           coalesce(sum(cost), 0)::DOUBLE AS net_cost, net_cost / nullif(invoice_count, 0) AS net_per_invoice
    FROM {COSTED_LINES_SQL} GROUP BY invoice_day"""


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily invoice, customer and product counts, revenue and refunds."""
    return decimals_to_doubles(
        summaries.daily_trade_summary(read_retail_lines(spark, data_dir))
    )


CUSTOMER_SUMMARY_SQL = f"""
    WITH known AS (
        SELECT *, date_trunc('hour', invoice_date) AS clock_hour,
               sum(cost) OVER (PARTITION BY customer_id, date_trunc('hour', invoice_date)) AS hour_cost
        FROM {COSTED_LINES_SQL} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)
    SELECT customer_id, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
           count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT stock_code) AS product_count,
           sum(cost)::DOUBLE AS total_cost,
           first(clock_hour ORDER BY hour_cost DESC, clock_hour) FILTER (hour_cost IS NOT NULL) AS peak_hour,
           max(hour_cost)::DOUBLE AS peak_cost
    FROM known GROUP BY customer_id"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchase history."""
    return decimals_to_doubles(
        summaries.customer_summary(read_retail_lines(spark, data_dir))
    )


PRODUCT_SUMMARY_SQL = f"""
    WITH coded AS (
        SELECT *, count(description) OVER (PARTITION BY stock_code, description) AS uses,
               invoice_date IS NOT NULL AND isfinite(unit_price) AS priced
        FROM {COSTED_LINES_SQL} WHERE stock_code IS NOT NULL)
    SELECT stock_code, first(description ORDER BY uses DESC, description) AS usual_description,
           first(unit_price ORDER BY invoice_date, line_id) FILTER (priced) AS first_price,
           last(unit_price ORDER BY invoice_date, line_id) FILTER (priced) AS last_price,
           count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS total_quantity,
           sum(cost)::DOUBLE AS total_cost
    FROM coded GROUP BY stock_code"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's description, prices and sales totals from the invoice lines."""
    return decimals_to_doubles(
        summaries.product_summary(read_retail_lines(spark, data_dir))
    )


COHORT_RETENTION_SQL = """
    WITH bought AS (
        SELECT DISTINCT customer_id, date_trunc('week', invoice_date)::DATE AS monday FROM retail_lines
        WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0),
    cohorts AS (
        SELECT customer_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
        FROM bought GROUP BY customer_id)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_customers, cohort_size,
           count(*) / cohort_size AS retention
    FROM bought JOIN cohorts USING (customer_id) GROUP BY cohort_week, weeks_since, cohort_size"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by first purchase week."""
    return summaries.weekly_cohort_retention(read_retail_lines(spark, data_dir))


DEDUPLICATED_LINES_SQL = f"""
    SELECT *, count(*) OVER copies AS copy_count FROM retail_lines
    WINDOW copies AS (PARTITION BY {", ".join(INVOICE_LINE.names)})
    QUALIFY row_number() OVER (copies ORDER BY file_date, line_id) = 1"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines, keeping the first of each along with its occurrence count."""
    return audit.deduplicate_lines(read_retail_lines(spark, data_dir))


MATCHED_RETURNS_SQL = """
    SELECT r.line_id AS return_line_id, r.quantity AS returned_quantity, p.line_id AS purchase_line_id,
           p.invoice_date AS purchase_time, p.quantity AS purchased_quantity
    FROM retail_lines r LEFT JOIN retail_lines p
      ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code
         AND p.invoice_date <= r.invoice_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY p.invoice_date DESC, p.line_id DESC) = 1"""


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return audit.match_returns(read_retail_lines(spark, data_dir))


QUANTITY_OUTLIERS_SQL = """
    WITH products AS (
        SELECT stock_code, count(quantity)::HUGEINT AS n, sum(quantity) AS total,
               sum(quantity::HUGEINT * quantity) AS squares, avg(quantity) AS avg_quantity,
               sqrt(n * squares - total * total) / n AS stddev_quantity
        FROM retail_lines GROUP BY stock_code)
    SELECT line_id, stock_code, quantity, avg_quantity, stddev_quantity
    FROM retail_lines JOIN products USING (stock_code)
    WHERE (n * quantity - total) * (n * quantity - total) > 9 * (n * squares - total * total)"""


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose quantity is more than three standard deviations from their product's mean."""
    return audit.quantity_outliers(read_retail_lines(spark, data_dir))


def approx_stock_code_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count at relative errors of 10%, 2% and 1%."""
    return estimates.stock_code_estimates(read_retail_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over 1, 7 and 28 days from stored daily sketches."""
    sketches = estimates.upsert_customer_sketches(
        read_retail_lines(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return estimates.active_customers(sketches)
