"""Product price history as validity periods (SCD Type 2), corrected when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from tillstream.functions.money import is_finite
from tillstream.operators.aggregates import count_by
from tillstream.retail.spend import invoice_day
from tillstream.retail.summaries import is_purchase
from tillstream.session import cached
from tillstream.sources.result_tables import VersionedTable
from tillstream.sources.schemas import create_empty_df
from tillstream.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from tillstream.streaming.sinks import LiveTable, for_each_delivery

PRICE_COLUMNS = ("stock_code", "invoice_date", "quantity", "unit_price")

_COUNT_KEYS = ["stock_code", "invoice_day", "unit_price"]
_PERIOD_KEYS = ["stock_code", "valid_from"]


def start_price_history(
    lines: DataFrame, output_folder: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> LiveTable:
    """Maintain ``price_history`` from sales that may arrive out of order.

    The ``daily_prices`` table holds line counts per product, day and price. Each micro-batch recomputes
    the periods of the affected products from those counts and writes only the periods that changed.
    """
    spark = lines.sparkSession
    price = col("unit_price")
    sales = lines.where(
        is_purchase() & col("stock_code").isNotNull() & is_finite(price) & (price > 0)
    )
    sales = sales.select("stock_code", invoice_day(), "unit_price")
    empty_counts = count_by(
        create_empty_df(spark, sales.schema), _COUNT_KEYS, "line_count"
    )
    counts_table = VersionedTable(
        spark, f"{output_folder}/daily_prices", empty_counts.schema, _COUNT_KEYS
    )
    schema = price_periods(empty_counts).schema
    history_table = VersionedTable(
        spark, f"{output_folder}/price_history", schema, _PERIOD_KEYS, "price_history"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_by(batch_df, _COUNT_KEYS, "line_count")) as batch_counts:
            counts_table.merge(batch_counts, batch_id, {"line_count": F.sum})
            stock_codes = batch_counts.select("stock_code")
            changes = _changed_periods(
                history_table.read_near(stock_codes),
                price_periods(counts_table.read_near(stock_codes)),
            )
            history_table.upsert(
                changes, batch_id, delete_where=col("line_count").isNull()
            )

    return for_each_delivery(sales, history_table, upsert_batch, settings)


def price_periods(counts: DataFrame) -> DataFrame:
    """Collapse each product's consecutive selling days at the same price into validity periods.

    ``counts`` holds a ``line_count`` per product, day and price. A day's price is its most frequent one,
    with ties going to the highest. A period is valid until the first day of the next. The window
    partitions hold at most one row per calendar day.
    """
    modal_price = F.max(struct("line_count", "unit_price"))["unit_price"].alias(
        "unit_price"
    )
    daily_prices = counts.groupBy("stock_code", "invoice_day").agg(
        modal_price, F.sum("line_count").alias("line_count")
    )
    product_window = Window.partitionBy("stock_code").orderBy("invoice_day")
    daily_prices = daily_prices.withColumn(
        "opens", ~col("unit_price").eqNullSafe(lag("unit_price").over(product_window))
    )
    daily_prices = daily_prices.withColumn(
        "valid_from", F.max(when(col("opens"), col("invoice_day"))).over(product_window)
    )
    periods = daily_prices.groupBy(*_PERIOD_KEYS, "unit_price").agg(
        F.sum("line_count").alias("line_count")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("stock_code").orderBy("valid_from")
    )
    return periods.select(
        *_PERIOD_KEYS, valid_to.alias("valid_to"), "unit_price", "line_count"
    )


def _changed_periods(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return new and updated periods, plus null-valued tombstones for stored periods that no longer exist."""

    def pack_values(periods: DataFrame, name: str) -> DataFrame:
        return periods.select(
            *_PERIOD_KEYS, struct("valid_to", "unit_price", "line_count").alias(name)
        )

    joined = pack_values(recomputed, "due").join(
        pack_values(stored, "stored"), _PERIOD_KEYS, "full"
    )
    return joined.where(~col("due").eqNullSafe(col("stored"))).select(
        *_PERIOD_KEYS, "due.*"
    )
