"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are stored as ``timestamp_ntz`` in UTC. Casts and ``date_trunc`` would interpret them in
the session time zone and shift values that fall in a daylight-saving gap, so these helpers work
with epoch microseconds instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)
from pyspark.sql.types import TimestampType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def literal(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def to_micros(time_col: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return call_function(
        "div", _to_column(time_col) - literal(_EPOCH), lit(MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return literal(_EPOCH) + lit(MICROSECOND) * micros


def _floor_to_units(micros: Column, unit: timedelta) -> Column:
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def slot(df: DataFrame, time_col: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` for a ``timestamp_ntz`` or zoned timestamp."""
    return _floor_to_units(
        (
            unix_micros(time_col)
            if is_zoned_timestamp(df, time_col)
            else to_micros(time_col)
        ),
        width,
    )


def floor_time(time_col: Column | str, width: timedelta) -> Column:
    """Round a ``timestamp_ntz`` down to the start of its epoch-aligned bucket of size ``width``."""
    return literal(_EPOCH) + lit(width) * _floor_to_units(to_micros(time_col), width)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return _floor_to_units(
        call_function("div", _to_column(end) - _to_column(start), lit(MICROSECOND)),
        MILLISECOND,
    )


def day_of(time_col: Column | str) -> Column:
    """Return the calendar date of a ``timestamp_ntz``."""
    return _to_column(time_col).cast("date")


def week_of(time_col: Column | str) -> Column:
    """Return the Monday of the week containing a ``timestamp_ntz``."""
    return trunc(day_of(time_col), "week")


def window(
    time_col: Column | str, width: timedelta, slide: timedelta | None = None
) -> Column:
    """Assign rows to half-open tumbling or sliding windows. Rows with a null timestamp are dropped."""
    return F.window(time_col, format_duration(width), format_duration(slide or width))


def window_start(time_col: Column | str, width: timedelta) -> Column:
    """Return the tumbling window start. Cheaper than ``floor_time``, but drops rows with a null timestamp."""
    return window(time_col, width)["start"]


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def is_zoned_timestamp(df: DataFrame, column: str) -> bool:
    """Return whether a column is a ``TimestampType``, the only type that watermarks accept."""
    return isinstance(df.schema[column].dataType, TimestampType)


def with_watermark(df: DataFrame, time_col: str, lateness: timedelta) -> DataFrame:
    """Set an event-time watermark on ``time_col`` with a delay threshold of ``lateness``.

    The column is converted to a zoned timestamp; use ``to_timestamp_ntz`` to convert the results back.
    """
    if not is_zoned_timestamp(df, time_col):
        df = df.withColumn(time_col, timestamp_micros(to_micros(time_col)))
    return df.withWatermark(time_col, format_duration(lateness))


def epoch_offset(step: timedelta = DAY) -> timedelta:
    """Return a multiple of ``step`` large enough to shift year 1 past 1970, Spark's initial watermark.

    Without this shift, pre-epoch event times, such as those from a reset clock, are treated as late.
    """
    return ((_EPOCH - datetime.min) // step + 1) * step


def shift_timestamps(
    df: DataFrame, columns: Sequence[str], offset: timedelta
) -> DataFrame:
    """Add ``offset`` to the given timestamp columns."""
    return df.withColumns({name: col(name) + lit(offset) for name in columns})


def to_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert every zoned timestamp column to ``timestamp_ntz`` in UTC."""
    zoned_columns = [name for name in df.columns if is_zoned_timestamp(df, name)]
    return df.withColumns(
        {name: from_micros(unix_micros(name)) for name in zoned_columns}
    )
