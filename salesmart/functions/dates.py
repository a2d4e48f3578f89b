"""Date expressions that do not depend on a time zone.

Source timestamps are wall-clock values. ``date_format``, ``date_trunc`` and ``lit(datetime)`` are avoided because
they convert through the session or system time zone, which shifts values that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    lit,
    month,
    rpad,
    split_part,
    substring_index,
    to_date,
    trunc,
    year,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def next_midnight(column: str) -> Column:
    """Return midnight at the end of the day in the given date column."""
    return date_add(column, 1).cast("timestamp_ntz")


def in_date_range(
    column: str, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a timestamp falls on a date or in an inclusive date range. Supports Parquet and JDBC pushdown."""
    start = lit(start_date).cast("timestamp_ntz")
    end = date_add(lit(end_date or start_date), 1).cast("timestamp_ntz")
    return (col(column) >= start) & (col(column) < end)


def month_start(column: str) -> Column:
    return trunc(to_date(column), "month")


def quarter_start(column: str) -> Column:
    return trunc(to_date(column), "quarter")


def month_index(column: Column | str) -> Column:
    """Return the number of calendar months since year 0, so that consecutive months differ by one."""
    return year(column) * 12 + month(column) - 1


def format_timestamp_micros(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = col(column).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))
