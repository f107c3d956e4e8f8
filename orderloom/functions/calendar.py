"""Date and duration expressions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def received_date() -> Column:
    """Return the UTC date of `received_at`."""
    return F.col("received_at").cast("date")


def order_month() -> Column:
    """Truncate `order_date` to the first day of the month."""
    return F.trunc("order_date", "month")


def format_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring_index(date.cast("string"), "-", 2)


def weeks_since(start: datetime.date, date: Column) -> Column:
    """Return the week offset from `start`: 0 for the first seven days, -1 for the seven before."""
    return F.floor(F.datediff(date, F.lit(start)) / 7).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` (both TIMESTAMP_NTZ), truncated toward zero."""
    return (end - start).cast("bigint")
