"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and reach the Parquet scan where Spark can push them down.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import LINE_TOTAL, MONEY

# Status values that the reports count. Compared exactly: case and spaces matter.
COUNTED_STATUSES = ("Completed", "Pending")

# Default look-back of the six-month reports.
REPORT_MONTHS = 6

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
MONEY_LIMIT = Decimal("9999999999999999.99")

TimeLike = str | dt.datetime | dt.date | Column
DateLike = str | dt.date | Column


def timestamp_value(value: TimeLike) -> Column:
    """A zone-less timestamp literal, independent of the session time zone; None gives null."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_value(value: DateLike) -> Column:
    """A date literal; None gives null."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def is_counted(status: str | Column = "status") -> Column:
    """True for the statuses the reports count; null and unknown statuses are not counted."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(*COUNTED_STATUSES), F.lit(False))


def trailing_timestamp_cutoff(as_of: TimeLike, months: int = REPORT_MONTHS) -> Column:
    """`as_of` minus whole calendar months, keeping the time of day.

    A day missing from the target month becomes that month's last day.
    """
    return F.timestamp_add("MONTH", F.lit(-months), timestamp_value(as_of))


def trailing_date_cutoff(as_of: TimeLike, months: int = REPORT_MONTHS) -> Column:
    """Calendar date of `as_of` minus whole calendar months, clamped at month end."""
    return F.add_months(timestamp_value(as_of).cast("date"), -months)


def order_day(order_date: str | Column = "order_date") -> Column:
    """Calendar date of an order time."""
    col = F.col(order_date) if isinstance(order_date, str) else order_date
    return col.cast("date")


def day_in_range(day: Column, start: DateLike, end: DateLike) -> Column:
    """Inclusive date range test."""
    return day.between(date_value(start), date_value(end))


def timestamp_in_days(ts: Column, start: DateLike, end: DateLike) -> Column:
    """`ts` falls on a calendar day in [start, end], written as a half-open
    timestamp range so that it can be pushed to the Parquet scan."""
    lo = date_value(start).cast("timestamp_ntz")
    hi = F.date_add(date_value(end), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as decimal(29,2); null when either side is null."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).cast(LINE_TOTAL)


def month_start(day: Column) -> Column:
    """First day of the calendar month of `day`."""
    return F.trunc(day, "month")


def fits_int(value: Column) -> Column:
    return value.isNull() | value.between(F.lit(INT_MIN), F.lit(INT_MAX))


def fits_money(value: Column) -> Column:
    return value.isNull() | (F.abs(value) <= F.lit(MONEY_LIMIT).cast("decimal(38,2)"))


def narrow_or_fail(value: Column, kind: str, what: str) -> Column:
    """Narrow a wide measure to int or decimal(18,2), failing the job if it does not fit."""
    if kind == "int":
        ok, target = fits_int(value), "int"
    else:
        ok, target = fits_money(value), MONEY.simpleString()
    return F.when(ok, value.cast(target)).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit {target}: "), value.cast("string")))
    ).cast(target)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate text and numbers, treating null as empty text."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *[c.cast("string") for c in cols])


def random_int(seed: int, low: int, high: int, *keys: Column | str) -> Column:
    """A whole number in [low, high] drawn from a hash of `keys` and `seed`.

    The value depends only on the keys and the seed, so it is the same however
    the work is split and when a task is retried.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(high - low + 1)) + F.lit(low)).cast("int")
