"""Date arithmetic on `date` and `timestamp_ntz` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, dayofmonth, lit, month, when, year

from hireloom.functions.columns import ColumnOrName, as_column


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date, dropping the time component."""
    return as_column(timestamp).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from `start` to `end` (23:59 to 00:01 is one day). May be negative."""
    return datediff(end, start).cast("bigint")


def days_open(is_open: ColumnOrName, opened_at: ColumnOrName, as_of: date) -> Column:
    """Count calendar days from `opened_at` to `as_of`; null unless the job is open."""
    return when(as_column(is_open), days_between(opened_at, lit(as_of)))


def days_excluding_hold(
    open_days: ColumnOrName, hold_days: ColumnOrName, missing_hold_as_zero: bool = False
) -> Column:
    """Subtract hold days from open days. Null hold days give null unless `missing_hold_as_zero`."""
    hold_col = (
        coalesce(hold_days, lit(0)) if missing_hold_as_zero else as_column(hold_days)
    )
    return as_column(open_days) - hold_col


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(day).cast("bigint") * 10000 + month(day) * 100 + dayofmonth(day)
