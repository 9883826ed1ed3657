"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
