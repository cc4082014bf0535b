"""Date and time expressions, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def stock_day() -> Column:
    """Cast `stock_date` to a date, keeping the column name."""
    return F.col("stock_date").cast("date").alias("stock_date")


def month_start() -> Column:
    """Truncate `stock_date` to the first day of its month."""
    return F.trunc(stock_day(), "month").alias("month_start")


def is_on_or_before(day: date) -> Column:
    """Check whether `stock_date` is on or before `day`, in a form that allows predicate pushdown."""
    return F.col("stock_date") < F.lit(day + timedelta(1))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def as_utc_instant(column: str) -> Column:
    """Convert a `timestamp_ntz` column to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds((F.col(column) - _epoch()).cast("decimal(18,6)"))


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
