"""Date and time arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    month,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)


def month_number(date_col: Column | str) -> Column:
    """Return calendar months since January 1970, for subtracting and enumerating months."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month with the given `month_number`."""
    return last_day(add_months(date_from_unix_date(lit(0)), month_index))


def month_ends_through(end_date: date, count: int) -> list[date]:
    """Return the previous `count - 1` month ends in ascending order, followed by `end_date`."""
    dates = [end_date]
    while len(dates) < count:
        dates.append(dates[-1].replace(day=1) - timedelta(days=1))
    return dates[::-1]


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's fixed-length period, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds()).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)))


def add_elapsed_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )
