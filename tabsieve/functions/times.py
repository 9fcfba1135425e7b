"""Date and time expressions that use UTC regardless of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400

# Matches yyyy-MM-dd HH:mm:ss from year 1 onward. Calendar date validation is left to the cast.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(instant).cast("date")


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return hour(_to_utc_timestamp_ntz(instant))


def within_utc_days(instant: Column, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in the inclusive UTC date range. Supports predicate pushdown to file scans."""
    start = calendar.timegm(first_day.timetuple())
    end = calendar.timegm(last_day.timetuple()) + SECONDS_PER_DAY
    return (instant >= timestamp_seconds(lit(start))) & (
        instant < timestamp_seconds(lit(end))
    )


def parse_timestamp_date(text: Column) -> Column:
    """Parse the date from a strict yyyy-MM-dd HH:mm:ss string, returning null if the format or value is invalid."""
    return when(
        text.rlike(TIMESTAMP_PATTERN), substring_index(text, " ", 1).try_cast("date")
    )
