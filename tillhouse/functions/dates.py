"""Date helpers for timestamps without a time zone. All return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofweek,
    expr,
    get,
    lit,
    make_date,
    split,
    timestamp_add,
    timestamp_diff,
    try_to_timestamp,
    unix_micros,
)

DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _name_at(names: str, position: Column) -> Column:
    return get(split(lit(names), " "), position - 1)


def day_name(timestamp: Column | str) -> Column:
    return _name_at(DAY_NAMES, dayofweek(timestamp))


def month_name(month: Column) -> Column:
    return _name_at(MONTH_NAMES, month)


def month_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the `year` and `month` partition columns used by every layer."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as yyyy-MM."""
    return date_format(make_date(year, month, lit(1)), "yyyy-MM")


def month_index(timestamp: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    return timestamp_diff("MICROSECOND", start, end)


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a string into a TIMESTAMP_NTZ using a Spark datetime pattern, returning null on failure.

    Parsing uses UTC, so times in a daylight saving gap of the session time zone are not shifted.
    """
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))
