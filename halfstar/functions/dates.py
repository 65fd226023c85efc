"""Extract UTC date parts from Unix timestamps in seconds, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, year

from halfstar.functions.numeric import as_column, truncating_div

SECONDS_PER_DAY = 86_400

# The Gregorian calendar repeats every 400 years (146097 days).
_CYCLE_YEARS = 400
_CYCLE_SECONDS = 146_097 * SECONDS_PER_DAY


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date, or null if the timestamp is null or outside the DATE range."""
    return date_from_unix_date(floor(as_column(ts) / SECONDS_PER_DAY).try_cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Return the UTC year, even outside the DATE range, or null if it overflows 32 bits."""
    ts = as_column(ts)
    cycles = truncating_div(ts, _CYCLE_SECONDS)
    return (year(utc_date(ts % _CYCLE_SECONDS)) + cycles * _CYCLE_YEARS).try_cast("int")
