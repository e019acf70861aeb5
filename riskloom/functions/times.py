"""Strict date parsing and calendar features, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    datediff,
    expr,
    extract,
    floor,
    lit,
    lpad,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from riskloom.functions.numbers import flag, floor_div

DAY_SECONDS = 86_400

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``, returning null for invalid input."""
    return when(
        text.rlike(rf"{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, returning null for invalid input."""
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date and time as a UTC ``timestamp_ntz``, returning null for invalid input."""
    pattern = rf"{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    parsed_ntz = when(text.rlike(rf"{pattern}\z"), text.try_cast("timestamp_ntz"))
    return parsed_ntz.when(
        text.rlike(rf"{pattern}(Z|[+-]\d\d:?\d\d)\z"),
        to_utc_ntz(text.try_cast("timestamp")),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return timestamp_micros(
        ((timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast("long")
    )


def utc_now() -> Column:
    return to_utc_ntz(current_timestamp())


def format_timestamp(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp_ntz.cast("string"), ".", 1)


def format_iso_timestamp(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    micros = (extract(lit("SECOND"), timestamp_ntz) % 1 * 1_000_000).cast("int")
    return concat(
        translate(format_timestamp(timestamp_ntz), " ", "T"),
        lit("."),
        lpad(micros.cast("string"), 6, "0"),
    )


def epoch_day(unix_time: Column) -> Column:
    return floor_div(unix_time, DAY_SECONDS)


def age_in_years(as_of: Column, birth_date: Column) -> Column:
    """Return the age in whole 365-day years, which is negative if ``birth_date`` is after ``as_of``."""
    return floor(datediff(as_of.cast("date"), birth_date) / 365).cast("int")


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 otherwise. Monday is day 0."""
    return flag(day_of_week >= 5)


def night_flag(hour: Column) -> Column:
    return flag((hour >= 22) | (hour <= 6))
