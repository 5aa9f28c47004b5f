"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone and locale."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_START_OF_YEAR_10000 = 253_402_300_800


def parse_iso_time(text: Column) -> Column:
    """The instant written exactly like 2024-11-20T12:34:56Z; null for fractions, offsets and impossible dates."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_epoch_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, dropping any fraction. Return null outside the years 1970 to 9999."""
    return F.when(
        (seconds >= 0) & (seconds < _START_OF_YEAR_10000),
        F.timestamp_seconds(F.floor(seconds)),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds. Spark intervals would be affected by DST in the session time zone."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds, which may be negative."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_in_timestamps(column: str, epoch_micros: Collection[int]) -> Column:
    """Build an IN predicate for the given timestamps. Unlike a join, it is pushed down to the scan."""
    in_list = ", ".join(
        f"timestamp_micros({micros})" for micros in sorted(epoch_micros)
    )
    return F.expr(f"{column} IN ({in_list})") if epoch_micros else F.lit(False)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def day_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY) * MICROS_PER_DAY
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))
