"""Timestamp parsing and UTC calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    overlay,
    substring,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_SECONDS_POSITION = len("yyyy-mm-ddThh:mm") + 1

# Bounds of the years 1 to 9999 in epoch seconds (end exclusive).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC unless it has an offset.

    Any other format returns null. A plain cast would also accept year-only values, time-only
    values and zone names.
    """
    iso = trim(text)
    with_seconds = when(substring(iso, _SECONDS_POSITION, 1) == ":", iso).otherwise(
        overlay(iso, lit(":00"), _SECONDS_POSITION, 0)
    )
    return (
        when(
            iso.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(with_seconds, lit("Z")),
        )
        .when(
            iso.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            with_seconds,
        )
        .when(iso.rlike(rf"\A{_DATE_PATTERN}\z"), concat(iso, lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    in_range = (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
    return date_from_unix_date(
        floor(when(in_range, seconds) / SECONDS_PER_DAY).cast("int")
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp, or null outside the years 1970 to 9999."""
    return timestamp_seconds(
        floor(when((seconds >= 0) & (seconds < _END_SECOND), seconds))
    )


def to_month_key(date: Column) -> Column:
    """Convert a date to a yyyymm integer key."""
    return year(date) * 100 + month(date)


def to_date_key(date: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return to_month_key(date) * 100 + dayofmonth(date)


def date_parts(timestamp: Column, prefix: str = "review") -> dict[str, Column]:
    """Return the UTC year, month, weekday (Sunday is 1) and day of month, keyed by column name."""
    date = utc_date(timestamp)
    return {
        f"{prefix}_year": year(date),
        f"{prefix}_month": month(date),
        f"{prefix}_day_of_week": dayofweek(date),
        f"{prefix}_day_of_month": dayofmonth(date),
    }
