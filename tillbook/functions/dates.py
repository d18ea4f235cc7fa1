"""Strict date parsing and UTC date arithmetic independent of the session time zone."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ISO_DATE = "yyyy-MM-dd"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_NUMERIC_FIELD_PATTERN = "yyyy|MM|dd"
_TIMEZONE_SUFFIX_PATTERN = r":\d\d(\.\d+)?\s*(Z|UTC|[+-]\d\d(:?\d\d)?)\s*\z"


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse `text` as a date, returning null unless it matches `date_format` exactly.

    Padding, a time component, single-digit fields and invalid dates yield null, never an error.
    """
    # Casting ISO dates is several times faster than parsing them with a format.
    parsed_date = (
        text.try_cast("date")
        if date_format == ISO_DATE
        else try_to_date(text, date_format)
    )
    regex = _date_format_to_regex(date_format)
    return parsed_date if regex is None else when(text.rlike(regex), parsed_date)


def _date_format_to_regex(date_format: str) -> str | None:
    """Convert a format of yyyy, MM, dd and separators to a regex; return None for other formats."""
    if not set(re.findall(r"y+|M+|d+|[^-/. ]", date_format)) <= set(
        _NUMERIC_FIELD_PATTERN.split("|")
    ):
        return None
    # Reject all-zero fields: there is no year, month or day 0.
    regex = re.sub(
        _NUMERIC_FIELD_PATTERN,
        lambda match: rf"(?!0{{{len(match[0])}}})\d{{{len(match[0])}}}",
        date_format.replace(".", r"\."),
    )
    return rf"\A{regex}\z"


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`; negative if `start` is later."""
    return (unix_micros(end) - unix_micros(start)) / (_SECONDS_PER_HOUR * 1e6)


def coerce_to_date(value: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp (in UTC) or strict ISO string to a date."""
    if isinstance(data_type, StringType):
        return parse_date(value)
    if isinstance(data_type, TimestampType):
        return to_utc_date(value)
    return value.cast("date")


def coerce_to_timestamp(value: Column, data_type: DataType) -> Column | None:
    """Convert a date, timestamp or ISO string to a timestamp, assuming UTC if it has no time zone.

    Return None for any other type.
    """
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, DateType):
        return utc_midnight(value)
    if isinstance(data_type, TimestampNTZType):
        return concat(value.cast("string"), lit("Z")).cast("timestamp")
    if isinstance(data_type, StringType):
        ntz_as_utc = coerce_to_timestamp(
            value.try_cast("timestamp_ntz"), TimestampNTZType()
        )
        return when(
            value.rlike(_TIMEZONE_SUFFIX_PATTERN), value.try_cast("timestamp")
        ).otherwise(ntz_as_utc)
    return None


def optional_date(value: date | str | None) -> date | None:
    """Parse an optional date parameter, treating an empty string as None."""
    if isinstance(value, str):
        return date.fromisoformat(value) if value else None
    return value


def resolve_utc_datetime(timestamp: datetime | None = None) -> datetime:
    """Return `timestamp` in UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
