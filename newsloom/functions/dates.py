"""Parse publication dates as written, without adjusting for the UTC offset or the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    translate,
    trunc,
    unix_seconds,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_SECOND_PATTERN = r"[0-5]\d"
_OFFSET_PATTERN = rf"(?:Z|[+-]{_HOUR_PATTERN}:?{_MINUTE_SECOND_PATTERN})"
_ISO_DATETIME_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_HOUR_PATTERN}(?:(:?){_MINUTE_SECOND_PATTERN}(?:\1{_MINUTE_SECOND_PATTERN}(?:[.,]\d+)?)?)?{_OFFSET_PATTERN}?)?\z"
_ZONED_DATETIME_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}{_OFFSET_PATTERN}\z"


def _parse_date_prefix(value: Column, pattern: str) -> Column:
    date_part = substring(value, 1, 10)
    return when(
        value.rlike(pattern) & date_part.try_cast("date").isNotNull(),
        translate(date_part, "-", "/"),
    )


def parse_iso_date(value: Column) -> Column:
    """Convert an ISO date with optional time, fraction and offset to ``YYYY/MM/DD``, or null if malformed."""
    return _parse_date_prefix(value, _ISO_DATETIME_PATTERN)


def parse_zoned_date(value: Column) -> Column:
    """Convert ``YYYY-MM-DDThh:mm:ss`` with a mandatory offset to ``YYYY/MM/DD``, or null for any other input."""
    return _parse_date_prefix(value, _ZONED_DATETIME_PATTERN)


def parse_record_date(value: Column) -> Column:
    """Parse an article record's ``YYYY/MM/DD`` date, returning null if it is not a valid calendar date."""
    return when(
        value.rlike(r"\A(?!0000)\d{4}/\d\d/\d\d\z"),
        translate(value, "/", "-").try_cast("date"),
    )


def parse_record_month(value: Column) -> Column:
    """Return the ``YYYY/MM`` part of a record's date, or null if the date is invalid."""
    return when(parse_record_date(value).isNotNull(), substring(value, 1, 7))


def truncate_to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC, regardless of the session time zone."""
    return trunc(
        date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int")),
        "month",
    )
