"""Parsers for the date formats used by news sites, and local date helpers.

No expression here depends on the session time zone or raises on invalid input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    format_string,
    get,
    lit,
    regexp_replace,
    split,
    timestamp_millis,
    unix_seconds,
    when,
)

from newsloom.functions.arrays import bind
from newsloom.functions.text import to_ascii_digits, split_on_whitespace

LOCAL_OFFSET = dt.timedelta(hours=7)
BUDDHIST_ERA_OFFSET = 543

# Thai month names in full and abbreviated, January first.
THAI_MONTHS = """
    มกราคม กุมภาพันธ์ มีนาคม เมษายน พฤษภาคม มิถุนายน
    กรกฎาคม สิงหาคม กันยายน ตุลาคม พฤศจิกายน ธันวาคม
""".split()
THAI_MONTHS_SHORT = (
    "ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.".split()
)

_SECONDS_PER_DAY = 86_400
_LAST_MILLISECOND_OF_9999 = 253_402_275_599_999
_YEAR_MONTH_DAY = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def to_local_date(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a date in the local time zone, UTC+7."""
    seconds = unix_seconds(timestamp) + int(LOCAL_OFFSET.total_seconds())
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def calendar_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; return null if invalid."""
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with an offset or Z suffix; return null for anything else."""
    with_seconds = regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds into a timestamp; return null if invalid."""
    millis = when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))
    return timestamp_millis(when(millis <= _LAST_MILLISECOND_OF_9999, millis))


def thai_date(text: Column | str) -> Column:
    """Parse a leading day, Thai month and Buddhist Era year into a date; return null if invalid.

    The year is converted before validation, so 29 ก.พ. 2563 parses as the leap day of 2020.
    """

    def parse_int(part: Column) -> Column:
        return when(part.rlike(r"^\d+\z"), part.try_cast("int"))

    def parse_parts(parts: Column) -> Column:
        month_names = split(lit(" ".join(THAI_MONTHS + THAI_MONTHS_SHORT)), " ")
        position = array_position(month_names, get(parts, 1))
        month = when(position > 12, position - 12).otherwise(position)
        year = parse_int(get(parts, 2)) - BUDDHIST_ERA_OFFSET
        date_str = format_string("%04d-%d-%d", year, month, parse_int(get(parts, 0)))
        return bind(date_str, calendar_date)

    return bind(split_on_whitespace(to_ascii_digits(text)), parse_parts)


@dataclass(frozen=True)
class Days:
    """An inclusive range of local dates from `first` to `last`."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the range of days ends ({self.last}) before it starts")

    @classmethod
    def single(cls, day: dt.date) -> Days:
        return cls(day, day)

    def __iter__(self) -> Iterator[dt.date]:
        ordinals = range(self.first.toordinal(), self.last.toordinal() + 1)
        return map(dt.date.fromordinal, ordinals)

    def cover(self, timestamp: Column) -> Column:
        """Check whether `timestamp` is in range, using bounds that push down to a Parquet scan."""
        midnight = dt.time(tzinfo=dt.timezone(LOCAL_OFFSET))
        start = dt.datetime.combine(self.first, midnight)
        end = dt.datetime.combine(self.last, midnight) + dt.timedelta(days=1)
        return (timestamp >= lit(start)) & (timestamp < lit(end))
