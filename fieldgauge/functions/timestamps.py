"""UTC timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    unix_micros,
    unix_millis,
)


def to_utc(dt: datetime) -> datetime:
    """Convert to UTC; a naive datetime is assumed to be UTC already."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration, unaffected by daylight saving time transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the time bucket containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(width)))


def utc_date(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    return date_from_unix_date(
        (time_bucket(timestamp, day) / to_micros(day)).cast("int")
    )


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def format_record_timestamp(timestamp: Column | str) -> Column:
    """Format a new result record's timestamp, rounded half up to milliseconds with three fractional digits."""
    shifted = add_duration(timestamp, timedelta(microseconds=500))
    return format_utc(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_record_timestamp(timestamp_str: Column | str = "timestamp") -> Column:
    """Parse a record's timestamp string.

    Legacy records store unpadded milliseconds from 0 to 1000, so ``.7Z`` means 7 ms.
    """
    base_timestamp = concat(substring_index(timestamp_str, ".", 1), lit("Z")).cast(
        "timestamp"
    )
    millis = substring_index(substring_index(timestamp_str, ".", -1), "Z", 1).cast(
        "long"
    )
    return timestamp_millis(unix_millis(base_timestamp) + millis)


def run_folder_name(started_at: Column | str) -> Column:
    """Return the directory name for a run's audit lists."""
    return format_utc(started_at, "'run_'MMddyyyy_HHmmss")
