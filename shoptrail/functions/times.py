"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    to_utc_timestamp,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def _truncating_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone as UTC, returning null for an invalid date or time.

    Spark accepts several formats, so callers must validate the format first.
    """
    return when(~text.startswith("0000"), concat(text, lit("Z")).try_cast("timestamp"))


def format_utc(instant: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` doesn't accept a time zone."""
    return to_csv(
        struct(instant), {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    )


def reinterpret_in_timezone(local_time: Column, zone: str) -> Column:
    """Reinterpret a timestamp that was parsed as UTC as wall-clock time in ``zone``.

    Times in a DST gap or overlap use the standard offset. Spark resolves ambiguous times with the DST
    offset, so the next day's offset is preferred whenever it round-trips to the same wall-clock time.
    """
    with_next_day_offset = add_seconds(
        to_utc_timestamp(add_seconds(local_time, DAY), zone), -DAY
    )
    round_trips = from_utc_timestamp(with_next_day_offset, zone) == local_time
    return when(round_trips, with_next_day_offset).otherwise(
        to_utc_timestamp(local_time, zone)
    )


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_millis(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated toward zero."""
    return _truncating_divide(elapsed_micros(start, end), 1000)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return _truncating_divide(elapsed_micros(start, end), MICROS_PER_SECOND)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of elapsed 24-hour periods, truncated toward zero (-23 hours is 0 days)."""
    return _truncating_divide(elapsed_micros(start, end), DAY * MICROS_PER_SECOND)


def floor_timestamp(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch, such as the start of the UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def epoch_day(instant: Column | str) -> Column:
    """Return a timestamp's UTC date as the number of days since 1970-01-01."""
    return floor(unix_seconds(instant) / DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return date_from_unix_date(epoch_day(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")
