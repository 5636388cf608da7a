"""Date and window helpers for epoch milliseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
HOUR_MS = 3_600 * SECOND_MS
DAY_MS = 24 * HOUR_MS


def day_start_ms(day: str) -> int:
    """Return midnight UTC of a yyyy-MM-dd date in epoch milliseconds."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MS


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"


def floor_to(epoch_ms: Column, size_ms: Column | int) -> Column:
    """Round `epoch_ms` down to a multiple of `size_ms`."""
    return epoch_ms - F.pmod(epoch_ms, size_ms)


def day_number(epoch_ms: Column) -> Column:
    """Return the number of whole days since 1970-01-01, negative for earlier dates."""
    return F.floor(epoch_ms / DAY_MS).cast("int")


def format_day(epoch_day: Column) -> Column:
    """Format a number of days since the epoch as yyyy-MM-dd."""
    return F.date_from_unix_date(epoch_day).cast("string")


def to_local_day(epoch_ms: Column, time_zone: str = "UTC") -> Column:
    """Return the date of `epoch_ms` in `time_zone` as yyyy-MM-dd."""
    if time_zone != "UTC":
        epoch_ms = F.unix_millis(
            F.from_utc_timestamp(F.timestamp_millis(epoch_ms), time_zone)
        )
    return format_day(day_number(epoch_ms))


def format_iso_timestamp(epoch_ms: Column) -> Column:
    """Format `epoch_ms` as ISO 8601, e.g. 2024-03-11T08:05:00.250+00:00."""

    def format_field(prefix: str, unit_ms: int, n_units: int) -> Column:
        value = F.floor(F.pmod(epoch_ms, unit_ms * n_units) / unit_ms)
        return F.concat(
            F.lit(prefix), F.lpad(value.cast("string"), len(str(n_units - 1)), "0")
        )

    time_fields = (
        format_field("T", HOUR_MS, 24),
        format_field(":", 60 * SECOND_MS, 60),
        format_field(":", SECOND_MS, 60),
    )
    return F.concat(
        to_local_day(epoch_ms),
        *time_fields,
        format_field(".", 1, SECOND_MS),
        F.lit("+00:00"),
    )


def to_week_start(epoch_ms: Column) -> Column:
    """Return the Monday of the UTC week of `epoch_ms` as yyyy-MM-dd. Epoch day 0 was a Thursday."""
    day = day_number(epoch_ms)
    return format_day(day - F.pmod(day + 3, 7))


def window_starts(epoch_ms: Column, size_ms: int, advance_ms: int) -> Column:
    """Return the start times of all hopping windows that contain `epoch_ms`.

    Each window covers [start, start + size_ms), and a new one starts every `advance_ms`.
    """
    if not 0 < advance_ms <= size_ms:
        raise ValueError(f"a window of {size_ms} ms cannot advance by {advance_ms} ms")
    earliest_start = floor_to(epoch_ms - size_ms, advance_ms) + advance_ms
    return F.sequence(
        earliest_start, floor_to(epoch_ms, advance_ms), F.lit(advance_ms).cast("long")
    )


def window_label(key: Column, start_ms: Column, size_ms: int) -> Column:
    """Format the `key[start,end)` label under which a window's result is published."""
    return F.format_string("%s[%s,%s)", key, start_ms, start_ms + size_ms)
