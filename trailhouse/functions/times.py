"""Parsing of producer timestamp strings, and timestamp arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    substring_index,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

# The two accepted formats. Spark's cast is far more lenient (it accepts bare years, bare times and
# zone names), so strings are validated against these patterns first.
EPOCH_SECONDS_PATTERN = r"^[+-]?[0-9]{1,10}(\.[0-9]+)?\z"
ISO_8601_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?\z"
)

# A known producer bug. These values are rejected as event times, but can be repaired later.
EPOCH_MILLISECONDS_PATTERN = r"^[0-9]{13}\z"


def parse_iso_time(raw_time: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Returns null if invalid."""
    return when(raw_time.rlike(ISO_8601_PATTERN), raw_time.try_cast("timestamp"))


def parse_epoch_seconds(raw_time: Column) -> Column:
    """Parse epoch seconds (up to 10 digits), truncating any fraction. Returns null if invalid."""
    whole_seconds = substring_index(raw_time, ".", 1).try_cast("long")
    return timestamp_seconds(when(raw_time.rlike(EPOCH_SECONDS_PATTERN), whole_seconds))


def parse_epoch_milliseconds(raw_time: Column) -> Column:
    """Parse epoch milliseconds (exactly 13 digits). Returns null if invalid."""
    return timestamp_millis(
        when(raw_time.rlike(EPOCH_MILLISECONDS_PATTERN), raw_time.try_cast("long"))
    )


def parse_event_time(raw_time: Column) -> Column:
    """Parse an ISO or epoch-seconds event time. Invalid input returns null and never raises."""
    return coalesce(parse_iso_time(raw_time), parse_epoch_seconds(raw_time))


def classify_time_format(raw_time: Column) -> Column:
    """Classify a timestamp string as ``iso``, ``epoch``, ``missing`` or ``unreadable``."""
    return (
        when(raw_time.isNull(), "missing")
        .when(parse_iso_time(raw_time).isNotNull(), "iso")
        .when(parse_epoch_seconds(raw_time).isNotNull(), "epoch")
        .otherwise("unreadable")
    )


def time_bucket(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(time_col) / width.total_seconds())


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6
