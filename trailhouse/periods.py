"""Arrival days and hours, the units in which data is loaded and overwritten.

Both are tuples of zero-padded strings that sort chronologically and serve as partition values.
"""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

_HOUR_FOLDER = re.compile(r"[0-9]{4}(/[0-9]{2}){3}")


class UsageError(ValueError):
    """Raised when arguments do not specify a valid day or hour."""


class Hour(NamedTuple):
    year: str
    month: str
    day: str
    hour: str

    @classmethod
    def from_args(cls, args: Sequence[str | None] | None) -> "Hour":
        """Parse exactly four zero-padded arguments: year, month, day and hour."""
        if (
            args is None
            or len(args) != 4
            or not _HOUR_FOLDER.fullmatch("/".join(map(str, args)))
        ):
            raise UsageError(f"expected YYYY MM DD HH, got {args}")
        try:
            datetime(*map(int, args))
        except ValueError as error:
            raise UsageError(f"{'/'.join(args)} is not a real hour: {error}") from None
        return cls(*args)

    @classmethod
    def parse(cls, partition_path: str) -> "Hour":
        """Parse a ``YYYY/MM/DD/HH`` partition path."""
        return cls.from_args(partition_path.split("/"))

    @property
    def folder(self) -> str:
        return "/".join(self)

    @property
    def arrival_day(self) -> "Day":
        return Day(self.year, self.month, self.day)


class Day(NamedTuple):
    year: str
    month: str
    day: str

    @classmethod
    def of(cls, dt: date) -> "Day":
        return cls(f"{dt.year:04d}", f"{dt.month:02d}", f"{dt.day:02d}")

    @classmethod
    def parse(cls, text: str) -> "Day":
        """Parse a ``YYYY-MM-DD`` date string."""
        try:
            return cls.of(date.fromisoformat(text))
        except ValueError:
            raise UsageError(
                f"expected a real date as YYYY-MM-DD, got {text!r}"
            ) from None

    @property
    def first_hour(self) -> Hour:
        return Hour(*self, "00")

    @property
    def last_hour(self) -> Hour:
        return Hour(*self, "23")

    def to_date(self) -> date:
        return date(*map(int, self))


def days_of(hours: Sequence[Hour]) -> list[Day]:
    """Return the distinct arrival days of ``hours`` in chronological order."""
    return sorted({hour.arrival_day for hour in hours})


def days_between(start: Day, end: Day) -> list[Day]:
    """Return all days from ``start`` to ``end``, inclusive."""
    ordinals = range(start.to_date().toordinal(), end.to_date().toordinal() + 1)
    return [Day.of(date.fromordinal(ordinal)) for ordinal in ordinals]


def days_ending(end: Day, n_days: int) -> list[Day]:
    """Return the ``n_days`` days up to and including ``end``."""
    return days_between(Day.of(end.to_date() - timedelta(days=n_days - 1)), end)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
