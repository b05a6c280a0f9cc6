"""Expressions for the arrival partition columns and the object keys they are derived from.

Filters use simple comparisons to allow partition pruning and data skipping on Parquet statistics.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    make_date,
    substring,
    substring_index,
)

from trailhouse.periods import Day
from trailhouse.schemas import ARRIVAL_DAY


def arrival_date() -> Column:
    """Return the arrival day as a date."""
    return make_date(*ARRIVAL_DAY)


def arrival_hour() -> Column:
    """Return the start of the arrival hour as a timestamp."""
    return expr("make_timestamp(year, month, day, hour, 0, 0)")


def arrived_on(day: Day) -> Column:
    """Match rows that arrived on ``day``."""
    return (
        (col("year") == day.year)
        & (col("month") == day.month)
        & (col("day") == day.day)
    )


def arrived_among(days: Sequence[Day]) -> Column:
    """Match rows that arrived on any of ``days``."""
    predicate = lit(False)
    for (year, month), month_days in groupby(sorted(days), lambda day: day[:2]):
        in_month = (col("year") == year) & (col("month") == month)
        predicate |= in_month & col("day").isin([day.day for day in month_days])
    return predicate


def arrived_before(day: Day) -> Column:
    """Match rows that arrived before ``day``."""
    year, month = col("year"), col("month")
    earlier_in_year = (month < day.month) | (
        (month == day.month) & (col("day") < day.day)
    )
    return (year < day.year) | ((year == day.year) & earlier_in_year)


def arrived_between(start_day: Day, end_day: Day) -> Column:
    """Match rows that arrived between ``start_day`` and ``end_day``, inclusive."""
    return ~arrived_before(start_day) & (arrived_before(end_day) | arrived_on(end_day))


def arrival_columns(path: Column | str) -> dict[str, Column]:
    """Extract the arrival columns from a key or path ending in ``YYYY/MM/DD/HH/<name>``."""
    suffix = substring_index(path, "/", -5)
    return {
        "year": substring(suffix, 1, 4),
        "month": substring(suffix, 6, 2),
        "day": substring(suffix, 9, 2),
        "hour": substring(suffix, 12, 2),
    }


def arrival_date_from_key(key: Column | str) -> Column:
    """Parse the arrival date from an object key, returning null if the layout does not match."""
    arrival_cols = arrival_columns(key)
    return concat_ws("-", *(arrival_cols[name] for name in ARRIVAL_DAY)).try_cast(
        "date"
    )
