"""Order-independent aggregates that support partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when


def sum_where(count_col: str, condition: Column) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning zero if none match."""
    return F.sum(when(condition, col(count_col)).otherwise(0))


def latest_non_null(value_col: str, time_col: str) -> Column:
    """Return a (time, value) struct for the latest row with a non-null value.

    Null timestamps sort first, and ties are broken by the greatest value.
    """
    return F.max(when(isnotnull(value_col), struct(time_col, value_col)))


def min_value_at_max(value_col: str, order_col: str) -> Column:
    """Return the non-null value with the highest ``order_col``, taking the smallest on ties."""
    return F.min(when(isnotnull(value_col), struct(-col(order_col), value_col)))[
        value_col
    ]
