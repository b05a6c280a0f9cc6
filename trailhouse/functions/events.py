"""Derived event columns (ID, page, amount) and aggregates by action."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    map_keys,
    sha2,
    substring_index,
    try_element_at,
    when,
)

# The only accepted format for monetary amounts.
AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def click_id(event_time: Column) -> Column:
    """Compute the event ID as the SHA-256 of the user, session, time, action and URL.

    Null fields are skipped and attributes are excluded, so a resent event keeps the same ID.
    """
    key_cols = (
        "user_id",
        "session_id",
        event_time.cast("string"),
        "action",
        "page_url",
    )
    return sha2(concat_ws("::", *key_cols), 256)


def page(url: Column | str = "page_url") -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def browser(user_agent: Column | str = "user_agent") -> Column:
    """Extract the leading product name from a user agent."""
    return substring_index(user_agent, "/", 1)


def attribute(key: str, attrs_col: str = "attrs") -> Column:
    """Return the value for ``key``, or null if the key is missing or the map is null."""
    return try_element_at(attrs_col, lit(key))


def attribute_count(attrs_col: str = "attrs") -> Column:
    """Count map entries, including those with null values. Returns null for a null map."""
    return array_size(map_keys(attrs_col))


def amount_text(attrs_col: str = "attrs") -> Column:
    """Return the raw amount string sent by the producer."""
    return attribute("amount", attrs_col)


def amount(attrs_col: str = "attrs") -> Column:
    """Parse the amount as a decimal, returning null unless it fully matches ``AMOUNT_PATTERN``."""
    raw_amount = amount_text(attrs_col)
    return when(raw_amount.rlike(AMOUNT_PATTERN), raw_amount).cast("decimal(12,2)")


def total_amount(amount_col: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning zero if there are none."""
    return coalesce(F.sum(amount_col), lit(0)).cast("decimal(22,2)")


def is_action(action: str) -> Column:
    """Match rows with the given action. The comparison is case- and whitespace-sensitive."""
    return col("action") == action


def time_of_action(action: str) -> Column:
    """Return the event time for rows with the given action, otherwise null."""
    return when(is_action(action), col("event_time"))


def count_action(action: str) -> Column:
    """Count the rows with the given action."""
    return count_if(is_action(action))


def clicks_and_purchases() -> list[Column]:
    """Return the ``clicks`` and ``purchases`` aggregates used by most reports."""
    return [
        count_action("click").alias("clicks"),
        count_action("purchase").alias("purchases"),
    ]


def all_not_null(*col_names: str) -> Column:
    """Match rows with no nulls in these columns. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
