"""Reconcile the daily user table with the fact table, without reprocessing raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from trailhouse.operators.calendars import arrival_days
from trailhouse.schemas import ARRIVAL_DAY
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.workspace import materialized

_KEY_COLUMNS = ("user_id", *ARRIVAL_DAY)


def repair_users(users: PartitionedTable, facts: DataFrame) -> DataFrame:
    """Ensure one row per user and arrival day in ``facts``, with correct first and last seen times.

    The facts have no user agent or IP address, so existing values are kept and inserted rows get
    nulls. Only partitions with changes are rewritten. Returns the changed rows, each with its
    ``outcome``: ``inserted``, ``corrected`` or ``removed``.
    """
    users.recover()
    expected_span = struct(F.min("event_time"), F.max("event_time"))
    spans = _with_null_safe_key(
        facts.groupBy(*_KEY_COLUMNS).agg(expected_span.alias("span"))
    ).select("key", "span")
    outcome = (
        when(isnull("span"), "removed")
        .when(isnull("year"), "inserted")
        .when(col("span") != struct("first_seen", "last_seen"), "corrected")
    )
    compared = (
        _with_null_safe_key(users.read())
        .join(spans, "key", "full")
        .withColumn("outcome", outcome)
    )
    timestamp_exprs = "span.col1 AS first_seen", "span.col2 AS last_seen"
    changes = compared.selectExpr(
        "key.*", *timestamp_exprs, "user_agent", "ip", "outcome"
    )
    changes = materialized(changes.filter(isnotnull("outcome")), "user_changes")

    if days := arrival_days(changes):
        unchanged = _with_null_safe_key(users.read(days)).join(
            _with_null_safe_key(changes), "key", "left_anti"
        )
        repaired = unchanged.unionByName(
            changes.filter("outcome != 'removed'"), allowMissingColumns=True
        )
        users.rewrite(users.sized(repaired), days)
    return changes


def with_repair_outcomes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each row's repair ``outcome`` to the repaired table, defaulting to ``unchanged``."""
    outcomes = _with_null_safe_key(changes).select("key", "outcome")
    joined = _with_null_safe_key(users).join(outcomes, "key", "left")
    return joined.drop("key").fillna({"outcome": "unchanged"})


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a struct join key. Nulls compare equal inside a struct, so null user ids still match."""
    return df.withColumn("key", struct(*_KEY_COLUMNS))
