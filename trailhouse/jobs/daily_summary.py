"""A summary table by event day and action, refreshed incrementally by arrival day.

Distinct user counts are not additive, and late-arriving events can change much older event days.
Each arrival day's *contribution* is therefore stored as a partial aggregate with one row per event
day, action and user. A refresh recomputes the affected event days from those rows instead of from
the facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
)
from pyspark.sql.types import DateType, LongType

from trailhouse.functions.arrival import arrival_date, arrived_among
from trailhouse.operators.calendars import covering_ranges
from trailhouse.operators.skew import lookup_join
from trailhouse.periods import Day
from trailhouse.schemas import TEXT, columns
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.workspace import cached, checkpointed

_COUNT_FIELDS = {"event_day": DateType(), "action": TEXT, "n_events": LongType()}
_CONTRIBUTIONS_SCHEMA = columns(**_COUNT_FIELDS, user_id=TEXT, arrival_day=DateType())
_SUMMARY_SCHEMA = columns(**_COUNT_FIELDS, n_users=LongType(), last_arrival=DateType())


class DailySummary:
    """Maintains the summary ``table`` and its contributions table, both under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark, f"{root}/summary", _SUMMARY_SCHEMA, ["event_day"]
        )
        self._contributions = PartitionedTable(
            spark,
            f"{root}/contributions",
            _CONTRIBUTIONS_SCHEMA,
            ["arrival_day"],
            ["event_day"],
        )

    def refresh(self, facts_df: DataFrame, days: Sequence[Day]) -> None:
        """Refresh the summary from the given arrival days, replacing their previous contributions.

        Contributions are overwritten last, so rerunning an interrupted refresh finds the same
        affected event days.
        """
        dates = [day.to_date() for day in days]
        incoming_df = (
            facts_df.filter(arrived_among(days))
            .withColumns(
                {"arrival_day": arrival_date(), "event_day": to_date("event_time")}
            )
            .groupBy("arrival_day", "event_day", "action", "user_id")
            .agg(count("*").alias("n_events"))
        )
        existing_df = self._contributions.read()
        is_replaced = col("arrival_day").isin(dates)
        with cached(incoming_df):
            replaced_df = existing_df.filter(is_replaced)
            affected_days_df = checkpointed(
                _distinct_event_days(incoming_df.unionByName(replaced_df))
            )
            retained_df = existing_df.filter(
                ~is_replaced & _event_day_pushdown_filter(affected_days_df)
            ).withColumn("key", _null_safe_day_key())
            retained_df = lookup_join(
                retained_df, affected_days_df, ["key"], "left_semi"
            ).drop("key")
            with cached(_summarise(incoming_df.unionByName(retained_df))) as summary_df:
                # Collect as strings: a bad clock can produce a year outside Python's date range.
                empty_days_df = affected_days_df.subtract(
                    _distinct_event_days(summary_df)
                ).selectExpr("string(key.event_day)")
                self.table.replace(summary_df, covering=empty_days_df.collect())
            self._contributions.replace(incoming_df, covering=[(day,) for day in dates])


def _null_safe_day_key() -> Column:
    """Wrap ``event_day`` in a struct to make a null-safe join key."""
    return struct("event_day")


def _distinct_event_days(df: DataFrame) -> DataFrame:
    return df.select(_null_safe_day_key().alias("key")).distinct()


def _event_day_pushdown_filter(days_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter matching these event days and possibly a few others."""
    predicate = isnull("event_day")
    for bounds in covering_ranges(days_df, unix_date("key.event_day")):
        predicate |= col("event_day").between(
            *(date_from_unix_date(lit(n)) for n in bounds)
        )
    return predicate


def _summarise(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy("event_day", "action").agg(
        F.sum("n_events").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
        F.max("arrival_day").alias("last_arrival"),
    )
