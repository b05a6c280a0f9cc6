"""Table definitions shared across jobs, each at a fixed path under a root directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType, StructField

from trailhouse.schemas import DIM_USERS, FACT_CLICKS, REJECTED_LINES, USER_SKETCHES
from trailhouse.sources.partitioned import PartitionedTable

# True for fact rows that the hourly load may overwrite; missing or null for all others.
FROM_HOURLY_LOAD = "_from_hourly_load"


def fact_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the fact table: one row per event, partitioned by arrival day.

    Files are sorted by event time to enable data skipping on time filters.
    """
    lineage_fields = [StructField(FROM_HOURLY_LOAD, BooleanType())]
    return PartitionedTable(
        spark,
        f"{root}/fact_clicks",
        FACT_CLICKS,
        sort_by=["event_time"],
        private=lineage_fields,
    )


def user_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the user dimension table: one row per user and arrival day."""
    return PartitionedTable(spark, f"{root}/dim_users", DIM_USERS, sort_by=["user_id"])


def quarantine_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of unmodified rejected lines and reasons, partitioned by arrival day."""
    return PartitionedTable(spark, f"{root}/quarantine", REJECTED_LINES)


def user_sketch_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table holding one distinct-user sketch per arrival day."""
    return PartitionedTable(spark, f"{root}/user_sketches", USER_SKETCHES)
