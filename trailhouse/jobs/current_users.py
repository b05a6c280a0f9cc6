"""A current-state table with one row per user, maintained by upserting user observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from trailhouse.operators.star import merge_by_user, observation_aggregates
from trailhouse.schemas import OBSERVATIONS, USERS
from trailhouse.sources.batches import KeyedTable
from trailhouse.workspace import cached


def current_user_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table holding one merged observation per non-null ``user_id``."""
    return KeyedTable(
        spark, f"{root}/current_users", OBSERVATIONS, ["user_id"], sort_by=["user_id"]
    )


def merge_users(table: KeyedTable, observations_df: DataFrame) -> DataFrame:
    """Upsert observations, derived from events or daily user rows, into the table.

    Only changed users are written, in a single atomic batch. The merge is idempotent. Returns the
    full table with each user's ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    before_df = table.read()
    row_struct = struct(*OBSERVATIONS.names)
    with cached(merge_by_user(observations_df)) as incoming_df:
        merged_df = (
            table.read(keys_of=incoming_df.select("user_id"))
            .join(incoming_df, "user_id", "left_semi")
            .withColumn("stored", row_struct)
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(*observation_aggregates(), F.max("stored").alias("stored"))
        )
        table.upsert(
            merged_df.filter(~row_struct.eqNullSafe(col("stored"))), table.next_batch()
        )
    return _with_merge_outcome(table.read(), before_df)


def _with_merge_outcome(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    user_struct = struct(*USERS.names)
    outcome = (
        when(isnull("earlier"), "inserted")
        .when(user_struct == col("earlier"), "unchanged")
        .otherwise("updated")
    )
    previous_df = before_df.select("user_id", user_struct.alias("earlier"))
    return after_df.join(previous_df, "user_id", "left").select(
        *USERS.names, outcome.alias("outcome")
    )
