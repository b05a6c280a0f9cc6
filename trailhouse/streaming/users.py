"""Streaming job that maintains the users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from trailhouse.functions.events import all_not_null
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.star import events_to_observations, observation_aggregates
from trailhouse.schemas import USERS, columns
from trailhouse.sources.batches import KeyedTable
from trailhouse.streaming.launch import ROCKSDB_STATE_STORE_CONF, LaunchConfig


class UserUpsertJob:
    """Upserts one current row per user into ``table`` from raw events arriving in any order.

    All aggregates support partial aggregation, so a hot key shuffles only one row per task.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([*USERS, *columns(n_events=LongType())])
        self.table = KeyedTable(spark, f"{root}/users", schema, ["user_id"])
        self._root = root

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        observations_df = events_to_observations(
            with_event_ts(events.filter(all_not_null("user_id")))
        )
        users_df = observations_df.groupBy("user_id").agg(
            *observation_aggregates(), count("*").alias("n_events")
        )
        launch_config = LaunchConfig(self._root, trigger)
        return launch_config.each_batch(
            users_df, self.table.upsert, "update", ROCKSDB_STATE_STORE_CONF
        )
