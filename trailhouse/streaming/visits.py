"""Streaming sessionization job that maintains the visits table.

Spark's session windows would need a watermark, which drops late events, and would pass all of a
user's events through one task. Instead, each micro-batch is aggregated into partial visits, which
are then merged with any overlapping or adjacent stored visits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, row_number
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from trailhouse.functions.events import count_action, all_not_null
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.visits import VISIT_GAP, build_partial_visits, with_visit_no
from trailhouse.schemas import TEXT, TIME, columns
from trailhouse.sources.batches import KeyedTable
from trailhouse.streaming.history import build_time_range_filter
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.workspace import cached

_VISITS_SCHEMA = columns(
    user_id=TEXT, started=TIME, ended=TIME, n_events=LongType(), n_purchases=LongType()
)


class VisitSessionizationJob:
    """Maintains each user's visits in ``table``. A late event can extend a visit or merge two."""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = VISIT_GAP):
        self.table = KeyedTable(
            spark,
            f"{root}/visits",
            _VISITS_SCHEMA,
            ["user_id", "started"],
            sort_by=["started"],
        )
        self._root = root
        self._gap = gap

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        timestamped_df = with_event_ts(events).selectExpr(
            "user_id", "event_ts AS event_time", "action"
        )
        return LaunchConfig(self._root, trigger).each_batch(timestamped_df, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = count("*").alias("n_events"), count_action("purchase").alias(
            "n_purchases"
        )
        valid_df = batch_df.filter(all_not_null("user_id", "event_time"))
        with cached(
            build_partial_visits(valid_df, "user_id", self._gap, *agg_exprs).drop(
                "stretch"
            )
        ) as partial_df:
            # A partial visit spans at most one gap and can merge with visits up to one gap later.
            time_filter = build_time_range_filter(
                partial_df.select("started"), "started", "ended", 2 * self._gap
            )
            user_ids_df = partial_df.select("user_id")
            stored_df = self.table.read(batch_id, time_filter, user_ids_df).join(
                user_ids_df, "user_id", "left_semi"
            )
            self.table.upsert(self._merge(partial_df, stored_df), batch_id)

    def _merge(self, partial_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return new and updated visits, plus tombstones for the stored visits they replace."""
        combined_df = partial_df.withColumn("is_new", lit(True)).unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
        visit_window = Window.partitionBy("user_id", "visit_no")
        merged_df = with_visit_no(combined_df, "user_id", self._gap).withColumns(
            {
                "ended": F.max("ended").over(visit_window),
                "n_events": F.sum("n_events").over(visit_window),
                "n_purchases": F.sum("n_purchases").over(visit_window),
                "changed": bool_or("is_new").over(visit_window),
                "removed": row_number().over(visit_window.orderBy("started", "is_new"))
                > 1,
            }
        )
        return merged_df.filter("changed AND NOT (removed AND is_new)")
