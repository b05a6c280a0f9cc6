"""Event-time window aggregations over a stream of raw events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_trunc,
    inline,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructType

from trailhouse.functions.arrival import arrival_hour
from trailhouse.functions.events import (
    amount,
    count_action,
    is_action,
    all_not_null,
    total_amount,
)
from trailhouse.operators.parsing import with_event_ts
from trailhouse.schemas import TEXT, TIME, TIMED_EVENTS, columns
from trailhouse.sources.batches import BatchTable, KeyedTable
from trailhouse.streaming.launch import LaunchConfig

_COUNT_FIELDS = {"n_events": LongType(), "n_purchases": LongType()}


class SlidingWindowMetricsJob:
    """Upserts event counts, purchase counts and revenue per sliding window into ``table``.

    There is no watermark, so arbitrarily late rows still update their windows. The state is one
    small row per window, and grows with the time range covered rather than with event volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        schema = columns(window_start=TIME, **_COUNT_FIELDS, revenue=DecimalType(22, 2))
        self.table = KeyedTable(spark, f"{root}/metrics", schema, ["window_start"])
        self._root = root
        self._window = (length, slide)

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        purchase_amount = when(is_action("purchase"), amount("attributes"))
        metrics = (
            with_event_ts(events)
            .select("event_ts", "action", purchase_amount.alias("paid"))
            .groupBy(window("event_ts", *self._window))
            .agg(
                count("*").alias("n_events"),
                count_action("purchase").alias("n_purchases"),
                total_amount("paid").alias("revenue"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return LaunchConfig(self._root, trigger).each_batch(
            metrics, self.table.upsert, "update"
        )


class FinalHourlyCountsJob:
    """Publishes each event hour's counts once after a grace period, storing late data separately.

    Input must be ordered by arrival hour. An event is routed as ``late`` if its arrival hour is more
    than ``grace_hours`` after its event hour, ``ahead`` if before it, and ``accepted`` otherwise.
    Only accepted events advance the watermark, so clock skew cannot move it and no accepted event
    falls behind it. Run both ``start_`` methods on the same stream.
    """

    def __init__(self, spark: SparkSession, root: str, grace_hours: int = 2):
        excluded_schema = StructType(
            [*columns(event_hour=TIME, route=TEXT), *TIMED_EVENTS]
        )
        self.counts = BatchTable(
            spark, f"{root}/counts", columns(event_hour=TIME, **_COUNT_FIELDS)
        )
        self.set_aside = BatchTable(spark, f"{root}/set_aside", excluded_schema)
        self._spark = spark
        self._root = root
        self._wait_hours = grace_hours

    def start_counting(self, events: DataFrame, **trigger) -> StreamingQuery:
        """Count the accepted events, and append each hour to ``counts`` once it is final."""
        hourly_counts = (
            self._routed(events)
            .filter("route = 'accepted'")
            .withWatermark("event_hour", f"{self._wait_hours} hours")
            .groupBy(window("event_hour", "1 hour"))
            .agg(
                count("*").alias("n_events"),
                count_action("purchase").alias("n_purchases"),
            )
            .withColumn("event_hour", col("window.start"))
        )
        return LaunchConfig(f"{self._root}/counting", trigger).each_batch(
            hourly_counts, self.counts.append
        )

    def start_setting_aside(self, events: DataFrame, **trigger) -> StreamingQuery:
        """Append full ``late`` and ``ahead`` event records to ``set_aside`` for a later backfill."""
        excluded_events = self._routed(events).filter("route != 'accepted'")
        launch_config = LaunchConfig(f"{self._root}/setting_aside", trigger)
        return launch_config.each_batch(excluded_events, self.set_aside.append)

    def finish(self) -> None:
        """Flush open hourly windows to ``counts``. Call only after the input has permanently ended."""
        batch_ids = self.counts.batches()
        if not batch_ids:
            return
        checkpoint = LaunchConfig(f"{self._root}/counting").checkpoint
        state = self._spark.read.format("statestore").load(checkpoint)
        open_windows = state.select(
            col("key.window.start").alias("event_hour"),
            inline(array(col("value").cast(columns(**_COUNT_FIELDS)))),
        )
        unpublished = open_windows.join(self.counts.read(), "event_hour", "left_anti")
        self.counts.append(unpublished, batch_ids[-1] + 1)

    def report(self) -> DataFrame:
        """Return each event hour's published counts with its ``late`` and ``ahead`` event counts."""
        excluded_by_hour = self.set_aside.read().groupBy("event_hour")
        excluded_counts = excluded_by_hour.agg(
            *(
                count_if(col("route") == route).alias(f"n_{route}")
                for route in ("late", "ahead")
            )
        )
        return self.counts.read().join(excluded_counts, "event_hour", "full").fillna(0)

    def _routed(self, events: DataFrame) -> DataFrame:
        event_hour = col("event_hour")
        route = (
            when(event_hour > arrival_hour(), "ahead")
            .when(
                event_hour < arrival_hour() - timedelta(hours=self._wait_hours), "late"
            )
            .otherwise("accepted")
        )
        return (
            with_event_ts(events)
            .filter(all_not_null("event_ts"))
            .withColumn("event_hour", date_trunc("hour", "event_ts"))
            .withColumn("route", route)
        )
