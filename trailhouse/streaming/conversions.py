"""Streaming attribution of purchases to the clicks that preceded them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from trailhouse.functions.events import is_action, all_not_null
from trailhouse.functions.times import time_bucket
from trailhouse.operators.membership import possibly_among
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.skew import lookup_join, replicate_rows
from trailhouse.operators.star import to_facts
from trailhouse.schemas import TEXT, TIME, columns
from trailhouse.session import parallelism
from trailhouse.sources.batches import BatchTable
from trailhouse.streaming.history import DailyHistoryTable
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.workspace import cached

_CLICKS_PER_BUCKET = 64

_FUNNEL_EVENT_FIELDS = {
    "session_id": TEXT,
    "action": TEXT,
    "click_id": TEXT,
    "event_time": TIME,
}
_FUNNEL_EVENTS_SCHEMA = columns(**_FUNNEL_EVENT_FIELDS, count=LongType())
_PAIRS_SCHEMA = columns(
    session_id=TEXT,
    purchase_id=TEXT,
    purchase_time=TIME,
    click_id=TEXT,
    click_time=TIME,
)


class ClickConversionJob:
    """Joins each purchase to same-session clicks within ``lookback`` and appends to ``pairs``.

    Either side may arrive first, with unbounded lateness. A pair is emitted once both have arrived.
    Duplicate events are collapsed into one row with a count for the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback: timedelta = timedelta(minutes=30),
    ):
        self.pairs = BatchTable(spark, f"{root}/pairs", _PAIRS_SCHEMA)
        self._steps = DailyHistoryTable(
            spark, f"{root}/steps", _FUNNEL_EVENTS_SCHEMA, to_date("event_time")
        )
        self._root = root
        self._span = lookback

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        clicks_and_purchases = events.filter(
            all_not_null("session_id") & col("action").isin("click", "purchase")
        )
        funnel_events = to_facts(with_event_ts(clicks_and_purchases)).select(
            *_FUNNEL_EVENT_FIELDS
        )
        return LaunchConfig(self._root, trigger).each_batch(funnel_events, self._store)

    def _store(self, events: DataFrame, batch_id: int) -> None:
        event_time = col("event_time")
        date_range = sequence(
            to_date(event_time - self._span), to_date(event_time + self._span)
        )
        with cached(
            events.filter(event_time.isNotNull()).groupBy(*events.columns).count()
        ) as new_events:
            lookup_dates = new_events.select(explode(date_range).alias("event_time"))
            history = self._steps.days_of(lookup_dates, before=batch_id)
            with cached(
                possibly_among(history, new_events, ["session_id"])
            ) as stored_events:
                self.pairs.append(
                    replicate_rows(
                        self._new_pairs(new_events, stored_events), "copies"
                    ),
                    batch_id,
                )
            self._steps.append(new_events, batch_id)

    def _new_pairs(self, new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
        """Join new purchases to all clicks, and previously stored purchases to new clicks.

        The join key includes a time bucket, so only nearby rows of a long session are compared.
        Skewed buckets are salted: clicks are split across salts and purchases replicated to each.
        """
        events = new_events.withColumn("is_new", lit(True))
        events = events.unionByName(stored_events.withColumn("is_new", lit(False)))
        bucket = time_bucket("event_time", self._span)
        bucket_keys = ["session_id", "stretch"]
        purchases = events.filter(is_action("purchase")).select(
            "session_id",
            explode(array(bucket - 1, bucket)).alias("stretch"),
            col("is_new").alias("for_new_purchase"),
            col("click_id").alias("purchase_id"),
            col("event_time").alias("purchase_time"),
            col("count").alias("n_purchases"),
        )
        clicks = events.filter(is_action("click")).select(
            "session_id",
            bucket.alias("stretch"),
            expr(
                "explode(array_distinct(array(true, NOT is_new))) AS for_new_purchase"
            ),
            "click_id",
            col("event_time").alias("click_time"),
            col("count").alias("n_clicks"),
        )
        salt_counts = clicks.groupBy(*bucket_keys).agg(
            ceil(count("*") / _CLICKS_PER_BUCKET).alias("n_tiles")
        )
        skewed_buckets = salt_counts.filter("n_tiles > 1")
        n_salts = coalesce("n_tiles", lit(1))
        join_keys = [*bucket_keys, "for_new_purchase", "tile"]

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            # The join fans out heavily, so its small input size must not determine the task count.
            salted = lookup_join(df, skewed_buckets, bucket_keys, "left").withColumn(
                "tile", salt
            )
            return salted.drop("n_tiles").repartition(
                parallelism(new_events.sparkSession), *join_keys
            )

        purchase_time = col("purchase_time")
        return (
            add_salt(purchases, explode(sequence(lit(0), n_salts - 1)))
            .join(add_salt(clicks, pmod(xxhash64("click_id"), n_salts)), join_keys)
            .filter(
                col("click_time").between(purchase_time - self._span, purchase_time)
            )
            .selectExpr(*_PAIRS_SCHEMA.names, "n_purchases * n_clicks AS copies")
        )
