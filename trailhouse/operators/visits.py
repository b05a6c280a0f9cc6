"""Gap-based sessionization. A visit ends when inactivity exceeds the gap.

Events are first pre-aggregated into time buckets as wide as the gap. A bucket cannot contain a
visit boundary, so only these partial visits need to be sorted. At the default gap, a key has at
most 48 of them per day, regardless of its event count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_trunc,
    lit,
    stack,
)

from trailhouse.functions.aggregates import min_value_at_max
from trailhouse.functions.events import all_not_null
from trailhouse.functions.times import time_bucket
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.skew import salted_join

VISIT_GAP = timedelta(minutes=30)


def build_partial_visits(
    df: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Compute ``started``, ``ended`` and ``aggregates`` per key and time bucket (``stretch``)."""
    return df.groupBy(key, time_bucket("event_time", gap).alias("stretch")).agg(
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        *aggregates
    )


def with_visit_no(partial_visits: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Number visits from 1 per key, grouping partial visits that overlap or are within ``gap``."""
    window = Window.partitionBy(key).orderBy("started")
    prev_expiry = (
        F.max("ended").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    flagged = partial_visits.withColumn(
        "opens", coalesce(col("started") > prev_expiry, lit(True))
    )
    return flagged.withColumn("visit_no", count_if("opens").over(window)).drop("opens")


def user_visits(facts: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return each user's visits with distinct counts of events and producer session IDs."""
    valid_facts = facts.filter(all_not_null("user_id", "event_time"))
    partial_visits = with_visit_no(
        build_partial_visits(valid_facts, "user_id", gap), "user_id", gap
    )
    bucket = time_bucket("event_time", gap).alias("stretch")
    events = valid_facts.select("user_id", bucket, "click_id", "session_id")
    return (
        salted_join(events, partial_visits, ["user_id", "stretch"])
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            count_distinct("click_id").alias("n_events"),
            count_distinct("session_id").alias("n_session_ids"),
        )
    )


def hourly_peak_sessions(facts: DataFrame, timeout: timedelta = VISIT_GAP) -> DataFrame:
    """Return each hour's peak concurrent session count and when it was first reached.

    Concurrency is measured at event times. A session stays active until ``timeout`` (exclusive)
    after each event. The count increases only when a session becomes active, so it only needs to
    be evaluated at those times and at each hour's first event.
    """
    valid_facts = facts.filter(all_not_null("session_id", "event_time"))
    active_intervals = (
        with_visit_no(
            build_partial_visits(valid_facts, "session_id", timeout),
            "session_id",
            timeout,
        )
        .groupBy("session_id", "visit_no")
        .agg(
            F.min("started").alias("opens"), (F.max("ended") + timeout).alias("closes")
        )
    )
    deltas = active_intervals.selectExpr(
        "stack(2, opens, 1, closes, -1) AS (instant, step)"
    )
    first_events = (
        valid_facts.groupBy(date_trunc("hour", "event_time"))
        .agg(F.min("event_time").alias("instant"))
        .select("instant", lit(0).alias("step"))
    )
    net_deltas = (
        deltas.unionByName(first_events)
        .groupBy("instant")
        .agg(F.sum("step").alias("change"), (F.max("step") >= 0).alias("has_event"))
    )
    return (
        KeyWindows()
        .with_running(net_deltas, ["instant"], "level", col("change"))
        .filter("has_event")
        .groupBy(date_trunc("hour", "instant").alias("event_hour"))
        .agg(
            F.max("level").alias("peak_sessions"),
            min_value_at_max("instant", "level").alias("peak_time"),
        )
    )


def peak_event_counts(
    facts: DataFrame, duration: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return each user's peak distinct event count in any sliding window of ``duration``.

    Each event increments a running count and decrements it ``duration`` later, so the cost does
    not depend on the number of events per window.
    """
    events = facts.filter(all_not_null("user_id", "event_time")).select(
        "user_id", "event_time", "click_id"
    )
    event_time = col("event_time")
    n_events = col("n_events")
    delta_expr = stack(lit(2), event_time, n_events, event_time + duration, -n_events)

    def compute_peaks(df: DataFrame, windows: KeyWindows) -> DataFrame:
        deltas = (
            df.groupBy("user_id", event_time)
            .agg(count_distinct("click_id").alias("n_events"))
            .select("user_id", delta_expr.alias("instant", "step"))
        )
        return (
            windows.with_running(deltas, ["instant", "step"], "level", col("step"))
            .filter("step > 0")
            .groupBy("user_id")
            .agg(
                F.sum("step").alias("n_events"),
                F.max("level").alias("peak_events"),
                min_value_at_max("instant", "level").alias("peak_time"),
            )
        )

    return apply_per_key(events, ["user_id"], compute_peaks)
