"""Unsupervised outlier detection for scripted or abusive sessions.

Metrics are purely behavioral, since user agents can be spoofed. Baselines are estimated from
quantiles, which are robust to outliers.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_trunc,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from trailhouse.functions.events import count_action, all_not_null
from trailhouse.workspace import checkpointed

# Event rate and count detect crawlers, purchases and errors detect card testing, and distinct
# users and IPs detect hijacked or shared sessions.
METRICS = (
    "events_per_minute",
    "n_events",
    "n_purchases",
    "n_errors",
    "n_users",
    "n_ips",
)

# Avoids flagging a count just one above the median on metrics with near-zero variance.
_MIN_SPREAD = 0.4


class Baseline(NamedTuple):
    """A metric's median and spread (95th percentile minus median) on a ``log(1 + x)`` scale."""

    median: float
    spread: float


def compute_session_metrics(timed_events: DataFrame) -> DataFrame:
    """Return each session's start time and ``METRICS``, deduplicating resent events.

    The event rate uses only active minutes, so idle time and clock skew cannot dilute it.
    """
    events = timed_events.filter(all_not_null("session_id"))
    active_minutes = greatest(count_distinct(date_trunc("minute", "event_ts")), lit(1))
    activity = (
        events.select("session_id", "event_ts", "action", "page_url")
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min("event_ts").alias("started"),
            (count("event_ts") / active_minutes).alias("events_per_minute"),
            count("*").alias("n_events"),
            count_action("purchase").alias("n_purchases"),
            count_action("error").alias("n_errors"),
        )
    )
    identity_counts = events.groupBy("session_id").agg(
        count_distinct("user_id").alias("n_users"), count_distinct("ip").alias("n_ips")
    )
    return activity.join(identity_counts, "session_id")


def fit_baselines(sessions: DataFrame) -> dict[str, Baseline]:
    """Estimate a baseline for each metric in a single pass over the session metrics."""
    scaled = sessions.select(*(log1p(name).alias(name) for name in METRICS))
    quantiles = scaled.approxQuantile(list(METRICS), [0.5, 0.95], 0.001)
    return {
        name: Baseline(median, max(p95 - median, _MIN_SPREAD))
        for name, (median, p95) in zip(
            METRICS, (values or (0.0, 0.0) for values in quantiles)
        )
    }


def score_sessions(
    sessions: DataFrame, baselines: dict[str, Baseline], threshold: float = 3.0
) -> DataFrame:
    """Add ``score``, the largest ``(log1p(x) - median) / spread`` of any metric, and ``is_unusual``.

    For sessions above ``threshold``, ``reason`` names the highest-scoring metric.
    """
    metric_scores = (
        struct(
            ((log1p(name) - median) / spread).alias("score"), lit(name).alias("measure")
        )
        for name, (median, spread) in baselines.items()
    )
    is_outlier = col("worst.score") > threshold
    return sessions.withColumn("worst", greatest(*metric_scores)).select(
        *sessions.columns,
        "worst.score",
        is_outlier.alias("is_unusual"),
        when(is_outlier, col("worst.measure")).alias("reason"),
    )


def flag_outlier_sessions(timed_events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute session metrics, fit baselines to them and score each session."""
    sessions = checkpointed(compute_session_metrics(timed_events))
    return score_sessions(sessions, fit_baselines(sessions), threshold)
