"""Pipeline monitoring metrics: purchase volume, data skew and late-arriving events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    desc,
    expr,
    hour,
    stddev_samp,
    timestamp_diff,
    to_date,
    when,
)

from trailhouse.functions.arrival import arrival_date, arrival_hour
from trailhouse.functions.events import amount, count_action, is_action
from trailhouse.operators.calendars import each_hour
from trailhouse.operators.ranking import top_per_group
from trailhouse.schemas import ARRIVAL_DAY


def hourly_purchases(timed_events: DataFrame) -> DataFrame:
    """Count events, purchases and purchases without an amount per event hour.

    Events with unparseable timestamps are grouped under a null hour.
    """
    is_missing_amount = is_action("purchase") & amount("attributes").isNull()
    return timed_events.groupBy(date_trunc("hour", "event_ts").alias("event_hour")).agg(
        count("*").alias("n_events"),
        count_action("purchase").alias("n_purchases"),
        count_if(is_missing_amount).alias("n_without_amount"),
    )


def detect_purchase_anomalies(facts: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Compute the z-score of each hourly purchase count against the same hour on preceding days.

    Hours without purchases count as zero. Only hours with a full baseline are returned, and the
    score is null when the baseline has zero variance.
    """
    time_range = facts.agg(
        F.min(arrival_date()).cast("timestamp").alias("first"),
        (F.max(arrival_date()) + expr("INTERVAL 23 HOURS")).alias("last"),
    )
    counts = (
        facts.filter(is_action("purchase"))
        .groupBy(date_trunc("hour", "event_time").alias("event_hour"))
        .agg(count("*").alias("n_purchases"))
    )
    hours = (
        each_hour(time_range, "event_hour").join(counts, "event_hour", "left").fillna(0)
    )
    same_hour_window = Window.partitionBy(hour("event_hour")).orderBy("event_hour")
    baseline_window = same_hour_window.rowsBetween(-baseline_days, -1)
    return (
        hours.withColumns(
            {
                "n_days": count("*").over(baseline_window),
                "baseline_mean": avg("n_purchases").over(baseline_window),
                "baseline_stddev": stddev_samp("n_purchases").over(baseline_window),
            }
        )
        .filter(col("n_days") == baseline_days)
        .withColumn(
            "z_score", expr("try_divide(n_purchases - baseline_mean, baseline_stddev)")
        )
        .drop("n_days")
    )


def most_frequent_values(
    df: DataFrame, key_names: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the most frequent values of each string column, including null, in a single scan."""
    counts = (
        df.unpivot([], list(key_names), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy("key_name").agg(
        F.sum("n_rows").alias("all_rows"), avg("n_rows").alias("mean_rows")
    )
    order_by = [desc("n_rows"), asc_nulls_last("key_value")]
    return (
        top_per_group(counts, ["key_name"], order_by, limit)
        .join(totals, "key_name")
        .selectExpr(
            "key_name",
            "position",
            "key_value",
            "n_rows",
            "n_rows / all_rows AS share",
            "n_rows / mean_rows AS times_mean",
        )
    )


def summarize_lateness(timed_events: DataFrame) -> DataFrame:
    """Count the events that arrived early, on time, hours late or days late per arrival day.

    Lag is the number of hours from the event hour to the arrival hour.
    """
    lag = col("lag")
    lag_class = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "ahead")
        .when(lag < 2, "on_time")
        .when(lag < 24, "hours_late")
        .otherwise("days_late")
    )
    event_hour = date_trunc("hour", "event_ts")
    return (
        timed_events.withColumn(
            "lag", timestamp_diff("HOUR", event_hour, arrival_hour())
        )
        .groupBy(*ARRIVAL_DAY, lag_class.alias("lag_class"))
        .agg(
            count("*").alias("n_rows"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
            count_distinct(to_date("event_ts")).alias("n_event_days"),
        )
    )
