"""Object store notifications and their reconciliation with landed files."""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_format,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    substring,
    try_to_timestamp,
    when,
)

from trailhouse.functions.aggregates import sum_where
from trailhouse.functions.arrival import arrival_columns, arrival_hour
from trailhouse.functions.times import seconds_between, time_bucket
from trailhouse.operators.alerts import parse_purchases
from trailhouse.operators.calendars import covering_ranges, each_hour
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.ranking import exact_medians
from trailhouse.operators.skew import lookup_join
from trailhouse.schemas import ARRIVAL_HOUR
from trailhouse.workspace import checkpointed

# Event types that signal a complete file, from either a single-part or a multipart upload.
FILE_CREATED_EVENTS = ("PutObject", "CompleteMultipartUpload")

_HOUR = timedelta(hours=1)
_HOUR_FOLDER = "yyyy/MM/dd/HH"
_HOUR_DIGITS = "^(?!0000)[0-9]{4}(/[0-9]{2}){3}"


def filter_file_created(notifications: DataFrame, bucket: str) -> DataFrame:
    """Return the notifications for completed uploads to ``bucket``."""
    return notifications.filter(
        (col("bucket_name") == bucket) & col("event_name").isin(*FILE_CREATED_EVENTS)
    )


def summarize_landed_files(lines: DataFrame) -> DataFrame:
    """Return one row per object key, with its arrival columns and line count (``n_lines``)."""
    files = lines.groupBy("object_key").agg(count("*").alias("n_lines"))
    return files.withColumns(arrival_columns("object_key"))


def filter_lines_by_keys(lines: DataFrame, keys: DataFrame, feed: str) -> DataFrame:
    """Return the lines under the ``feed`` prefix whose ``object_key`` is in ``keys``.

    A feed's keys sort by arrival hour, so the scan is pruned to ranges covering the required hours.
    """
    folder = substring("object_key", len(feed) + 2, len(_HOUR_FOLDER))
    hour = try_to_timestamp(folder, lit(_HOUR_FOLDER))
    feed_keys = keys.filter(
        col("object_key").startswith(f"{feed}/") & folder.rlike(_HOUR_DIGITS)
    )

    def build_prefix(epoch_hour: int) -> str:
        start = datetime(1970, 1, 1) + epoch_hour * _HOUR
        return f"{feed}/{start.year:04d}/{start:%m/%d/%H}"

    # "0" sorts immediately after "/", so the upper bound includes every key in the last hour.
    range_filters = (
        col("object_key").between(f"{build_prefix(first)}/", f"{build_prefix(last)}0")
        for first, last in covering_ranges(feed_keys, time_bucket(hour, _HOUR))
    )
    candidates = lines.filter(reduce(operator.or_, range_filters, lit(False)))
    return lookup_join(candidates, keys, ["object_key"], "left_semi")


def get_notification_times(notifications: DataFrame, bucket: str) -> DataFrame:
    """Return each key's first (``announced_at``) and last (``changed_at``) file-created time."""
    aggs = F.min("notice_time").alias("announced_at"), F.max("notice_time").alias(
        "changed_at"
    )
    return filter_file_created(notifications, bucket).groupBy("object_key").agg(*aggs)


def flag_late_files(
    lines: DataFrame,
    notifications: DataFrame,
    bucket: str,
    grace_period: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Flag landed files as ``late`` if no notification came by arrival hour + ``grace_period``."""
    files = summarize_landed_files(lines).join(
        get_notification_times(notifications, bucket), "object_key", "left"
    )
    is_late = isnull("announced_at") | (
        col("announced_at") > arrival_hour() + grace_period
    )
    return files.withColumn("late", is_late)


def alert_delays(lines: DataFrame, notifications: DataFrame, bucket: str) -> DataFrame:
    """Summarize the delay in seconds from purchase to file notification, per arrival hour.

    This is a lower bound on alert latency. Delay statistics cover only the purchases counted in
    ``n_timed``: those with a file notification and a parseable event time at or before it.
    """
    purchases = with_event_ts(parse_purchases(lines))
    purchase_counts = purchases.groupBy("object_key", *ARRIVAL_HOUR, "event_ts").count()
    delay_seconds = seconds_between("event_ts", "announced_at")
    histogram = checkpointed(
        lookup_join(
            purchase_counts,
            get_notification_times(notifications, bucket),
            ["object_key"],
            "left",
        )
        .groupBy(
            arrival_hour().alias("arrival_hour"),
            isnull("announced_at").alias("unannounced"),
            when(delay_seconds >= 0, delay_seconds).alias("delay"),
        )
        .agg(F.sum("count").alias("n"))
    )
    totals = histogram.groupBy("arrival_hour").agg(
        F.sum("n").alias("n_purchases"),
        sum_where("n", col("unannounced")).alias("n_unannounced"),
        sum_where("n", isnotnull("delay")).alias("n_timed"),
        sum_where("n", col("delay") <= 3600).alias("n_within_hour"),
        F.max("delay").alias("max_delay"),
    )
    medians = exact_medians(
        histogram.filter(isnotnull("delay")), ["arrival_hour"], "delay"
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_delay"), "arrival_hour", "left"
    )


def find_hourly_discrepancies(
    lines: DataFrame, notifications: DataFrame, bucket: str, feed: str
) -> DataFrame:
    """Count landed files, notified keys and mismatches between them for every hour of the feed.

    A file without a notification would never trigger its alerts. ``feed`` is the object key prefix.
    """
    files = summarize_landed_files(lines)
    notified_keys = (
        filter_file_created(notifications, bucket).select("object_key").distinct()
    )
    has_file = isnotnull("n_lines")
    has_notification = isnotnull("announced")
    counts = (
        files.join(
            notified_keys.withColumn("announced", lit(True)), "object_key", "full"
        )
        .groupBy(regexp_extract("object_key", "^([^/]*/){5}", 0).alias("folder"))
        .agg(
            count_if(has_file).alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            count_if(has_notification).alias("n_announced"),
            count_if(~has_notification).alias("n_unannounced"),
            count_if(~has_file).alias("n_without_lines"),
        )
    )
    time_range = files.agg(
        F.min(arrival_hour()).alias("first"), F.max(arrival_hour()).alias("last")
    )
    folder = concat(lit(f"{feed}/"), date_format("arrival_hour", "yyyy/MM/dd/HH/"))
    hours = each_hour(time_range, "arrival_hour").withColumn("folder", folder)
    return hours.join(counts, "folder", "left").drop("folder").fillna(0)
