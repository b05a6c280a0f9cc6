"""Parse the scheduler's hourly load requests and find hours that need a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    when,
)

from trailhouse.functions.aggregates import sum_where
from trailhouse.functions.arrival import arrival_hour
from trailhouse.operators.notices import get_notification_times, summarize_landed_files
from trailhouse.operators.skew import lookup_join
from trailhouse.schemas import ARRIVAL_HOUR


def is_valid_hour_args(args: Column) -> Column:
    """Check whether ``Hour.from_args`` would accept an array of arguments."""
    joined_args = array_join(args, " ", "null")
    is_valid = (
        (array_size(args) == 4)
        & joined_args.rlike(r"^(?!0000)[0-9]{4} [0-9]{2} [0-9]{2} ([01][0-9]|2[0-3])\z")
        & array_join(F.slice(args, 1, 3), "-").try_cast("date").isNotNull()
    )
    return is_valid.eqNullSafe(True)


def with_requested_hour(requests: DataFrame) -> DataFrame:
    """Add arrival hour columns parsed from ``args``; all null if the arguments are invalid."""
    is_valid = is_valid_hour_args(col("args"))
    return requests.withColumns(
        {name: when(is_valid, get("args", i)) for i, name in enumerate(ARRIVAL_HOUR)}
    )


def find_missed_hours(
    lines: DataFrame,
    notifications: DataFrame,
    listing: DataFrame,
    requests: DataFrame,
    bucket: str,
) -> DataFrame:
    """Find arrival hours to backfill: those with files that no load request is known to cover.

    A file's last write time comes from its latest notification, falling back to the object store
    ``listing``. ``problem`` is ``never_requested``, ``written_later`` (after the hour's last
    request) or ``unannounced`` (the only files in doubt have neither timestamp).
    """
    files = summarize_landed_files(lines).join(
        get_notification_times(notifications, bucket), "object_key", "left"
    )
    landing_times = listing.groupBy("object_key").agg(
        F.min("landed_at").alias("landed_at")
    )
    files = files.join(landing_times, "object_key", "left")
    latest_requests = (
        with_requested_hour(requests)
        .groupBy(*ARRIVAL_HOUR)
        .agg(F.max("requested_at").alias("last_request"))
    )
    is_late = coalesce("changed_at", "landed_at") > col("last_request")
    is_missed = coalesce(is_late, lit(True))
    problem = (
        when(isnull("last_request"), "never_requested")
        .when(bool_or(is_late), "written_later")
        .otherwise("unannounced")
    )
    return (
        lookup_join(files, latest_requests, ARRIVAL_HOUR, "left")
        .groupBy(arrival_hour().alias("arrival_hour"), "last_request")
        .agg(
            problem.alias("problem"),
            count("*").alias("n_files"),
            count_if(is_missed).alias("n_missed_files"),
            sum_where("n_lines", is_missed).alias("n_missed_lines"),
        )
        .filter("n_missed_files > 0")
    )
