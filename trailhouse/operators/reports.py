"""Standard reports on user activity.

Reports filter by *arrival* day for partition pruning and group by *event* day, so late-arriving
events appear under the day they occurred. All sorts use a total ordering with nulls last.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_trunc,
    desc,
    desc_nulls_last,
    lit,
    to_date,
)

from trailhouse.functions.arrival import arrived_on
from trailhouse.functions.events import browser, clicks_and_purchases
from trailhouse.periods import Day
from trailhouse.schemas import ARRIVAL_DAY


def sort_by_count_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(
        desc("cnt"), asc_nulls_last("user_id"), asc_nulls_last("action")
    )


def sort_by_day_asc(report: DataFrame) -> DataFrame:
    return report.orderBy(asc_nulls_last("day"), asc_nulls_last("user_id"))


def sort_by_day_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(desc_nulls_last("day"), asc_nulls_last("user_id"))


def _group_by_user_and_event_day(facts: DataFrame) -> GroupedData:
    event_day = date_trunc("day", "event_time").alias("day")
    return facts.select("user_id", event_day, "action").groupBy("user_id", "day")


def commonest_user_actions(events: DataFrame, day: Day, limit: int = 100) -> DataFrame:
    """Return the most frequent (user, action) pairs for one arrival day."""
    grouped = events.filter(arrived_on(day)).groupBy("user_id", "action")
    return sort_by_count_desc(grouped.agg(count("*").alias("cnt"))).limit(limit)


def clicks_and_purchases_for_day(facts: DataFrame, day: Day) -> DataFrame:
    """Count one arrival day's clicks and purchases per user and event day, including zeros."""
    grouped = _group_by_user_and_event_day(facts.filter(arrived_on(day)))
    return sort_by_day_asc(grouped.agg(*clicks_and_purchases()))


def activity_for_day(facts: DataFrame, day: Day, limit: int = 100) -> DataFrame:
    """Return up to ``limit`` event counts per user and event day, most recent day first.

    In this report ``clicks`` counts all events, regardless of action.
    """
    grouped = _group_by_user_and_event_day(facts.filter(arrived_on(day)))
    return sort_by_day_desc(grouped.agg(count("*").alias("clicks"))).limit(limit)


def recent_engagement(
    facts: DataFrame,
    users: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count clicks and purchases per known user and event day since ``as_of - lookback``.

    ``users`` may have multiple rows per user. Facts are aggregated before the join, which reduces
    them to one row per user and day.
    """
    recent_facts = facts.filter(col("event_time") >= as_of - lookback)
    counts = _group_by_user_and_event_day(recent_facts).agg(*clicks_and_purchases())
    return sort_by_day_desc(
        counts.join(users.select("user_id"), "user_id", "left_semi")
    )


def user_history(facts: DataFrame) -> DataFrame:
    """Count events, clicks and purchases per user and event date across all facts."""
    grouped = facts.groupBy("user_id", to_date("event_time").alias("event_day"))
    return grouped.agg(count("*").alias("n_events"), *clicks_and_purchases())


def lifetime_counts(facts: DataFrame) -> DataFrame:
    """Compute exact totals and distinct counts per user.

    The counted values act as the salt: Spark first shuffles by user *and* value, which spreads a
    hot key across all tasks, and then combines one partial count per task and user.
    """
    return facts.groupBy("user_id").agg(
        count("*").alias("n_rows"),
        *clicks_and_purchases(),
        count_distinct("click_id").alias("n_click_ids"),
        count_distinct("session_id").alias("n_sessions"),
        count_distinct("page_url").alias("n_urls"),
    )


def activity_by_browser(facts: DataFrame, daily_users: DataFrame) -> DataFrame:
    """Aggregate activity by arrival day and the browser in each user's same-day dimension row."""
    keys = ["user_id", *ARRIVAL_DAY]
    activity = facts.groupBy(*keys).agg(
        count("*").alias("n_events"), *clicks_and_purchases()
    )
    browsers = daily_users.select(
        *keys, lit(True).alias("matched"), browser().alias("browser")
    )
    return (
        activity.join(browsers, keys, "left")
        .fillna({"matched": False})
        .groupBy(*ARRIVAL_DAY, "matched", "browser")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_events", "clicks", "purchases")
            ),
            count("user_id").alias("n_users"),
        )
    )
