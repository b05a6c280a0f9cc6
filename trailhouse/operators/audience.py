"""Audience analytics: active users, cohort retention and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
    trunc,
)

from trailhouse.functions.aggregates import sum_where
from trailhouse.functions.events import all_not_null
from trailhouse.operators.calendars import arrival_span
from trailhouse.operators.graph import connected_components
from trailhouse.operators.skew import lookup_join
from trailhouse.workspace import checkpointed


def rolling_active_users(
    facts: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count new users and exact distinct users per trailing window for each date with activity.

    A user is counted once per date, via their most recent active day, so each active day covers
    only the dates before their next one. Users with the same active day and coverage are aggregated
    before being exploded into dates.
    """
    active_days = (
        facts.filter(all_not_null("user_id", "event_time"))
        .select("user_id", to_date("event_time").alias("active_day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("active_day")
    days_until_next = datediff(lead("active_day").over(user_window), "active_day")
    days_covered = least(days_until_next, lit(max(window_days)))
    is_new = lag("active_day").over(user_window).isNull()
    age = col("age")
    return (
        active_days.withColumns({"reach": days_covered, "is_new": is_new})
        .groupBy("active_day", "reach", "is_new")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("active_day", age).alias("event_day"))
        .agg(
            *(sum_where("count", age < n).alias(f"users_{n}d") for n in window_days),
            sum_where("count", (age == 0) & col("is_new")).alias("new_users"),
            bool_or(age == 0).alias("is_active"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def weekly_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by first active week (starting on Monday).

    Events outside the table's arrival date range are caused by clock errors and are excluded.
    """
    first_day, last_day = arrival_span(facts)
    is_valid = all_not_null("user_id") & to_date("event_time").between(
        first_day, last_day
    )
    active_weeks = (
        facts.filter(is_valid)
        .select("user_id", trunc("event_time", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def resolve_identities(facts: DataFrame) -> DataFrame:
    """Assign each non-empty user ID to a group of IDs connected by shared sessions.

    Each ID in a session is linked only to the session's minimum ID. This gives the same connected
    components as linking every pair, with just one edge per ID.
    """
    session_users = checkpointed(
        facts.filter(col("user_id") != "").select("session_id", "user_id").distinct()
    )
    session_min_ids = (
        session_users.filter(col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    edges = lookup_join(session_users, session_min_ids, ["session_id"])
    components = connected_components(edges.selectExpr("user_id AS source", "target"))
    group_sizes = components.groupBy(col("parent").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    users = (
        session_users.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("group_id", coalesce("parent", "user_id"))
    )
    identities = lookup_join(users, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
    return identities.select("user_id", "group_id", "group_size")
