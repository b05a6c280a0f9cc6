"""Build the star schema: an event-grain fact table and user dimensions.

*Timed events* are raw events with the ``event_ts`` column added by ``with_event_ts``.

An *observation* is a user row that also records when its user agent and IP address were seen.
``last_seen`` is not sufficient because the latest event may have neither value. Merging
observations is order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, isnull, lead, lit

from trailhouse.functions.aggregates import latest_non_null
from trailhouse.functions.events import click_id, all_not_null
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.skew import SALT, HotKeys, salted_join
from trailhouse.schemas import ARRIVAL_DAY, DIM_USERS, USERS

DEVICE_COLUMNS = ("user_agent", "ip")


def to_facts(timed_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each event to a fact row with its arrival day, without filtering or deduplicating."""
    return timed_events.select(
        click_id(col("event_ts")).alias("click_id"),
        col("event_ts").alias("event_time"),
        "user_id",
        "session_id",
        "action",
        "page_url",
        col("attributes").alias("attrs"),
        *ARRIVAL_DAY,
        *extra_cols,
    )


def events_to_observations(timed_events: DataFrame) -> DataFrame:
    """Convert events to observations, setting every ``*_seen`` timestamp to the event time."""
    timestamp_cols = dict.fromkeys(("first_seen", "last_seen"), col("event_ts"))
    return user_rows_to_observations(timed_events.withColumns(timestamp_cols))


def user_rows_to_observations(user_rows: DataFrame) -> DataFrame:
    """Convert stored user rows to observations, timestamping user agent and IP at ``last_seen``."""
    return user_rows.withColumns(
        {f"{name}_seen": col("last_seen") for name in DEVICE_COLUMNS}
    )


def observation_aggregates() -> list[Column]:
    """Return merge aggregates: first and last seen times, and latest non-null user agent and IP."""
    latest = [
        latest_non_null(name, f"{name}_seen")[field].alias(field)
        for name in DEVICE_COLUMNS
        for field in (name, f"{name}_seen")
    ]
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *latest,
    ]


def merge_by_day(observations: DataFrame) -> DataFrame:
    """Merge observations into one row per user and arrival day, including null user IDs."""
    return observations.groupBy("user_id", *ARRIVAL_DAY).agg(*observation_aggregates())


def merge_by_user(observations: DataFrame) -> DataFrame:
    """Merge observations into one row per non-null user ID."""
    return (
        observations.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*observation_aggregates())
    )


def to_daily_users(timed_events: DataFrame) -> DataFrame:
    """Build the daily user dimension from events."""
    return merge_by_day(events_to_observations(timed_events)).select(*DIM_USERS.names)


def to_current_users(daily_users: DataFrame) -> DataFrame:
    """Return one row per non-null user ID, so facts can be joined without fan-out."""
    return merge_by_user(user_rows_to_observations(daily_users)).select(*USERS.names)


def join_daily_users(facts: DataFrame, daily_users: DataFrame) -> DataFrame:
    """Left join each fact to the user row for its arrival day, with a null-safe user ID match."""
    user_key = coalesce(concat(lit("="), "user_id"), lit("null"))
    users = daily_users.withColumn("user_key", user_key).drop("user_id")
    keyed_facts = facts.withColumn("user_key", user_key)
    return salted_join(keyed_facts, users, ["user_key", *ARRIVAL_DAY], "left").drop(
        "user_key"
    )


def join_device_as_of(facts: DataFrame, daily_users: DataFrame) -> DataFrame:
    """Add the user agent and IP as of each fact's event time, with their ``known_at`` timestamp.

    Each user has at most one row per day, so there are few validity periods regardless of fact
    volume. The facts are therefore never sorted by time, and are shuffled at most once.
    """
    user_window = Window.partitionBy("user_id").orderBy("last_seen", *ARRIVAL_DAY)
    periods = daily_users.filter(all_not_null("user_id", "last_seen")).select(
        "user_id",
        col("last_seen").alias("known_at"),
        lead("last_seen").over(user_window).alias("superseded_at"),
        *DEVICE_COLUMNS,
    )
    hot_keys = HotKeys.find(facts, ["user_id"])
    join_condition = expr(
        f"fact.user_id = period.user_id AND fact.{SALT} = period.{SALT} AND event_time >= known_at"
        " AND (superseded_at IS NULL OR event_time < superseded_at)"
    )
    return (
        hot_keys.scatter(facts)
        .alias("fact")
        .join(hot_keys.replicate(periods).alias("period"), join_condition, "left")
        .select("fact.*", "known_at", *DEVICE_COLUMNS)
        .drop(SALT)
    )


def build_user_agent_history(timed_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 user agent history with numbered versions and no gaps or overlaps.

    If a user has several user agents at the same timestamp, the lexicographic maximum is used.
    """
    order_cols = ["valid_from"]
    observations = timed_events.selectExpr(
        "user_id", "event_ts AS valid_from", "user_agent"
    )

    def build_versions(df: DataFrame, windows: KeyWindows) -> DataFrame:
        agents = df.groupBy("user_id", "valid_from").agg(
            F.max("user_agent").alias("user_agent")
        )
        sequenced = windows.with_neighbours(agents, order_cols, "user_agent")
        changes = sequenced.filter("NOT user_agent <=> previous.user_agent").select(
            *agents.columns
        )
        versioned = windows.with_running(
            changes, order_cols, "version", lit(1).cast("long")
        )
        return windows.with_neighbours(versioned, order_cols)

    return apply_per_key(
        observations.filter(all_not_null(*observations.columns)),
        ["user_id"],
        build_versions,
    ).select(
        "user_id",
        "version",
        "user_agent",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        isnull("next").alias("is_current"),
    )
