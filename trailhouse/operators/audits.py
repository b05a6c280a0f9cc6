"""Audits of the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    when,
)

from trailhouse.functions.aggregates import min_value_at_max, sum_where
from trailhouse.functions.arrival import arrived_among
from trailhouse.operators.calendars import arrival_days
from trailhouse.schemas import ARRIVAL_DAY


def find_user_mismatches(facts: DataFrame, daily_users: DataFrame) -> DataFrame:
    """Return mismatches between the user table and the fact table, per user and arrival day.

    ``problem`` is ``no_user_row``, ``no_facts`` or ``wrong_times``. The tables are unioned and then
    aggregated, which needs only one shuffle and matches null user IDs with each other.
    """
    keys = ["user_id", *ARRIVAL_DAY]
    combined = facts.select(
        *keys, "event_time", lit(True).alias("is_fact")
    ).unionByName(
        daily_users.select(
            *keys, "first_seen", "last_seen", lit(False).alias("is_fact")
        ),
        allowMissingColumns=True,
    )
    aggregated = combined.groupBy(*keys).agg(
        bool_and("is_fact").alias("only_facts"),
        count_if("is_fact").alias("n_facts"),
        F.max("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("event_time").alias("true_first"),
        F.max("event_time").alias("true_last"),
    )
    mismatch_type = (
        when(col("only_facts"), "no_user_row")
        .when(col("n_facts") == 0, "no_facts")
        .when(
            expr("NOT (first_seen <=> true_first AND last_seen <=> true_last)"),
            "wrong_times",
        )
    )
    time_cols = ("first_seen", "last_seen", "true_first", "true_last")
    classified = aggregated.select(
        *keys, mismatch_type.alias("problem"), "n_facts", *time_cols
    )
    return classified.filter(isnotnull("problem"))


def profile_attributes(facts: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, max length and mode per action and attribute key."""
    value_counts = (
        facts.select("action", explode("attrs").alias("attr_key", "value"))
        .groupBy("action", "attr_key", "value")
        .agg(count("*").alias("n"))
    )
    return value_counts.groupBy("action", "attr_key").agg(
        F.sum("n").alias("n_rows"),
        sum_where("n", isnull("value")).alias("n_null"),
        count("value").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        min_value_at_max("value", "n").alias("top_value"),
    )


def preview_overwrite(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the rows an overwrite would keep, add and lose for each arrival day in ``incoming``.

    Rows are matched one-to-one by ``click_id``, including duplicates. A positive ``n_lost`` means
    the backlog is missing facts for that day, e.g. because it covers only some of the day's hours.
    """
    keys = [*ARRIVAL_DAY, "click_id"]
    affected = existing.filter(arrived_among(arrival_days(incoming)))
    click_counts = (
        affected.select(*keys, lit(True).alias("is_stored"))
        .union(incoming.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            count_if("is_stored").alias("old"), count_if(~col("is_stored")).alias("new")
        )
    )
    n_retained = least("old", "new")
    return click_counts.groupBy(*ARRIVAL_DAY).agg(
        F.sum(n_retained).alias("n_kept"),
        F.sum(col("new") - n_retained).alias("n_added"),
        F.sum(col("old") - n_retained).alias("n_lost"),
    )
