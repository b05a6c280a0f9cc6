"""Outcome metrics for sessions with a campaign touchpoint, a site search or an error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    to_date,
    when,
)

from trailhouse.functions.aggregates import min_value_at_max, sum_where
from trailhouse.functions.events import (
    amount,
    attribute,
    is_action,
    all_not_null,
    time_of_action,
    total_amount,
)
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.skew import lookup_join


def campaign_outcomes(facts: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, conversions and revenue by first-touch campaign and referrer.

    A session is attributed to its earliest event with a campaign or referrer, and is direct traffic
    (both null) if there is none. A bounce is a session whose events all share one timestamp.
    Resent purchases are deduplicated.
    """
    events = facts.filter(all_not_null("session_id", "event_time"))
    source_cols = [attribute(key).alias(key) for key in ("campaign", "referrer")]
    touch = when(coalesce(*source_cols).isNotNull(), struct("event_time", *source_cols))
    sessions = events.groupBy("session_id").agg(
        F.min(touch).alias("touch"),
        (F.min("event_time") == F.max("event_time")).alias("bounced"),
    )
    session_revenue = (
        events.filter(is_action("purchase"))
        .select("session_id", "click_id", amount().alias("amount"))
        .distinct()
        .groupBy("session_id")
        .agg(total_amount("amount").alias("spent"))
    )
    return (
        sessions.join(session_revenue, "session_id", "left")
        .groupBy("touch.campaign", "touch.referrer")
        .agg(
            count("*").alias("n_sessions"),
            count_if("bounced").alias("n_bounced"),
            count("spent").alias("n_purchased"),
            total_amount("spent").alias("revenue"),
        )
        .withColumn("conversion", col("n_purchased") / col("n_sessions"))
    )


def search_outcomes(facts: DataFrame) -> DataFrame:
    """Count searches per query followed by an exit, a reformulation or a later in-session purchase.

    ``next_query`` is the most frequent reformulation of the query.
    """
    order_cols = ["event_time", "action", "query"]
    events = facts.filter(
        all_not_null("session_id", "event_time", "action")
    ).withColumn("query", when(is_action("search"), attribute("query")))

    def enrich_searches(df: DataFrame, windows: KeyWindows) -> DataFrame:
        purchase_time = time_of_action("purchase")
        enriched = windows.with_total(
            df.distinct(), "last_purchase", purchase_time, F.max
        )
        return windows.with_neighbours(enriched, order_cols).filter(
            all_not_null("query")
        )

    reformulated_query = when(col("next.query") != col("query"), col("next.query"))
    return (
        apply_per_key(
            events.select("session_id", *order_cols), ["session_id"], enrich_searches
        )
        .groupBy("query", reformulated_query.alias("next_query"))
        .agg(
            count("*").alias("n"),
            count_if(isnull("next")).alias("n_exits"),
            count_if(col("last_purchase") > col("event_time")).alias(
                "n_before_purchase"
            ),
        )
        .groupBy("query")
        .agg(
            F.sum("n").alias("n_searches"),
            F.sum("n_exits").alias("n_exits"),
            sum_where("n", all_not_null("next_query")).alias("n_reworded"),
            F.sum("n_before_purchase").alias("n_before_purchase"),
            min_value_at_max("next_query", "n").alias("next_query"),
        )
    )


def error_outcomes(facts: DataFrame) -> DataFrame:
    """Count affected sessions, those with a cart and those recovered, per event day and error code.

    Each session is measured from its first error with that day and code. It had a cart if an item
    was added at or before that error, and recovered if it also made a purchase after it.
    """
    events = facts.filter(all_not_null("session_id", "event_time"))
    group_cols = to_date("event_time").alias("event_day"), attribute("code").alias(
        "code"
    )
    session_errors = (
        events.filter(is_action("error"))
        .groupBy("session_id", *group_cols)
        .agg(
            F.min("event_time").alias("hit_at"),
            count_distinct("click_id").alias("n_errors"),
        )
    )
    shopping_sessions = (
        events.filter(col("action").isin("add_to_cart", "purchase"))
        .groupBy("session_id")
        .agg(
            F.min(time_of_action("add_to_cart")).alias("first_add"),
            F.max(time_of_action("purchase")).alias("last_purchase"),
        )
    )
    had_cart = col("first_add") <= col("hit_at")
    return (
        lookup_join(session_errors, shopping_sessions, ["session_id"], "left")
        .groupBy("event_day", "code")
        .agg(
            F.sum("n_errors").alias("n_errors"),
            count("*").alias("n_sessions"),
            count_if(had_cart).alias("n_with_cart"),
            count_if(had_cart & (col("last_purchase") > col("hit_at"))).alias(
                "n_recovered"
            ),
        )
    )
