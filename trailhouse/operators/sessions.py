"""Session summaries, funnels and purchase paths, based on producer-assigned session IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from trailhouse.functions.events import is_action, page, all_not_null, time_of_action
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.ranking import top_per_group
from trailhouse.operators.skew import lookup_join
from trailhouse.workspace import checkpointed

# Purchase funnel stages in order, mapped to their output count columns.
PURCHASE_FUNNEL = {
    "view": "n_viewed",
    "add_to_cart": "n_carted",
    "checkout": "n_checked_out",
    "purchase": "n_purchased",
}


def summarize_sessions(facts: DataFrame) -> DataFrame:
    """Summarize each session: time range, distinct events, purchases, users and entry/exit pages.

    Click IDs are counted separately so the other aggregation reduces to about one row per session
    before its shuffle. A single aggregation would expand every row once per distinct count.
    """
    events = facts.filter(all_not_null("session_id"))
    page_hit = when(
        all_not_null("event_time", "page_url"),
        struct("event_time", page().alias("page")),
    )
    summaries = (
        events.withColumn("stop", page_hit)
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            count_distinct("user_id").alias("n_users"),
            F.min("stop")["page"].alias("entry_page"),
            F.max("stop")["page"].alias("exit_page"),
        )
    )
    event_counts = (
        events.groupBy("session_id", "click_id")
        .agg(bool_or(is_action("purchase")).alias("is_purchase"))
        .groupBy("session_id")
        .agg(count("*").alias("n_events"), count_if("is_purchase").alias("n_purchases"))
    )
    count_cols = ("n_events", "n_purchases", "n_users")
    return summaries.join(event_counts, "session_id").select(
        "session_id", "started", "ended", *count_cols, "entry_page", "exit_page"
    )


def daily_funnel(
    facts: DataFrame, stages: dict[str, str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count sessions that reach each funnel stage without skipping any, by entry day.

    A stage is reached by its earliest event at or after the previous stage. Each step is a join
    and a minimum over that action's rows, which avoids sorting or collecting a session's events.
    """
    events = facts.filter(all_not_null("session_id", "event_time"))
    first_stage, *later_stages = stages

    def get_stage_events(action: str) -> DataFrame:
        return events.filter(is_action(action)).select("session_id", "event_time")

    reached = (
        get_stage_events(first_stage)
        .groupBy("session_id")
        .agg(F.min("event_time").alias("reached_at"))
        .withColumn("entry_day", to_date("reached_at"))
    )
    session_stages = reached.withColumn("action", lit(first_stage))
    for action in later_stages:
        reached = (
            lookup_join(get_stage_events(action).distinct(), reached, ["session_id"])
            .filter("event_time >= reached_at")
            .groupBy("session_id", "entry_day")
            .agg(F.min("event_time").alias("reached_at"))
        )
        session_stages = session_stages.unionByName(
            reached.withColumn("action", lit(action))
        )

    counts = [
        count(when(is_action(action), col("reached_at"))).alias(name)
        for action, name in stages.items()
    ]
    count_cols = list(stages.values())
    funnel = session_stages.groupBy("entry_day").agg(*counts)
    return funnel.withColumn("conversion", col(count_cols[-1]) / col(count_cols[0]))


def purchase_paths(facts: DataFrame, max_length: int = 5) -> DataFrame:
    """Count sessions by the sequence of actions leading to their first purchase.

    Consecutive repeats of an action are collapsed, and a path is the last ``max_length`` remaining
    actions joined by ``>``.
    """
    order_cols = ["event_time", "action"]
    events = facts.filter(all_not_null("session_id", *order_cols)).select(
        "session_id", *order_cols
    )

    def build_paths(df: DataFrame, windows: KeyWindows) -> DataFrame:
        purchase_time = time_of_action("purchase")
        # Keep the purchase as the last run so that sessions with no earlier events still get a row.
        path_events = (
            windows.with_total(df, "purchased_at", purchase_time, F.min)
            .filter(
                expr("event_time < purchased_at")
                | (purchase_time == col("purchased_at"))
            )
            .distinct()
        )
        run_ends = windows.with_neighbours(path_events, order_cols).filter(
            "NOT action <=> next.action"
        )
        last_runs = top_per_group(
            run_ends, ["session_id"], list(map(desc, order_cols)), max_length + 1
        )
        runs = sort_array(collect_list(when(col("position") > 1, struct(*order_cols))))
        return last_runs.groupBy("session_id").agg(
            array_join(runs["action"], ">").alias("path")
        )

    counts = checkpointed(
        apply_per_key(events, ["session_id"], build_paths)
        .groupBy("path")
        .agg(count("*").alias("n_sessions"))
    )
    n_converted_sessions = counts.agg(F.sum("n_sessions")).first()[0]
    return counts.withColumn("share", col("n_sessions") / n_converted_sessions)
