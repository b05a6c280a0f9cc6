"""Page-level navigation, engagement and conversion metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
)

from trailhouse.functions.events import is_action, page, all_not_null
from trailhouse.functions.times import seconds_between
from trailhouse.operators import graph
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.ranking import exact_medians, top_per_group
from trailhouse.operators.skew import lookup_join
from trailhouse.workspace import checkpointed

_VIEW_ORDER = ("event_time", "page")


def filter_page_views(facts: DataFrame) -> DataFrame:
    """Filter to view events that have a URL and add the ``page`` column."""
    return facts.filter(is_action("view") & all_not_null("page_url")).withColumn(
        "page", page()
    )


def sequence_page_views(facts: DataFrame) -> DataFrame:
    """Deduplicate views per session and add the ``previous`` and ``next`` view's time and page."""
    views = filter_page_views(facts).filter(all_not_null("session_id", "event_time"))
    return apply_per_key(
        views.select("session_id", *_VIEW_ORDER),
        ["session_id"],
        lambda df, windows: windows.with_neighbours(df.distinct(), _VIEW_ORDER),
    )


def transition_probabilities(facts: DataFrame) -> DataFrame:
    """Count page-to-page transitions and compute the probability of each given its source page."""
    transitions = checkpointed(
        sequence_page_views(facts)
        .filter(all_not_null("next"))
        .groupBy(col("page").alias("from_page"), col("next.page").alias("to_page"))
        .agg(
            F.count("*").alias("n_moves"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("n_moves").alias("n_departures")
    )
    return lookup_join(transitions, outgoing_totals, ["from_page"]).selectExpr(
        *transitions.columns, "n_moves / n_departures AS probability"
    )


def daily_top_pages(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most viewed pages, with distinct user counts and previous-day views."""
    counts = (
        filter_page_views(facts)
        .filter(all_not_null("event_time"))
        .groupBy(to_date("event_time").alias("event_day"), "page")
        .agg(
            count_distinct("click_id").alias("n_views"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    previous_day = (
        Window.partitionBy("page").orderBy(unix_date("event_day")).rangeBetween(-1, -1)
    )
    previous_views = coalesce(F.sum("n_views").over(previous_day), lit(0))
    with_previous = counts.withColumn("previous_views", previous_views)
    top_pages = top_per_group(
        with_previous, ["event_day"], [desc("n_views"), "page"], limit
    )
    return top_pages.select(
        "event_day", "position", "page", "n_views", "n_users", "previous_views"
    )


def engagement(
    facts: DataFrame, max_dwell: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute views, entries, exits, bounces and exact median dwell time per page.

    Dwell time is the number of seconds until the next view. Gaps longer than ``max_dwell`` are
    treated as inactivity and excluded from the median.
    """
    gap_seconds = seconds_between("event_time", "next.event_time")
    dwell = when(gap_seconds <= max_dwell.total_seconds(), gap_seconds)
    is_entry = isnull("previous")
    is_exit = isnull("next")
    counts = {
        "n_views": F.count("*"),
        "n_entries": count_if(is_entry),
        "n_exits": count_if(is_exit),
        "n_bounces": count_if(is_entry & is_exit),
    }
    by_dwell = checkpointed(
        sequence_page_views(facts)
        .groupBy("page", dwell.alias("dwell"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    histogram = by_dwell.filter(all_not_null("dwell")).selectExpr(
        "page", "dwell", "n_views AS n"
    )
    medians = exact_medians(histogram, ["page"], "dwell")
    totals = by_dwell.groupBy("page").agg(*(F.sum(name).alias(name) for name in counts))
    return totals.join(
        medians.withColumnRenamed("median", "median_dwell"), "page", "left"
    )


def _count_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions by ``source`` and ``target`` page. A null target marks a session exit."""
    transitions = sequence_page_views(facts).selectExpr(
        "page AS source", "next.page AS target"
    )
    return checkpointed(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def compute_page_rank(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each viewed page's PageRank ``score``, with edges weighted by transition count."""

    def rank_pages(edges: DataFrame) -> DataFrame:
        pages = edges.selectExpr("source AS node").distinct()
        return graph.page_rank(pages, edges.filter("source != target"), iterations)

    return graph.run_with_numeric_ids(
        _count_transitions(facts), rank_pages
    ).withColumnRenamed("node", "page")


def depth_from_top_page(facts: DataFrame) -> DataFrame:
    """Compute each page's shortest-path depth from the most viewed page; null if unreachable."""
    edges = _count_transitions(facts)
    pages = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("n_views")
    )
    root = pages.orderBy(desc("n_views"), "node").limit(1).select("node")
    reachable = graph.shortest_paths(
        root, edges.filter("source != target").drop("weight")
    )
    return pages.join(reachable, "node", "left").selectExpr(
        "node AS page", "depth", "via AS via_page"
    )


def purchase_probabilities(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ``iterations`` transitions.

    Observed transitions are treated as a Markov chain. Only views before a session's first purchase
    are counted, and the last of them transitions to either a purchase or an exit.
    """
    # Purchases have a null page, so they sort before views with the same timestamp.
    is_view = is_action("view") & all_not_null("page_url")
    events = facts.filter(
        all_not_null("session_id", "event_time") & (is_view | is_action("purchase"))
    )
    events = events.select(
        "session_id", "event_time", when(is_view, page()).alias("page")
    )

    def get_views_before_purchase(df: DataFrame, windows: KeyWindows) -> DataFrame:
        with_next = windows.with_neighbours(df.distinct(), _VIEW_ORDER).drop("previous")
        flagged = windows.with_running(
            with_next, _VIEW_ORDER, "bought", isnull("page"), F.max
        )
        return flagged.filter("NOT bought")

    next_is_purchase = isnotnull("next") & isnull("next.page")
    edges = checkpointed(
        apply_per_key(events, ["session_id"], get_views_before_purchase)
        .groupBy(col("page").alias("source"), col("next.page").alias("target"))
        .agg(
            F.count("*").alias("weight"), count_if(next_is_purchase).alias("successes")
        )
    )
    probabilities = graph.run_with_numeric_ids(
        edges, partial(graph.success_chances, iterations=iterations)
    )
    return probabilities.selectExpr("node AS page", "total_weight AS n_moves", "chance")
