"""Runs that analyse sessions, pages and users."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators import (
    audience,
    cooccurrence,
    outcomes,
    pages,
    sessions,
    visits,
)
from trailhouse.plans import shop


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, event count, entry and exit pages, and purchases."""
    return sessions.summarize_sessions(shop.facts(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    return visits.user_visits(shop.facts(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return visits.hourly_peak_sessions(shop.facts(spark, data_dir))


def user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak events per minute to detect crawlers and runaway clients."""
    return visits.peak_event_counts(shop.facts(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day at each funnel stage: view, cart, checkout and purchase."""
    return sessions.daily_funnel(shop.facts(spark, data_dir))


def paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action sequences that precede a session's first purchase."""
    return sessions.purchase_paths(shop.facts(spark, data_dir))


def search_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search exits, refinements and conversions to identify content gaps."""
    return outcomes.search_outcomes(shop.facts(spark, data_dir))


def error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and carts affected by each error type, and how many still convert."""
    return outcomes.error_outcomes(shop.facts(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions and their probabilities."""
    return pages.transition_probabilities(shop.facts(spark, data_dir))


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return pages.daily_top_pages(shop.facts(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and median dwell time per page."""
    return pages.engagement(shop.facts(spark, data_dir))


def page_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs that co-occur in at least three sessions, with their lift."""
    return cooccurrence.page_affinities(shop.facts(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return pages.compute_page_rank(shop.facts(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from the most viewed page over observed transitions."""
    return pages.depth_from_top_page(shop.facts(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's probability of leading to a purchase from observed transitions."""
    return pages.purchase_probabilities(shop.facts(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts, and new users per day."""
    return audience.rolling_active_users(shop.facts(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who are retained in later weeks."""
    return audience.weekly_retention(shop.facts(spark, data_dir))


def stitch_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping anonymous and account IDs linked by shared sessions."""
    return audience.resolve_identities(shop.facts(spark, data_dir))
