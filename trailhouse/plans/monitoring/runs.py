"""Runs that monitor feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.operators import dedup, monitoring, notices, requests
from trailhouse.plans import shop
from trailhouse.sources.results import export_report
from trailhouse.workspace import generate_workspace_path


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly event and purchase counts, along with the run totals."""
    root = generate_workspace_path(spark, "metrics")
    hourly_counts = monitoring.hourly_purchases(shop.read_timed_events(spark, data_dir))
    published = export_report(hourly_counts, root, "hourly_purchases")
    totals = published.agg(
        *(F.sum(name).alias(name) for name in ("n_events", "n_purchases"))
    )
    export_report(totals.fillna(0), root, "run_totals", "json")
    return published


def purchase_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly purchase counts against the previous two weeks to detect outages and spikes."""
    return monitoring.detect_purchase_anomalies(shop.facts(spark, data_dir))


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent users, sessions and URLs with their share of fact rows."""
    keys = ("user_id", "session_id", "page_url")
    return monitoring.most_frequent_values(shop.facts(spark, data_dir), keys)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays to help choose backfill ranges and allowed lateness."""
    return monitoring.summarize_lateness(shop.read_timed_events(spark, data_dir))


def resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delays of duplicate events to size the deduplication lookback window."""
    return dedup.resend_delays(shop.read_timed_events(spark, data_dir))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file notifications with landed files for each hour."""
    return notices.find_hourly_discrepancies(
        shop.lines(spark, data_dir),
        shop.notices(spark, data_dir),
        shop.RAW_BUCKET,
        shop.FEED,
    )


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that need a backfill because scheduled runs missed their files."""
    lines = shop.lines(spark, data_dir)
    notifications = shop.notices(spark, data_dir)
    listing = shop.read_file_listing(spark, data_dir)
    run_requests = shop.read_run_requests(spark, data_dir)
    return requests.find_missed_hours(
        lines, notifications, listing, run_requests, shop.RAW_BUCKET
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure purchase-to-alert latency when alerts are triggered per file."""
    notifications = shop.notices(spark, data_dir)
    return notices.alert_delays(
        shop.lines(spark, data_dir), notifications, shop.RAW_BUCKET
    )
