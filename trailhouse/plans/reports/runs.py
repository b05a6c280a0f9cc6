"""Runs that generate the recurring reports."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators import reports, star
from trailhouse.plans import shop
from trailhouse.sources import catalog
from trailhouse.sources.results import export_report
from trailhouse.workspace import generate_workspace_path


def top_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one day's 100 most frequent user-action pairs directly from the raw JSON."""
    root = generate_workspace_path(spark, "raw_report")
    tree = shop.land_raw_lines(shop.lines(spark, data_dir), root)
    database = shop.create_run_database(spark, root, "raw")
    catalog.create_raw_tables(tree, database)
    catalog.discover_hours(tree, database)
    records = spark.table(f"{database}.events").filter("NOT malformed")
    report = reports.commonest_user_actions(records, shop.REPORT_DAY)
    return reports.sort_by_count_desc(
        export_report(report, f"{root}/results", "top_user_actions")
    )


def daily_clicks_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and purchases per user and event day in one registered fact table partition."""
    root = generate_workspace_path(spark, "daily_report")
    table_name = f"{shop.create_run_database(spark, root, 'processed')}.fact_clicks"
    catalog.register_table(
        shop.create_partitioned_facts(spark, data_dir, root), table_name
    )
    report = reports.clicks_and_purchases_for_day(
        spark.table(table_name), shop.REPORT_DAY
    )
    return reports.sort_by_day_asc(
        export_report(report, f"{root}/results", "clicks_purchases")
    )


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and event day for one arrival day, newest first, up to 100 rows."""
    return reports.activity_for_day(shop.facts(spark, data_dir), shop.REPORT_DAY)


def recent_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and purchases per known user and day over the last seven days."""
    users = shop.read_daily_users(spark, data_dir)
    return reports.recent_engagement(shop.facts(spark, data_dir), users, shop.AS_OF)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-user daily report over the full history and read it back."""
    history = reports.user_history(shop.facts(spark, data_dir))
    return export_report(
        history, generate_workspace_path(spark, "results"), "user_history"
    )


def skew_safe_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lifetime counts per user with a skew-tolerant aggregation."""
    return reports.lifetime_counts(shop.facts(spark, data_dir))


def engagement_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity by browser."""
    users = shop.read_daily_users(spark, data_dir)
    return reports.activity_by_browser(shop.facts(spark, data_dir), users)


def facts_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the user's latest known device as of the event time."""
    users = shop.read_daily_users(spark, data_dir)
    return star.join_device_as_of(shop.facts(spark, data_dir), users).select(
        "click_id", "user_id", "event_time", "known_at", "user_agent", "ip"
    )
