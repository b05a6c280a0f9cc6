"""Runs that validate raw data and audit stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.jobs.quarantine import hold_back, rejected_event_table, release_repaired
from trailhouse.jobs.tables import fact_table
from trailhouse.jobs.zones import LakeZones
from trailhouse.operators import audits, dedup, parsing, quality
from trailhouse.periods import days_of
from trailhouse.plans import shop
from trailhouse.schemas import ARRIVAL_DAY
from trailhouse.workspace import generate_workspace_path


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how producer timestamp strings are parsed and which fail to parse."""
    return parsing.profile_time_formats(shop.events(spark, data_dir))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's raw JSON against the expected fields and types."""
    return quality.schema_violations(shop.lines(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in producer data and when each first appeared."""
    return quality.observed_members(shop.lines(spark, data_dir))


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each arrival hour on user ID completeness, parseable timestamps and allowed actions."""
    allowed_actions = shop.allowed_actions(spark, data_dir)
    return quality.hourly_quality(shop.events(spark, data_dir), allowed_actions)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into a typed table and a date-partitioned quarantine; return the latter."""
    root = generate_workspace_path(spark, "quarantine")
    landing = shop.land_raw_lines(shop.lines(spark, data_dir), root)
    zones = LakeZones(landing, root, shop.allowed_actions(spark, data_dir))
    zones.validate(days_of(landing.hours()))
    return zones.quarantine.read().select(*ARRIVAL_DAY, "line", "reason")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid events, repair and retry them, and return each event's outcome."""
    root = generate_workspace_path(spark, "retry")
    allowed_actions = shop.allowed_actions(spark, data_dir)
    quarantine = rejected_event_table(spark, root)
    hold_back(shop.events(spark, data_dir), quarantine, allowed_actions)
    return release_repaired(
        quarantine, fact_table(spark, root), allowed_actions
    ).select(
        "user_id", "session_id", "event_ts", "action", "reason_before", "reason_after"
    )


def star_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the stored user table and the fact table."""
    users = shop.read_daily_users(spark, data_dir)
    return audits.find_user_mismatches(shop.facts(spark, data_dir), users)


def click_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless duplicates from ID collisions between different events."""
    return dedup.shared_ids(shop.facts(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile free-form attributes by action to identify candidates for dedicated columns."""
    return audits.profile_attributes(shop.facts(spark, data_dir))
