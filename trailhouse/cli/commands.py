"""CLI command handlers. Each handler's docstring is used as its command's help text."""

import json
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailhouse.functions.arrival import arrived_between
from trailhouse.jobs import compaction, quarantine, user_repair
from trailhouse.jobs.daily_summary import DailySummary
from trailhouse.jobs.hot_tables import HotTables
from trailhouse.jobs.registration import CatalogRegistrar
from trailhouse.jobs.star_load import StarLoader
from trailhouse.jobs.tables import fact_table, user_table
from trailhouse.jobs.tiering import FactTiers
from trailhouse.jobs.zones import LakeZones
from trailhouse.operators import reports
from trailhouse.operators.parsing import parse_lines
from trailhouse.periods import days_between, days_ending
from trailhouse.plans import get_all_runs
from trailhouse.schemas import RAW_EVENTS
from trailhouse.sources import files
from trailhouse.sources.catalog import create_database
from trailhouse.sources.inputs import INPUT_SCHEMAS
from trailhouse.sources.objects import ObjectStore
from trailhouse.sources.raw_tree import RawTree
from trailhouse.sources.results import export_report
from trailhouse.streaming.alerts import (
    EnrichedAlertJob,
    PurchaseAlertJob,
    ValidatedAlertJob,
)
from trailhouse.streaming.conversions import ClickConversionJob
from trailhouse.streaming.file_notices import FileNotificationHandler
from trailhouse.streaming.ingest import ValidatedIngestJob, FactIngestJob
from trailhouse.streaming.metrics import SlidingWindowMetricsJob
from trailhouse.streaming.users import UserUpsertJob
from trailhouse.streaming.visits import VisitSessionizationJob

_LINE_STREAMS = {
    "alerts": PurchaseAlertJob,
    "strict-alerts": ValidatedAlertJob,
    "facts": FactIngestJob,
}
_EVENT_STREAMS = {
    "metrics": SlidingWindowMetricsJob,
    "users": UserUpsertJob,
    "visits": VisitSessionizationJob,
    "conversions": ClickConversionJob,
}
STREAMS = (*_LINE_STREAMS, *_EVENT_STREAMS, "checked-facts", "enriched-alerts")

# Limit each micro-batch to a few thousand notifications, since each refers to an entire file.
_NOTICE_BYTES_PER_BATCH = 1 << 20


def load(spark: SparkSession, args: Namespace) -> None:
    """Load an hour, or a range of hours, into the fact and user tables."""
    loader = StarLoader(RawTree(spark, args.raw), args.tables)
    loaded_hours = loader.load_range(args.first, args.last)
    counts = {
        hour.folder: line_counts._asdict() for hour, line_counts in loaded_hours.items()
    }
    _log(status="loaded" if loaded_hours else "no_data", hours=counts)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill days whose raw files were added or modified since the last load."""
    rebuilt_days = StarLoader(RawTree(spark, args.raw), args.tables).backfill(
        args.first, args.last
    )
    _log(rebuilt=["-".join(day) for day in rebuilt_days])


def zones(spark: SparkSession, args: Namespace) -> None:
    """Validate and deduplicate raw events into the clean and curated zones."""
    job = LakeZones(RawTree(spark, args.raw), f"{args.tables}/zones", args.allow)
    refreshed_days = job.refresh(args.since)
    job.publish(args.database)
    _log(refreshed=["-".join(day) for day in refreshed_days])


def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert new events into the fact table and quarantine those that fail validation."""
    events_df = spark.read.schema(RAW_EVENTS).parquet(args.events)
    quarantine_table = quarantine.rejected_event_table(spark, args.tables)
    facts = fact_table(spark, args.tables)
    _log(
        n_added=quarantine.merge_checked(
            events_df, quarantine_table, facts, args.allow
        ).count()
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined events and merge those that now pass validation into the fact table."""
    quarantine_table = quarantine.rejected_event_table(spark, args.tables)
    facts = fact_table(spark, args.tables)
    retried_df = quarantine.release_repaired(
        quarantine_table, facts, args.allow, only_unseen=True
    )
    counts_df = retried_df.selectExpr(
        "count(*) AS n_retried", "count(reason_after) AS n_held"
    )
    _log(**counts_df.first().asDict())


def repair_users(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the daily user table with the fact table."""
    facts = fact_table(spark, args.tables)
    facts.recover()
    changes_df = user_repair.repair_users(user_table(spark, args.tables), facts.read())
    _log(**dict(changes_df.groupBy("outcome").count().collect()))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files for a date range in the fact table or a stopped stream's table."""
    table = fact_table(spark, args.tables)
    if args.stream:
        table = _LINE_STREAMS[args.stream](
            spark, f"{args.tables}/streams/{args.stream}"
        ).table
    compacted_days = compaction.compact(
        table, where=arrived_between(args.first, args.last)
    )
    _log(compacted=["-".join(day) for day in compacted_days])


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the processed tables in DATABASE and the raw files in DATABASE_raw."""
    tree = RawTree(spark, args.raw)
    registrar = CatalogRegistrar(
        tree, args.tables, f"{args.database}_raw", args.database
    )
    registrar.declare()
    if args.hour:
        registrar.register(args.hour)
    else:
        registrar.discover()


def hot_load(spark: SparkSession, args: Namespace) -> None:
    """Load all users and the facts for a date range into the hot tables."""
    create_database(spark, args.database, f"{args.tables}/hot")
    hot = HotTables(spark, args.database, args.buckets)
    facts_df = fact_table(spark, args.tables).read(days_between(args.first, args.last))
    hot.load_facts(facts_df, args.first, args.last)
    hot.load_users(user_table(spark, args.tables).read())


def hot_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the hot tables with all users and a rolling window of facts ending on a date."""
    create_database(spark, args.database, f"{args.tables}/hot")
    hot = HotTables(spark, args.database, args.buckets)
    facts_df = fact_table(spark, args.tables).read(days_ending(args.day, args.hot_days))
    written_days = hot.roll_facts(facts_df, args.day, args.hot_days)
    hot.load_users(user_table(spark, args.tables).read())
    _log(written=["-".join(day) for day in written_days])


def tier(spark: SparkSession, args: Namespace) -> None:
    """Load registered partitions that have changed into the hot tier and evict expired facts."""
    lake_table_name = f"{args.database}.fact_clicks"
    tiers = FactTiers(
        spark, lake_table_name, args.database, timedelta(days=args.hot_days)
    )
    tiers.advance(args.as_of or datetime.now(UTC))


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Refresh the event-day summary table from facts that arrived in a date range."""
    days = days_between(args.first, args.last)
    summary = DailySummary(spark, f"{args.tables}/daily")
    summary.refresh(fact_table(spark, args.tables).read(days), days)


def top_actions(spark: SparkSession, args: Namespace) -> None:
    """Report a day's most frequent user-action pairs directly from the raw files."""
    tree = RawTree(spark, args.raw)
    events_df = parse_lines(tree.lines(tree.hours_of([args.day])), keep_malformed=False)
    _output_result(
        reports.commonest_user_actions(events_df, args.day),
        args,
        "top_actions",
        *args.day,
    )


def daily_clicks(spark: SparkSession, args: Namespace) -> None:
    """Report a day's clicks and purchases per user."""
    facts_df = fact_table(spark, args.tables).read([args.day])
    _output_result(
        reports.clicks_and_purchases_for_day(facts_df, args.day),
        args,
        "daily_clicks",
        *args.day,
    )


def daily_activity(spark: SparkSession, args: Namespace) -> None:
    """List a day's events per user, ordered by event day descending."""
    facts_df = fact_table(spark, args.tables).read([args.day])
    _output_result(
        reports.activity_for_day(facts_df, args.day), args, "daily_activity", *args.day
    )


def engagement(spark: SparkSession, args: Namespace) -> None:
    """Report the last seven days' clicks and purchases per known user."""
    as_of = args.as_of or datetime.now(UTC)
    if args.database:
        report_df = HotTables(spark, args.database).engagement(as_of)
    else:
        facts_df = fact_table(spark, args.tables).read()
        users_df = user_table(spark, args.tables).read()
        report_df = reports.recent_engagement(facts_df, users_df, as_of)
    _output_result(report_df, args, "engagement")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming raw files, resuming from its last checkpoint."""
    root = f"{args.tables}/streams/{args.job}"
    lines_df = RawTree(spark, args.raw).stream_lines(args.batch_bytes)
    events_df = parse_lines(lines_df, keep_malformed=False).select(*RAW_EVENTS.names)
    if args.job == "checked-facts":
        job = ValidatedIngestJob(spark, root, args.allow)
    elif args.job == "enriched-alerts":
        job = EnrichedAlertJob(user_table(spark, args.tables).read(), root)
    else:
        job = (_LINE_STREAMS | _EVENT_STREAMS)[args.job](spark, root)
    job.start(
        lines_df if args.job in _LINE_STREAMS else events_df, **_trigger_options(args)
    ).awaitTermination()


def notices(spark: SparkSession, args: Namespace) -> None:
    """Retry missing files, then process file notifications to write and publish purchase alerts."""
    bucket_path, _, feed = files.qualify_path(spark, args.raw).rpartition("/")
    store = ObjectStore(spark, bucket_path)
    root = f"{args.tables}/streams/notices"
    job = FileNotificationHandler(store, root, args.bucket, feed)
    job.retry()
    reader = spark.readStream.schema(INPUT_SCHEMAS["object_notices"])
    reader = reader.option("maxBytesPerTrigger", _NOTICE_BYTES_PER_BATCH)
    job.start(
        reader.load(args.notices, args.notice_format), **_trigger_options(args)
    ).awaitTermination()


def retry_alerts(spark: SparkSession, args: Namespace) -> None:
    """Recover purchases from the strict-alerts stream's dead-letter table."""
    ValidatedAlertJob(spark, f"{args.tables}/streams/strict-alerts").retry()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named end-to-end pipeline on a directory of input tables."""
    _output_result(get_all_runs()[args.name](spark, args.data_dir), args, args.name)


def _trigger_options(args: Namespace) -> dict[str, object]:
    return {"availableNow": True} if args.once else {"processingTime": "1 minute"}


def _output_result(result_df: DataFrame, args: Namespace, *name_parts: str) -> None:
    if args.results:
        export_report(result_df, args.results, "_".join(name_parts), args.format)
    else:
        result_df.show(truncate=60)


def _log(**outcome: object) -> None:
    print(json.dumps(outcome))
