"""Replay input tables through streaming jobs, with restarts, and return the stored output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from trailhouse.functions.arrival import arrival_hour, arrived_before
from trailhouse.functions.events import amount_text
from trailhouse.jobs.compaction import compact, compact_and_count
from trailhouse.plans import shop
from trailhouse.schemas import ARRIVAL_DAY, ARRIVAL_HOUR, EVENT_FIELDS
from trailhouse.sources import files
from trailhouse.sources.inputs import input_path
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.streaming.alerts import (
    AlertFanoutJob,
    EnrichedAlertJob,
    PurchaseAlertJob,
    ValidatedAlertJob,
)
from trailhouse.streaming.conversions import ClickConversionJob
from trailhouse.streaming.file_notices import FileNotificationHandler
from trailhouse.streaming.ingest import ValidatedIngestJob, FactIngestJob
from trailhouse.streaming.launch import MAX_BYTES_PER_TRIGGER
from trailhouse.streaming.metrics import FinalHourlyCountsJob, SlidingWindowMetricsJob
from trailhouse.streaming.replay import Replay
from trailhouse.streaming.users import UserUpsertJob
from trailhouse.streaming.visits import VisitSessionizationJob
from trailhouse.workspace import generate_workspace_path


def _replay_lines(spark: SparkSession, data_dir: str, parts: int = 3) -> Replay:
    lines = shop.lines(spark, data_dir).withColumnRenamed("object_key", "source_file")
    return Replay.of_rows(
        lines, arrival_hour(), generate_workspace_path(spark, "replay"), parts
    )


def _replay_events(spark: SparkSession, data_dir: str, *fields: str) -> Replay:
    """Build a replay of raw events with their arrival hour and ``fields`` (all by default)."""
    events = shop.events(spark, data_dir).select(
        *(fields or EVENT_FIELDS), *ARRIVAL_HOUR
    )
    return Replay.of_rows(
        events, arrival_hour(), generate_workspace_path(spark, "replay")
    )


def _replay_notifications(spark: SparkSession, data_dir: str) -> Replay:
    notifications = shop.notices(spark, data_dir)
    return Replay.of_rows(
        notifications, col("notice_time"), generate_workspace_path(spark, "replay")
    )


def stream_purchase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files and return one stored alert per purchase."""
    job = PurchaseAlertJob(spark, generate_workspace_path(spark, "alerts"))
    _replay_lines(spark, data_dir).run(job.start)
    return job.read()


def stream_alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outbox message per purchase in the files named by object store notifications."""
    archive = shop.lines(spark, data_dir)
    root = generate_workspace_path(spark, "fanout")
    job = AlertFanoutJob(archive, root, shop.RAW_BUCKET, shop.FEED)
    _replay_notifications(spark, data_dir).run(job.start)
    return job.outbox.read().drop("topic")


def handle_file_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract purchases from each notification's file, retry late files, and return the log."""
    lines = shop.lines(spark, data_dir)
    root = generate_workspace_path(spark, "notices")
    store = shop.object_store(spark, root)
    is_early = arrived_before(shop.AS_OF_DAY)
    job = FileNotificationHandler(store, root, shop.RAW_BUCKET, shop.FEED)
    store.put(lines.filter(is_early))
    _replay_notifications(spark, data_dir).run(job.start)
    store.put(lines.filter(~is_early))
    job.retry()
    return job.report()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail strict alert validation, with their rejection reasons."""
    job = ValidatedAlertJob(spark, generate_workspace_path(spark, "strict_alerts"))
    _replay_lines(spark, data_dir).run(job.start)
    return job.dead_letters.read()


def retry_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases recovered by a lenient retry of the dead-letter records."""
    job = ValidatedAlertJob(spark, generate_workspace_path(spark, "strict_alerts"))
    _replay_lines(spark, data_dir).run(job.start)
    job.retry()
    return job.recovered.read().drop("raw")


def stream_enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase alerts with flags for unknown users and IP addresses."""
    job = EnrichedAlertJob(
        shop.read_daily_users(spark, data_dir),
        generate_workspace_path(spark, "enriched_alerts"),
    )
    _replay_events(spark, data_dir).run(job.start)
    return job.alerts.read()


def stream_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files as a stream and return the resulting fact table."""
    job = FactIngestJob(spark, generate_workspace_path(spark, "ingest"))
    Replay.of_drops(
        shop.lines(spark, data_dir), generate_workspace_path(spark, "replay")
    ).run(job.start)
    return shop.flatten_facts(job.read(), *ARRIVAL_DAY)


def compact_stream_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream facts and alerts, compact both tables midway and at the end, and summarize by day."""
    fact_job = FactIngestJob(spark, generate_workspace_path(spark, "ingest"))
    alert_job = PurchaseAlertJob(spark, generate_workspace_path(spark, "alerts"))
    first_half, second_half = _replay_lines(spark, data_dir, parts=6).halves()
    first_half.run(fact_job.start, alert_job.start)
    for job in (fact_job, alert_job):
        compact(job.table)
    second_half.run(fact_job.start, alert_job.start)
    fact_summary = _summarize_compacted_days("facts", fact_job.table, amount_text())
    return fact_summary.union(
        _summarize_compacted_days("alerts", alert_job.table, col("amount"))
    )


def _summarize_compacted_days(
    table_name: str, table: PartitionedTable, amount: Column
) -> DataFrame:
    file_counts = compact_and_count(table)
    count_exprs = count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
    daily_counts = (
        table.read()
        .groupBy(*ARRIVAL_DAY)
        .agg(*count_exprs, count(amount).alias("n_amounts"))
    )
    return daily_counts.join(file_counts, list(ARRIVAL_DAY)).select(
        lit(table_name).alias("table_name"), "*"
    )


def stream_dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, deduplicating those that producers repeat or resend."""
    job = ValidatedIngestJob(
        spark,
        generate_workspace_path(spark, "ingest"),
        shop.allowed_actions(spark, data_dir),
    )
    _replay_events(spark, data_dir).run(job.start)
    return shop.flatten_facts(job.facts.read()).drop("session_id", "page_url")


def stream_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, purchases and revenue over one-hour windows that slide every 15 minutes."""
    job = SlidingWindowMetricsJob(spark, generate_workspace_path(spark, "metrics"))
    _replay_events(spark, data_dir, "event_time", "action", "attributes").run(job.start)
    return job.table.read()


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts finalized by a two-hour watermark, alongside excluded late events."""
    job = FinalHourlyCountsJob(spark, generate_workspace_path(spark, "hourly_counts"))
    events = shop.events(spark, data_dir)
    replay_dir = generate_workspace_path(spark, "replay")
    parts = (
        3
        + files.total_bytes(spark, input_path(data_dir, "raw_events"))
        // MAX_BYTES_PER_TRIGGER
    )
    ordered_replay = Replay.of_rows(
        events, arrival_hour(), replay_dir, parts, batch_bytes=None
    )
    ordered_replay.run(job.start_counting, job.start_setting_aside)
    job.finish()
    return job.report()


def stream_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from out-of-order events and return the current row for each user."""
    job = UserUpsertJob(spark, generate_workspace_path(spark, "users"))
    _replay_events(spark, data_dir, "event_time", "user_id", "user_agent", "ip").run(
        job.start
    )
    return job.table.read()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, extending or merging visits on late events."""
    job = VisitSessionizationJob(spark, generate_workspace_path(spark, "visits"))
    _replay_events(spark, data_dir, "event_time", "user_id", "action").run(job.start)
    return job.table.read()


def stream_click_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to clicks from the same session in the preceding 30 minutes."""
    job = ClickConversionJob(spark, generate_workspace_path(spark, "conversions"))
    _replay_events(spark, data_dir).run(job.start)
    return job.pairs.read()
