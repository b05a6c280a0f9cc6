"""Tests for streaming jobs, covering mid-batch crash recovery and late-arriving events."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, connect
from tests.samples import (
    SimulatedCrash,
    count_values,
    list_data_files,
    drop,
    events,
    line,
    records,
    stopping_at,
    utc,
)
from trailhouse.jobs.compaction import compact
from trailhouse.plans import shop
from trailhouse.plans.statements import load_statement
from trailhouse.plans.streams import runs
from trailhouse.schemas import RAW_EVENTS
from trailhouse.sources import files
from trailhouse.sources.batches import BatchTable
from trailhouse.sources.inputs import INPUT_SCHEMAS
from trailhouse.sources.objects import ObjectStore
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import RawTree
from trailhouse.streaming.alerts import (
    AlertFanoutJob,
    PurchaseAlertJob,
    ValidatedAlertJob,
)
from trailhouse.streaming.conversions import ClickConversionJob
from trailhouse.streaming.file_notices import FileNotificationHandler
from trailhouse.streaming.ingest import ValidatedIngestJob, FactIngestJob
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.streaming.metrics import FinalHourlyCountsJob, SlidingWindowMetricsJob
from trailhouse.streaming.replay import Replay
from trailhouse.streaming.visits import VisitSessionizationJob


def run_available_now(start_query: Callable, stream_df: DataFrame) -> None:
    start_query(stream_df, availableNow=True).awaitTermination()


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes events as one micro-batch and runs a job to completion."""
    input_dir = str(tmp_path / "inbox")

    def send_batch(start_query: Callable, *overrides: dict) -> None:
        events(spark, *overrides).write.parquet(input_dir, mode="append")
        run_available_now(
            start_query, spark.readStream.schema(RAW_EVENTS).parquet(input_dir)
        )

    return send_batch


def test_fanout_recovers_from_crash_between_alert_and_outbox_writes(
    spark, awkward, tmp_path
):
    job = AlertFanoutJob(
        shop.lines(spark, awkward), str(tmp_path), shop.RAW_BUCKET, shop.FEED
    )
    reader = spark.readStream.schema(shop.notices(spark, awkward).schema)
    notifications_df = reader.parquet(awkward, pathGlobFilter="object_notices.parquet")
    with stopping_at(BatchTable, "append", 2), pytest.raises(StreamingQueryException):
        run_available_now(job.start, notifications_df)
    assert job.outbox.read().isEmpty() and not job.alerts.read().isEmpty()

    run_available_now(job.start, notifications_df)
    alerts = {
        (row["source_file"], row["line_no"]): row for row in records(job.alerts.read())
    }
    assert len(alerts) == job.alerts.read().count() == job.outbox.read().count()
    for outbox_row in records(job.outbox.read()):
        alert = alerts.pop((outbox_row["source_file"], outbox_row["line_no"]))
        fields = ("user_id", "session_id", "event_time", "amount", "page_url")
        expected = {name: alert[name] for name in fields} | {
            "raw": json.loads(alert["raw"])
        }
        assert json.loads(outbox_row["message"]) == expected


def test_alerts_are_written_as_json_without_duplicates_on_restart(spark, tmp_path):
    job = PurchaseAlertJob(spark, str(tmp_path / "alerts"))
    purchase = line(action="purchase", attributes={"amount": "5"})
    for name in ("a.json", "b.json.gz"):
        drop(tmp_path, f"feed/2025/01/04/05/{name}", purchase, line(), purchase)
        run_available_now(
            job.start, RawTree(spark, str(tmp_path / "feed")).stream_lines()
        )
    contents = [
        file.read_text()
        for file in Path(tmp_path, "alerts", "purchases").rglob("*.json")
    ]
    alerts = [json.loads(alert) for text in contents for alert in text.splitlines()]
    assert sorted(Path(alert["source_file"]).name[0] for alert in alerts) == [
        "a",
        "a",
        "b",
        "b",
    ]
    assert all(
        alert["raw"] == purchase and alert["session_id"] is None for alert in alerts
    )


def test_dead_letters_do_not_block_alerts_and_retry_is_idempotent(spark, tmp_path):
    job = ValidatedAlertJob(spark, str(tmp_path / "alerts"))
    invalid_line = line(action="purchase", user_id="refused", attributes=None)
    array_line = f"[{line(action='purchase', user_id='bundled')}, {line()}]"
    valid_line = line(action="purchase")
    drop(
        tmp_path,
        "feed/2025/01/04/05/a.json",
        "not json",
        invalid_line,
        array_line,
        valid_line,
    )
    run_available_now(job.start, RawTree(spark, str(tmp_path / "feed")).stream_lines())
    assert count_values(job.alerts.read(), "user_id") == {"u1": 1}
    assert count_values(job.dead_letters.read(), "reason") == {
        "malformed": 2,
        "bad_attributes": 1,
    }
    for _ in range(2):
        job.retry()
        assert count_values(job.recovered.read(), "user_id") == {
            "refused": 1,
            "bundled": 1,
        }


def test_ingest_deduplicates_after_far_future_event_time(spark, tmp_path, send):
    job = ValidatedIngestJob(spark, str(tmp_path / "job"), ["view"])
    send(job.start, {}, {"event_time": "2035-01-01"}, {"user_id": None})
    send(job.start, {"month": "09"}, {"event_time": "0"})
    assert count_values(job.facts.read(), "year(event_time)") == {
        1970: 1,
        2025: 1,
        2035: 1,
    }
    assert count_values(job.quarantine.read(), "reason") == {"null_user": 1}
    lookup_df = job.facts.days_of(
        job.facts.read().filter("year(event_time) = 2035"), before=2
    )
    assert len(lookup_df.inputFiles()) == 1


def test_late_event_merges_two_visits(spark, tmp_path, send):
    job = VisitSessionizationJob(spark, str(tmp_path / "job"))
    send(
        job.start,
        {"event_time": "2025-01-03 23:30:00"},
        {"event_time": "2025-01-04 00:30:00"},
    )
    assert job.table.read().count() == 2
    send(job.start, {"event_time": "2025-01-04 00:00:00", "action": "purchase"})
    assert count_values(
        job.table.read(), "started", "ended", "n_events", "n_purchases"
    ) == {(utc("2025-01-03 23:30"), utc("2025-01-04 00:30"), 3, 1): 1}


def test_late_clicks_are_joined_to_existing_purchases(
    spark, tmp_path, send, small_hot_keys
):
    job = ClickConversionJob(spark, str(tmp_path / "job"))
    send(job.start, *[{"action": "purchase", "event_time": "2025-01-04 00:10:00"}] * 5)
    clicks_in_window = [{"action": "click", "event_time": "2025-01-03 23:40:00"}] * 7
    send(
        job.start,
        *clicks_in_window,
        {"action": "click", "event_time": "2025-01-03 23:39:59.999999"},
    )
    assert count_values(job.pairs.read(), "click_time") == {utc("2025-01-03 23:40"): 35}


def test_hourly_window_is_emitted_once_and_evicted_from_state(spark, tmp_path, send):
    job = FinalHourlyCountsJob(spark, str(tmp_path / "job"))

    def make_event(event_hour, arrival_hour):
        return {"event_time": f"2025-01-04 {event_hour}:30:00", "hour": arrival_hour}

    send(
        job.start_counting,
        make_event("05", "05"),
        make_event("07", "07"),
        make_event("23", "07"),
    )
    assert job.counts.read().isEmpty()
    send(
        job.start_counting,
        make_event("05", "07"),
        make_event("08", "08"),
        make_event("05", "08"),
    )
    assert count_values(job.counts.read(), "hour(event_hour)", "n_events") == {
        (5, 2): 1
    }
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "job/counting/checkpoint")
    )
    assert count_values(state_df, "hour(key.window.start)") == {7: 1, 8: 1}
    for _ in range(2):
        job.finish()
        assert count_values(job.counts.read(), "hour(event_hour)") == {5: 1, 7: 1, 8: 1}


@pytest.mark.parametrize("append", [2, 3, 4, 5, 6])
def test_notification_handler_processes_files_exactly_once_after_crash(
    spark, tmp_path, append
):
    job = FileNotificationHandler(
        ObjectStore(spark, str(tmp_path)), str(tmp_path / "job"), "raw", "feed"
    )
    purchase = line(action="purchase")
    keys = ["feed/a.json", "feed/b.json.gz", "feed/*", "x/c.json"]
    for key in (keys[0], keys[3], "feed/unannounced.json"):
        drop(tmp_path, key, purchase, purchase, line(), "not json")
    base_fields = {"event_name": "PutObject", "bucket_name": "raw"}
    notifications = [
        base_fields | {"notice_id": n, "object_key": key}
        for n, key in enumerate([*keys, keys[0]])
    ]
    drop(tmp_path, "notices/first.json", *map(json.dumps, notifications * 2))
    notifications_df = spark.readStream.json(
        str(tmp_path / "notices"), INPUT_SCHEMAS["object_notices"]
    )

    with stopping_at(BatchTable, "append", append), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(job.start, notifications_df)
    job.retry()
    run_available_now(job.start, notifications_df)
    assert set(count_values(job.failed.read(), "object_key")) == set(keys[1:3])
    drop(tmp_path, keys[1], purchase)
    job.retry()
    job.retry()
    assert sorted(map(tuple, job.report().collect())) == [
        ("feed/*", "missing", 1, 0, 0, 0, 0),
        ("feed/a.json", "handled", 2, 4, 1, 2, 2),
        ("feed/b.json.gz", "retried", 1, 1, 0, 1, 1),
    ]
    assert count_values(job.failed.read(), "object_key") == {"feed/*": 1}
    for table in (job.alerts, job.outbox):
        assert count_values(table.read(), "source_file") == {keys[0]: 2, keys[1]: 1}


@pytest.mark.parametrize("kind", [FactIngestJob, PurchaseAlertJob])
def test_stream_resumes_after_crash_and_interrupted_compaction(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    tree = RawTree(spark, str(tmp_path / "feed"))

    def ingest_purchase(user_id):
        drop(
            tmp_path,
            f"feed/2025/01/04/05/{user_id}.json",
            line(action="purchase", user_id=user_id),
        )
        run_available_now(job.start, tree.stream_lines())

    ingest_purchase("a")
    ingest_purchase("b")
    with stopping_at(files, "move", 2), pytest.raises(StreamingQueryException):
        ingest_purchase("c")
    with stopping_at(PartitionedTable, "_overwrite"), pytest.raises(SimulatedCrash):
        compact(job.table)
    ingest_purchase("d")
    assert count_values(job.read(), "user_id") == dict.fromkeys("abcd", 1)
    assert compact(job.table) and not compact(job.table)
    assert count_values(job.read(), "user_id") == dict.fromkeys("abcd", 1)
    assert len(job.read().inputFiles()) == 1


def test_small_metrics_batch_writes_single_file(spark, tmp_path, send):
    job = SlidingWindowMetricsJob(spark, str(tmp_path / "job"))
    send(job.start, *({"event_time": str(3600 * hour)} for hour in range(50)))
    assert job.table.read().count() == 200 and len(list_data_files(job.table.path)) == 1


def test_replay_splits_large_input_into_multiple_batches(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=4)
    batch_sizes = []
    replay = Replay.of_rows(
        df, col("id"), str(tmp_path / "replay"), parts=1, batch_bytes=1
    )

    def start_query(stream_df, **trigger):
        config = LaunchConfig(str(tmp_path), trigger)
        return config.each_batch(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    replay.run(start_query)
    assert batch_sizes == [100] * 4


def test_stream_compaction_preserves_rows_in_one_file_per_day(spark, data_dir):
    facts_sql = load_statement(runs.stream_to_parquet)
    alerts_sql = load_statement(runs.stream_purchase_alerts)
    expected = connect(data_dir).sql(
        f"""SELECT table_name, year, month, day, count(*) AS n_rows,
                   count(DISTINCT user_id) AS n_users, count(amount_text) AS n_amounts,
                   1::BIGINT AS files_after
            FROM (
                SELECT 'facts' AS table_name, year, month, day, user_id, amount_text FROM ({facts_sql})
                UNION ALL
                SELECT 'alerts', source_file[8:11], source_file[13:14], source_file[16:17],
                       user_id, amount
                FROM ({alerts_sql})
            ) GROUP BY ALL"""
    )
    result_df = runs.compact_stream_output(spark, data_dir)
    assert_same_rows(result_df.drop("files_before"), expected.to_arrow_table())
