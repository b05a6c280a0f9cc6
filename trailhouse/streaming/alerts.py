"""Streaming purchase alert jobs.

``lines`` inputs are ``RawTree`` streams with ``source_file``, ``line`` and arrival columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, LongType

from trailhouse.functions.arrival import arrival_date_from_key
from trailhouse.operators import alerts
from trailhouse.operators.notices import filter_file_created, filter_lines_by_keys
from trailhouse.operators.parsing import parse_lines, explode_json_arrays
from trailhouse.schemas import ARRIVAL_DAY, TEXT, TIME, columns
from trailhouse.sources.batches import BatchTable
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.results import export_report
from trailhouse.streaming.history import DailyHistoryTable
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.workspace import cached

_ALERT_FIELD_TYPES = dict.fromkeys((*alerts.ALERT_FIELDS, "raw"), TEXT)
_SOURCE_FIELD_TYPES = {"source_file": TEXT, "line_no": LongType()}


class PurchaseAlertJob:
    """Writes one alert per purchase to a JSON ``table`` in ``root``, partitioned by arrival day."""

    def __init__(self, spark: SparkSession, root: str):
        schema = columns(
            source_file=TEXT, **_ALERT_FIELD_TYPES, **dict.fromkeys(ARRIVAL_DAY, TEXT)
        )
        self.table = PartitionedTable(
            spark, f"{root}/purchases", schema, file_format="json"
        )
        self._root = root

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        alerts_df = alerts.to_alerts(
            alerts.parse_purchases(lines), "source_file", *ARRIVAL_DAY
        )
        return LaunchConfig(self._root, trigger).each_batch(
            alerts_df, self.table.append_once
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*ARRIVAL_DAY)


class ValidatedAlertJob:
    """Alerts on valid purchases and routes rejected lines to a dead-letter table."""

    def __init__(self, spark: SparkSession, root: str):
        self.alerts = BatchTable(
            spark, f"{root}/alerts", columns(source_file=TEXT, **_ALERT_FIELD_TYPES)
        )
        self.recovered = BatchTable(spark, f"{root}/recovered", self.alerts.schema)
        self.dead_letters = BatchTable(
            spark,
            f"{root}/dead_letters",
            columns(source_file=TEXT, line=TEXT, reason=TEXT),
        )
        self._root = root

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        validated = (
            parse_lines(lines)
            .withColumn("reason", alerts.strict_failure_reason())
            .drop("record")
        )
        rejects_and_purchases = validated.filter(
            "reason IS NOT NULL OR action = 'purchase'"
        )
        return LaunchConfig(self._root, trigger).each_batch(
            rejects_and_purchases, self._store
        )

    def retry(self) -> None:
        """Reparse new dead letters leniently and append any purchase alerts to ``recovered``."""
        last_retried_id = max(self.recovered.batches(), default=-1)
        pending_ids = [
            batch_id
            for batch_id in self.dead_letters.batches()
            if batch_id > last_retried_id
        ]
        if pending_ids:
            lines = explode_json_arrays(self.dead_letters.read_batches(pending_ids))
            alerts_df = alerts.to_alerts(alerts.parse_purchases(lines), "source_file")
            self.recovered.append(alerts_df, max(pending_ids))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.dead_letters.append(batch_df.filter("reason IS NOT NULL"), batch_id)
            valid_purchases = batch_df.filter("reason IS NULL")
            self.alerts.append(
                alerts.to_alerts(valid_purchases, "source_file"), batch_id
            )


class AlertFanoutJob:
    """Scans each file in a notification stream once, writing to an alert table and an outbox.

    ``contents`` is an archive of the files under ``feed_prefix``, as ``object_key, line_no, line``;
    ``FileNotificationHandler`` reads the files directly. The outbox represents a message topic: a
    relay can publish its committed batches in order.
    """

    def __init__(
        self,
        contents: DataFrame,
        root: str,
        bucket: str,
        feed_prefix: str,
        topic: str = "purchases",
    ):
        spark = contents.sparkSession
        self.alerts = BatchTable(
            spark,
            f"{root}/alerts",
            columns(**_SOURCE_FIELD_TYPES, **_ALERT_FIELD_TYPES),
        )
        self.outbox = BatchTable(
            spark,
            f"{root}/outbox",
            columns(
                topic=TEXT,
                **_SOURCE_FIELD_TYPES,
                user_id=TEXT,
                amount=TEXT,
                message=TEXT,
            ),
        )
        self._scanned = DailyHistoryTable(
            spark,
            f"{root}/scanned",
            columns(object_key=TEXT),
            arrival_date_from_key("object_key"),
        )
        self._contents = contents
        self._root = root
        self._bucket = bucket
        self._feed = feed_prefix
        self._topic = topic

    def start(self, notices: DataFrame, **trigger) -> StreamingQuery:
        object_keys = filter_file_created(notices, self._bucket).select("object_key")
        return LaunchConfig(self._root, trigger).each_batch(object_keys, self._store)

    def _store(self, object_keys: DataFrame, batch_id: int) -> None:
        scanned_keys = self._scanned.days_of(object_keys, before=batch_id)
        with cached(
            object_keys.distinct().join(scanned_keys, "object_key", "left_anti")
        ) as new_keys:
            lines = filter_lines_by_keys(self._contents, new_keys, self._feed)
            alerts_df = alerts.to_alerts(
                alerts.parse_purchases(lines), "object_key", "line_no"
            )
            self.alerts.append(
                alerts_df.withColumnRenamed("object_key", "source_file"), batch_id
            )
            self._scanned.append(new_keys, batch_id)
        message_cols = {"topic": lit(self._topic), "message": alerts.alert_message()}
        self.outbox.append(
            self.alerts.read_batches([batch_id]).withColumns(message_cols), batch_id
        )


class EnrichedAlertJob:
    """Emits purchase alerts from a stream of raw events, enriched with user history.

    Daily user rows are aggregated into lookup tables once, when the job is created, rather than
    per batch. These overwrite the lookup tables from the previous run.
    """

    def __init__(self, daily_users: DataFrame, root: str):
        schema = columns(
            user_id=TEXT,
            session_id=TEXT,
            ip=TEXT,
            event_time=TIME,
            amount=DecimalType(12, 2),
            known_user=BooleanType(),
            known_ip=BooleanType(),
            first_seen=TIME,
        )
        self.alerts = BatchTable(daily_users.sparkSession, f"{root}/alerts", schema)
        lookups = zip(("users", "addresses"), alerts.build_user_lookups(daily_users))
        self._known = [export_report(df, f"{root}/known", name) for name, df in lookups]
        self._root = root

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        return LaunchConfig(self._root, trigger).each_batch(
            alerts.extract_purchases(events), self._store
        )

    def _store(self, purchases: DataFrame, batch_id: int) -> None:
        with cached(purchases):
            self.alerts.append(
                alerts.enrich_with_user_history(purchases, *self._known), batch_id
            )
