"""Purchase alerts from the files referenced by object store notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from trailhouse.functions.events import is_action
from trailhouse.operators import alerts
from trailhouse.operators.notices import filter_file_created
from trailhouse.operators.parsing import parse_lines
from trailhouse.schemas import TEXT, columns
from trailhouse.sources.batches import BatchTable, KeyedTable
from trailhouse.sources.objects import ObjectStore
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.workspace import cached

_KEY_COLUMNS = ["object_key"]
_COUNT_FIELDS = dict.fromkeys(
    ("n_lines", "n_malformed", "n_alerts", "n_messages"), LongType()
)
_ALERTS_SCHEMA = columns(
    source_file=TEXT, **dict.fromkeys(alerts.ALERT_FIELDS, TEXT), raw=TEXT
)
_MESSAGES_SCHEMA = columns(topic=TEXT, source_file=TEXT, message=TEXT)
_NOTIFICATIONS_SCHEMA = columns(object_key=TEXT, notice_id=LongType())
_FILE_STATUS_SCHEMA = columns(object_key=TEXT, status=TEXT, n_bytes=LongType())
_LOG_SCHEMA = columns(object_key=TEXT, status=TEXT, **_COUNT_FIELDS)


class FileNotificationHandler:
    """Handles notifications for ``feed_prefix`` in ``bucket``, reading each ``store`` file once.

    Purchases are written to ``alerts`` and, as messages, to ``outbox``. ``log`` records each key's
    status and counts. Missing files stay in ``failed`` pending a ``retry`` or another notification.

    Each notification batch or retry is a *step*. A step writes its file manifest first and the log
    last, so the next batch or retry can complete an interrupted step.
    """

    def __init__(
        self,
        store: ObjectStore,
        root: str,
        bucket: str,
        feed_prefix: str,
        topic: str = "purchases",
    ):
        spark = store.spark
        self.alerts = BatchTable(spark, f"{root}/alerts", _ALERTS_SCHEMA)
        self.outbox = BatchTable(spark, f"{root}/outbox", _MESSAGES_SCHEMA)
        self.failed = KeyedTable(
            spark, f"{root}/failed", columns(object_key=TEXT), _KEY_COLUMNS
        )
        self.log = KeyedTable(spark, f"{root}/log", _LOG_SCHEMA, _KEY_COLUMNS)
        self._notices = BatchTable(spark, f"{root}/notices", _NOTIFICATIONS_SCHEMA)
        self._steps = BatchTable(spark, f"{root}/steps", _FILE_STATUS_SCHEMA)
        self._store, self._root = store, root
        self._bucket = bucket
        self._feed = feed_prefix
        self._topic = topic

    def start(self, notices: DataFrame, **trigger) -> StreamingQuery:
        is_in_feed = col("object_key").startswith(f"{self._feed}/")
        notifications = (
            filter_file_created(notices, self._bucket)
            .filter(is_in_feed)
            .select(*_NOTIFICATIONS_SCHEMA.names)
        )
        return LaunchConfig(self._root, trigger).each_batch(
            notifications, self._on_notices
        )

    def retry(self) -> None:
        """Retry files that were missing. Must not be called while the stream is running."""
        self._finish_step()
        self._take_step(self.failed.read(), "retried")

    def report(self) -> DataFrame:
        """Return the log with the number of distinct notifications for each object key."""
        notifications_by_key = self._notices.read().groupBy(*_KEY_COLUMNS)
        counts = notifications_by_key.agg(
            count_distinct("notice_id").alias("n_notices")
        )
        return (
            self.log.read()
            .join(counts, _KEY_COLUMNS)
            .select(*_KEY_COLUMNS, "status", "n_notices", *_COUNT_FIELDS)
        )

    def _on_notices(self, notices: DataFrame, batch_id: int) -> None:
        self._finish_step()
        self._notices.append(notices.distinct(), batch_id)
        keys = self._notices.read_batches([batch_id]).select(*_KEY_COLUMNS)
        processed = self.log.read(keys_of=keys).filter("status != 'missing'")
        self._take_step(
            keys.distinct().join(processed, _KEY_COLUMNS, "left_anti"), "handled"
        )

    def _take_step(self, keys: DataFrame, success_status: str) -> None:
        status = when(isnull("n_bytes"), "missing").otherwise(success_status)
        manifest = self._store.sizes(keys).withColumn("status", status)
        self._steps.append(manifest, self.log.next_batch())
        self._finish_step()

    def _finish_step(self) -> None:
        step_id = self.log.next_batch()
        if not self._steps.has(step_id):
            return
        manifest = self._steps.read_batches([step_id])
        parsed = parse_lines(self._store.lines(manifest))
        alert = when(is_action("purchase"), struct(*alerts.alert_columns()))
        with cached(
            parsed.select(*_KEY_COLUMNS, "malformed", alert.alias("alert"))
        ) as lines:
            purchases = lines.filter(isnotnull("alert"))
            self.alerts.append(
                purchases.selectExpr("object_key AS source_file", "alert.*"), step_id
            )
            message_cols = {
                "topic": lit(self._topic),
                "message": alerts.alert_message(),
            }
            self.outbox.append(
                self.alerts.read_batches([step_id]).withColumns(message_cols), step_id
            )
            self.failed.upsert(self._changes_to_failed(manifest, step_id), step_id)
            self.log.upsert(
                manifest.join(
                    self._counts(lines, step_id), _KEY_COLUMNS, "left"
                ).fillna(0),
                step_id,
            )

    def _changes_to_failed(self, manifest: DataFrame, step_id: int) -> DataFrame:
        failed_keys = self.failed.read(before=step_id)
        recovered = manifest.filter(isnotnull("n_bytes")).join(
            failed_keys, _KEY_COLUMNS, "left_semi"
        )
        changes = manifest.filter(isnull("n_bytes")).unionByName(recovered)
        return changes.withColumn("removed", isnotnull("n_bytes"))

    def _counts(self, lines: DataFrame, step_id: int) -> DataFrame:
        counts = lines.selectExpr(
            *_KEY_COLUMNS, "1 AS n_lines", "int(malformed) AS n_malformed"
        )
        for name, table in (("n_alerts", self.alerts), ("n_messages", self.outbox)):
            output_df = table.read_batches([step_id])
            increments = output_df.selectExpr(
                "source_file AS object_key", f"1 AS {name}"
            )
            counts = counts.unionByName(increments, allowMissingColumns=True)
        return counts.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_FIELDS)
        )
