"""Streaming fact ingestion, as an alternative to hourly batch runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from trailhouse.jobs.tables import fact_table
from trailhouse.operators.dedup import unseen_facts
from trailhouse.operators.parsing import parse_lines, with_event_ts
from trailhouse.operators.quality import check_events
from trailhouse.operators.star import to_facts
from trailhouse.schemas import FACT_CLICKS, REJECTED_EVENTS
from trailhouse.sources.batches import BatchTable
from trailhouse.streaming.history import DailyHistoryTable
from trailhouse.streaming.launch import LaunchConfig
from trailhouse.workspace import cached


class FactIngestJob:
    """Appends one fact per record in a stream of lines to ``table``, partitioned by arrival day.

    The output is a regular table, so it can be compacted while the stream is stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = fact_table(spark, root)
        self._root = root

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        facts = to_facts(with_event_ts(parse_lines(lines, keep_malformed=False)))
        return LaunchConfig(self._root, trigger).each_batch(
            facts, self.table.append_once
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ValidatedIngestJob:
    """Deduplicates and stores valid events from a raw event stream, and quarantines invalid ones.

    Duplicates share an event time, so checking the facts already stored for the batch's event
    dates detects them no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_actions: Sequence[str]):
        self.facts = DailyHistoryTable(
            spark, f"{root}/facts", FACT_CLICKS, to_date("event_time")
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine", REJECTED_EVENTS)
        self._root = root
        self._allowed_actions = allowed_actions

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        validated = check_events(events, self._allowed_actions)
        return LaunchConfig(self._root, trigger).each_batch(validated, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)
            valid_events = batch_df.filter("reason IS NULL")
            stored_facts = self.facts.days_of(to_facts(valid_events), before=batch_id)
            self.facts.append(
                unseen_facts(valid_events, stored_facts, ["click_id", "event_time"]),
                batch_id,
            )
