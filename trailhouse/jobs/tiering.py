"""Hot/cold tiering: recent facts in a hot table, older facts in the lake, and a view over both."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailhouse.functions.arrival import arrived_among
from trailhouse.jobs import day_versions
from trailhouse.operators.calendars import arrival_days
from trailhouse.periods import Day
from trailhouse.schemas import ARRIVAL_DAY, FACT_CLICKS
from trailhouse.sources.catalog import (
    quote_identifier,
    quote_literal,
    get_table_properties,
)
from trailhouse.sources.managed import ManagedTable


class FactTiers:
    """Manages hot and cold tiers for the catalog table ``lake_table`` in an existing ``database``.

    The view serves a day's recent facts from the hot table only while that day's source files in
    the lake are unchanged. All other facts are cold: those before the cutoff, those with a null
    event time, and those in days modified since the last ``advance``. Every fact is therefore in
    exactly one tier, regardless of load time or interrupted runs. ``as_of`` must be timezone-aware.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake_table: str,
        database: str,
        hot_span: timedelta = timedelta(days=30),
    ):
        self.hot = ManagedTable(
            spark, f"{database}.hot_facts", FACT_CLICKS.toDDL(), ARRIVAL_DAY
        )
        self._spark = spark
        self._lake = quote_identifier(lake_table)
        self._view = f"{database}.all_facts"
        self._hot_span = hot_span

    def read(self) -> DataFrame:
        """Return all facts with a ``tier`` column."""
        self._spark.catalog.refreshTable(self._lake)
        return self._spark.table(quote_identifier(self._view))

    def fill(self, as_of: datetime) -> None:
        """Fully rebuild the hot table from the lake."""
        self._take_in(as_of - self._hot_span, held={})

    def advance(self, as_of: datetime) -> None:
        """Advance the cutoff and reload the arrival days that have changed in the lake.

        Only changed days and days with expired rows are rewritten. The first call does a full load.
        """
        if not self._spark.catalog.tableExists(quote_identifier(self._view)):
            self.fill(as_of)
            return
        cutoff = as_of - self._hot_span
        properties = get_table_properties(self._spark, self._view)
        if cutoff < datetime.fromisoformat(properties["cutoff"]):
            raise ValueError(
                f"the cutoff is at {properties['cutoff']}; fill the tier to move it back"
            )
        expired_days = arrival_days(self.hot.read().filter(col("event_time") < cutoff))
        loaded_versions = day_versions.deserialize_versions(properties["days"])
        self._take_in(
            cutoff,
            {
                day: version
                for day, version in loaded_versions.items()
                if day not in expired_days
            },
        )

    def _take_in(self, cutoff: datetime, held: Mapping[Day, str]) -> None:
        self._spark.catalog.refreshTable(self._lake)
        lake_df = self._spark.table(self._lake)
        recent_df = lake_df.filter(col("event_time") >= cutoff)
        source_versions = day_versions.of(
            lake_df.filter(arrived_among(arrival_days(recent_df)))
        )
        unchanged_versions = dict(source_versions.items() & held.items())
        stale_days = sorted(
            {*source_versions, *(Day(*day) for day in self.hot.partitions())}
            - unchanged_versions.keys()
        )
        if stale_days:
            self._declare_view(cutoff, unchanged_versions)
            self.hot.replace(
                recent_df.filter(arrived_among(stale_days)), covering=stale_days
            )
        self._declare_view(cutoff, source_versions)

    def _declare_view(self, cutoff: datetime, held: Mapping[Day, str]) -> None:
        cutoff_literal = quote_literal(cutoff.isoformat())
        versions_literal = quote_literal(day_versions.serialize_versions(held))
        select_list = ", ".join(FACT_CLICKS.names)
        is_unchanged = day_versions.is_unchanged_sql(self._lake, held)
        self._spark.sql(f"""CREATE OR REPLACE VIEW {quote_identifier(self._view)}
            TBLPROPERTIES ('cutoff' = {cutoff_literal}, 'days' = {versions_literal}) AS
            SELECT 'hot' AS tier, {select_list} FROM {quote_identifier(self.hot.name)}
            WHERE event_time >= TIMESTAMP {cutoff_literal} AND {is_unchanged}
            UNION ALL
            SELECT 'cold' AS tier, {select_list} FROM {self._lake}
            WHERE event_time >= TIMESTAMP {cutoff_literal} AND NOT {is_unchanged}
            UNION ALL
            SELECT 'cold' AS tier, {select_list} FROM {self._lake}
            WHERE event_time < TIMESTAMP {cutoff_literal} OR event_time IS NULL""")
