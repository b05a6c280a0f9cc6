"""Validated pipeline from raw files to the star schema, via landing, clean and curated zones.

Unlike the plain hourly load, it accepts only events that pass every check and deduplicates by id.
Every input line ends up either in the clean zone or in quarantine.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, when

from trailhouse.jobs.tables import fact_table, quarantine_table, user_table
from trailhouse.operators.dedup import unseen_facts
from trailhouse.operators.quality import check_lines
from trailhouse.operators.star import to_daily_users
from trailhouse.periods import Day, days_of
from trailhouse.schemas import ARRIVAL_DAY, ARRIVAL_HOUR, TIMED_EVENTS
from trailhouse.sources import catalog
from trailhouse.sources.parquet import staged
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import EARLIEST_HOUR, RawTree


class LakeZones:
    """Data lake zones loaded from ``landing`` and stored under ``root``."""

    def __init__(self, landing: RawTree, root: str, allowed_actions: Sequence[str]):
        spark = landing.spark
        self.landing = landing
        self.clean = PartitionedTable(
            spark, f"{root}/clean", TIMED_EVENTS, ARRIVAL_HOUR
        )
        self.quarantine = quarantine_table(spark, root)
        self.facts = fact_table(spark, f"{root}/curated")
        self.users = user_table(spark, f"{root}/curated")
        self._root = root
        self._allowed_actions = allowed_actions

    def refresh(self, since: Day = EARLIEST_HOUR.arrival_day) -> list[Day]:
        """Process every landed day from ``since`` onward through all zones, and return those days.

        The range is open-ended because an event backfilled into an earlier day must be removed
        from any later day.
        """
        days = days_of(self.landing.hours(since.first_hour))
        self.validate(days)
        self.curate(days)
        return days

    def validate(self, days: Sequence[Day]) -> None:
        """Overwrite the clean and quarantine partitions for ``days``, parsing each line once."""
        hours = self.landing.hours_of(days)
        checked = check_lines(self.landing.lines(hours), self._allowed_actions)
        is_rejected = isnotnull("reason")
        rejected_line = when(is_rejected, col("line")).alias("line")
        with staged(
            checked.select(*TIMED_EVENTS.names, rejected_line, "reason")
        ) as staged_df:
            self.quarantine.replace(staged_df.filter(is_rejected), covering=days)
            self.clean.replace(staged_df.filter(~is_rejected), covering=hours)

    def curate(self, days: Sequence[Day]) -> None:
        """Rebuild ``days`` from the clean zone, skipping facts whose ids exist on earlier days."""
        if not days:
            return
        events = self.clean.read(days)
        prior_facts = self.facts.read(
            [day for day in self.facts.partitions() if day < min(days)]
        )
        self.facts.replace(unseen_facts(events, prior_facts), covering=days)
        self.users.replace(to_daily_users(events), covering=days)

    def publish(self, database: str) -> None:
        """Register every zone's tables and their current partitions in ``database``."""
        catalog.create_database(self.landing.spark, database, f"{self._root}/catalog")
        catalog.create_raw_tables(self.landing, database)
        catalog.discover_hours(self.landing, database)
        catalog.register_table(self.quarantine, f"{database}.quarantine")
        catalog.register_table(self.clean, f"{database}.clean_events")
        catalog.register_table(self.facts, f"{database}.fact_clicks")
        catalog.register_table(self.users, f"{database}.dim_users")

    def account(self, database: str) -> DataFrame:
        """Return the row counts of each published zone per arrival day."""
        row_count = F.count("*")
        counts_by_table = {
            "lines": {"n_lines": row_count},
            "quarantine": {"n_quarantined": row_count},
            "clean_events": {
                "n_clean": row_count,
                "n_clean_hours": count_distinct("hour"),
            },
            "fact_clicks": {"n_facts": row_count},
            "dim_users": {"n_users": row_count},
        }
        per_zone = [
            self.landing.spark.table(catalog.quote_identifier(f"{database}.{table}"))
            .groupBy(*ARRIVAL_DAY)
            .agg(*(count.alias(name) for name, count in counts.items()))
            for table, counts in counts_by_table.items()
        ]
        joined = reduce(
            lambda left, right: left.join(right, list(ARRIVAL_DAY), "left"), per_zone
        )
        return joined.fillna(0)
