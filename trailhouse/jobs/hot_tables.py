"""Typed copies of the star schema for interactive queries, with string length limits.

Rows that exceed a limit are never truncated. They are written to a rejected-rows table along with
the names of the offending columns.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    collect_set,
    concat_ws,
    length,
    regexp_extract,
    to_variant_object,
    when,
)
from pyspark.sql.types import StructType

from trailhouse.functions.arrival import arrived_among
from trailhouse.jobs import day_versions
from trailhouse.operators.reports import recent_engagement
from trailhouse.operators.star import to_current_users
from trailhouse.periods import Day, days_between, days_ending
from trailhouse.schemas import ARRIVAL_DAY, FACT_CLICKS, USERS
from trailhouse.sources.catalog import set_table_property, get_table_properties
from trailhouse.sources.managed import BucketSpec, ManagedTable
from trailhouse.workspace import cached

# Maximum length of each string column, in code points.
FACT_MAX_LENGTHS = {
    "click_id": 128,
    "user_id": 64,
    "session_id": 64,
    "action": 64,
    "page_url": 2048,
}
USER_MAX_LENGTHS = {"user_id": 64, "user_agent": 1024, "ip": 64}
HOT_DAYS = 30

_VERSIONS_PROPERTY = "loaded_days"


class HotTables:
    """Manages the hot fact and user tables, and their rejected rows, in an existing ``database``.

    Facts are bucketed by user, so per-user queries avoid a shuffle. Each arrival day has up to
    ``buckets`` files, or a multiple of that; choose it so that a day's bucket is a full-size file.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int = 32):
        self.facts = ManagedTable(
            spark,
            f"{database}.fact_clicks",
            _build_columns_ddl(FACT_CLICKS, FACT_MAX_LENGTHS, attrs="variant"),
            ARRIVAL_DAY,
            BucketSpec("user_id", buckets, ["user_id", "event_time"]),
        )
        self.users = ManagedTable(
            spark, f"{database}.dim_users", _build_columns_ddl(USERS, USER_MAX_LENGTHS)
        )
        self.rejected_facts = ManagedTable(
            spark,
            f"{database}.rejected_facts",
            _build_rejected_ddl(FACT_CLICKS),
            ARRIVAL_DAY,
        )
        self.rejected_users = ManagedTable(
            spark, f"{database}.rejected_users", _build_rejected_ddl(USERS)
        )

    def load_facts(self, facts_df: DataFrame, start_day: Day, end_day: Day) -> None:
        """Overwrite only the arrival days from ``start_day`` to ``end_day``, inclusive."""
        self._replace_days(facts_df, days_between(start_day, end_day))

    def roll_facts(
        self, facts_df: DataFrame, end_day: Day, n_days: int = HOT_DAYS
    ) -> list[Day]:
        """Sync the table to the ``n_days`` ending on ``end_day``, and return the days written.

        Only days that are new or changed in ``facts_df`` are written, and it must be read directly
        from a stored table. Days outside the window are dropped. Versions are recorded after the
        write, so the next refresh completes an interrupted one.
        """
        source_versions = day_versions.of(
            facts_df.filter(arrived_among(days_ending(end_day, n_days)))
        )
        changed_days = sorted(
            day for day, _ in source_versions.items() - self._versions().items()
        )
        if changed_days:
            self._replace_days(facts_df, changed_days)
        self._note_versions(source_versions)
        for table in (self.facts, self.rejected_facts):
            table.drop(
                [day for day in table.partitions() if day not in source_versions]
            )
        return changed_days

    def load_users(self, daily_users_df: DataFrame) -> None:
        """Overwrite the user table with one row per user, so joins to facts do not fan out."""
        with cached(to_current_users(daily_users_df)) as users_df:
            valid_df, rejected_df = _split_valid_and_rejected(
                users_df, USER_MAX_LENGTHS
            )
            self.rejected_users.replace(rejected_df)
            self.users.replace(valid_df)

    def engagement(self, as_of: datetime) -> DataFrame:
        """Build the engagement report using only the hot tables.

        Facts are scanned by file, since a bucketed scan would put a hot user's entire bucket in a
        single task. Partial aggregation keeps the resulting shuffle small.
        """
        return recent_engagement(self.facts.read_by_file(), self.users.read(), as_of)

    def _replace_days(self, facts_df: DataFrame, days: Sequence[Day]) -> None:
        loaded_versions = self._versions()
        if not loaded_versions.keys().isdisjoint(days):
            self._note_versions(
                {
                    day: version
                    for day, version in loaded_versions.items()
                    if day not in days
                }
            )
        batch_df = facts_df.filter(arrived_among(days))
        observation = Observation()
        violation_day = when(
            ~_within_max_lengths(FACT_MAX_LENGTHS), concat_ws("-", *ARRIVAL_DAY)
        )
        observed_df = batch_df.observe(
            observation, array_join(collect_set(violation_day), " ").alias("days")
        )
        valid_df, _ = _split_valid_and_rejected(
            observed_df.withColumn("attrs", to_variant_object("attrs")),
            FACT_MAX_LENGTHS,
        )
        self.facts.replace(
            valid_df, [day for day in self.facts.partitions() if day in days]
        )

        # Rescan only the days where the write observed a length violation. Spark reports no
        # observed metrics if no rows were written, so rescan all the days in that case.
        wrote_rows = any(day in days for day in self.facts.partitions())
        days_to_rescan = (
            list(map(Day.parse, observation.get["days"].split()))
            if wrote_rows
            else days
        )
        _, rejected_df = _split_valid_and_rejected(
            facts_df.filter(arrived_among(days_to_rescan)), FACT_MAX_LENGTHS
        )
        existing_partitions = [
            day for day in self.rejected_facts.partitions() if day in days
        ]
        self.rejected_facts.replace(rejected_df, existing_partitions)

    def _versions(self) -> dict[Day, str]:
        self.facts.create()
        properties = get_table_properties(self.facts.spark, self.facts.name)
        return day_versions.deserialize_versions(
            properties.get(_VERSIONS_PROPERTY, "{}")
        )

    def _note_versions(self, versions: Mapping[Day, str]) -> None:
        versions_json = day_versions.serialize_versions(versions)
        set_table_property(
            self.facts.spark, self.facts.name, _VERSIONS_PROPERTY, versions_json
        )


def write_bucketed_facts(
    facts_df: DataFrame, table_name: str, buckets: int = 32
) -> ManagedTable:
    """Write all facts to a table bucketed by user, with each file sorted by event time."""
    bucket_spec = BucketSpec("user_id", buckets, ["event_time"])
    table = ManagedTable(
        facts_df.sparkSession, table_name, FACT_CLICKS.toDDL(), clustering=bucket_spec
    )
    table.replace(facts_df)
    return table


def bucket_id_from_file_name() -> Column:
    """Extract a row's physical bucket ID from its file name in a bucketed table."""
    return regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1).cast("int")


def _build_columns_ddl(
    schema: StructType, max_lengths: Mapping[str, int], **type_overrides: str
) -> str:
    types = {
        name: f"varchar({max_length})" for name, max_length in max_lengths.items()
    } | type_overrides
    return ", ".join(
        f"{f.name} {types.get(f.name, f.dataType.simpleString())}" for f in schema
    )


def _build_rejected_ddl(schema: StructType) -> str:
    return f"too_wide array<string>, {schema.toDDL()}"


def _length_violations(max_lengths: Mapping[str, int]) -> list[Column]:
    return [
        when(length(name) > max_length, name)
        for name, max_length in max_lengths.items()
    ]


def _within_max_lengths(max_lengths: Mapping[str, int]) -> Column:
    return coalesce(*_length_violations(max_lengths)).isNull()


def _split_valid_and_rejected(
    df: DataFrame, max_lengths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    violations = array_compact(array(*_length_violations(max_lengths)))
    return df.filter(_within_max_lengths(max_lengths)), df.filter(
        ~_within_max_lengths(max_lengths)
    ).withColumn("too_wide", violations)
