"""Shared constants, input readers and table setup helpers for the shop dataset."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from trailhouse.functions.arrival import arrival_columns
from trailhouse.functions.events import amount_text
from trailhouse.jobs.tables import fact_table
from trailhouse.operators.parsing import with_event_ts
from trailhouse.periods import Day
from trailhouse.sources.catalog import create_database
from trailhouse.sources.inputs import read_input
from trailhouse.sources.landing import land_lines
from trailhouse.sources.objects import ObjectStore
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import RawTree
from trailhouse.workspace import generate_unique_name

# Landing bucket for the hourly files, and their object key prefix.
RAW_BUCKET = "site-raw"
FEED = "weblog"

# Arrival day covered by the daily reports, and the timestamp of the last stored load.
REPORT_DAY = Day.parse("2025-10-04")
AS_OF = datetime(2025, 10, 5, 18, tzinfo=UTC)
AS_OF_DAY = Day.of(AS_OF)

# Files per low-volume day in the hot fact table. High-volume days use a multiple of this.
HOT_BUCKETS = 2

_MAX_ALLOWED_ACTIONS = 10_000


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_facts")


def read_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_users")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_ts(events(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw lines and derive arrival columns from their object keys."""
    return read_input(spark, data_dir, "raw_lines").withColumns(
        arrival_columns("object_key")
    )


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "object_notices")


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_files")


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_requests")


def allowed_actions(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the allowed actions, raising if this small config table exceeds its size limit."""
    rows = read_input(spark, data_dir, "allowed_actions").head(_MAX_ALLOWED_ACTIONS + 1)
    if len(rows) > _MAX_ALLOWED_ACTIONS:
        raise ValueError(
            f"more than {_MAX_ALLOWED_ACTIONS} allowed actions in {data_dir}"
        )
    return sorted(row.action for row in rows)


def raw_tree(spark: SparkSession, root: str) -> RawTree:
    return RawTree(spark, f"{root}/raw/{FEED}")


def land_raw_lines(raw_lines: DataFrame, root: str) -> RawTree:
    """Write archived lines as raw files under ``root``, alongside any previously landed files."""
    tree = raw_tree(raw_lines.sparkSession, root)
    land_lines(raw_lines, tree)
    return tree


def object_store(spark: SparkSession, root: str) -> ObjectStore:
    """Return the object store that contains the feed at ``raw_tree(spark, root)``."""
    return ObjectStore(spark, f"{root}/raw")


def create_partitioned_facts(
    spark: SparkSession, data_dir: str, root: str
) -> PartitionedTable:
    """Copy the stored facts to a table under ``root``, partitioned by arrival day."""
    table = fact_table(spark, root)
    table.append(facts(spark, data_dir))
    return table


def create_run_database(spark: SparkSession, root: str, label: str) -> str:
    """Create a uniquely named database for this run under ``root`` and return its name."""
    name = generate_unique_name(label)
    create_database(spark, name, f"{root}/{name}")
    return name


def flatten_facts(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select fact columns for display, replacing the attributes with the amount string."""
    event_cols = (
        "click_id",
        "event_time",
        "user_id",
        "session_id",
        "action",
        "page_url",
    )
    return df.select(*event_cols, amount_text().alias("amount_text"), *extra_cols)
