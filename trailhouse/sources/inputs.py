"""Input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.schemas import DIM_USERS, FACT_CLICKS, RAW_EVENTS
from trailhouse.session import configure

# Explicit schemas avoid a schema inference job on every read.
INPUT_SCHEMAS = {
    "raw_lines": "object_key string, line_no bigint, line string",
    "raw_events": RAW_EVENTS,
    "stored_facts": FACT_CLICKS,
    "stored_users": DIM_USERS,
    "object_notices": (
        "notice_id bigint, notice_time timestamp, event_name string,"
        " bucket_name string, object_key string, size_bytes bigint"
    ),
    "raw_files": "file_id bigint, object_key string, landed_at timestamp",
    "run_requests": "request_id bigint, requested_at timestamp, args array<string>",
    "allowed_actions": "action string",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the library's required session settings and read one input table."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[table_name])
        .parquet(input_path(data_dir, table_name))
    )
