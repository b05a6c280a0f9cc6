"""Schemas for the raw events and the star schema tables built from them."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
ATTRIBUTES = MapType(TEXT, TEXT)

# Partition columns. They reflect arrival time (the landing directory), not event time, and are
# always zero-padded strings.
ARRIVAL_DAY = ("year", "month", "day")
ARRIVAL_HOUR = (*ARRIVAL_DAY, "hour")

# The fields that producers are expected to send in each JSON record.
TEXT_FIELDS = (
    "event_time",
    "user_id",
    "session_id",
    "action",
    "page_url",
    "user_agent",
    "ip",
)
EVENT_FIELDS = (*TEXT_FIELDS, "attributes")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_DAY_PARTITION_TYPES = dict.fromkeys(ARRIVAL_DAY, TEXT)
_HOUR_PARTITION_TYPES = dict.fromkeys(ARRIVAL_HOUR, TEXT)
_EVENT_FIELD_TYPES = {**dict.fromkeys(TEXT_FIELDS, TEXT), "attributes": ATTRIBUTES}
_USER_FIELD_TYPES = {
    "user_id": TEXT,
    "first_seen": TIME,
    "last_seen": TIME,
    "user_agent": TEXT,
    "ip": TEXT,
}

RAW_LINES = columns(source_file=TEXT, line=TEXT, **_HOUR_PARTITION_TYPES)
RAW_EVENTS = columns(**_EVENT_FIELD_TYPES, **_HOUR_PARTITION_TYPES)
TIMED_EVENTS = columns(**_EVENT_FIELD_TYPES, event_ts=TIME, **_HOUR_PARTITION_TYPES)

REJECTED_LINES = columns(line=TEXT, reason=TEXT, **_DAY_PARTITION_TYPES)
REJECTED_EVENTS = columns(
    **_EVENT_FIELD_TYPES, reason=TEXT, hour=TEXT, **_DAY_PARTITION_TYPES
)

USERS = columns(**_USER_FIELD_TYPES)
DIM_USERS = columns(**_USER_FIELD_TYPES, **_DAY_PARTITION_TYPES)
OBSERVATIONS = columns(**_USER_FIELD_TYPES, user_agent_seen=TIME, ip_seen=TIME)
DAILY_OBSERVATIONS = StructType([*OBSERVATIONS, *columns(**_DAY_PARTITION_TYPES)])
USER_SKETCHES = columns(sketch=BinaryType(), **_DAY_PARTITION_TYPES)

FACT_CLICKS = columns(
    click_id=TEXT,
    event_time=TIME,
    user_id=TEXT,
    session_id=TEXT,
    action=TEXT,
    page_url=TEXT,
    attrs=ATTRIBUTES,
    **_DAY_PARTITION_TYPES,
)

# Schema of Spark's `binaryFile` source, which only opens files when `content` is selected.
LISTED_FILES = columns(
    path=TEXT, modificationTime=TIME, length=LongType(), content=BinaryType()
)
