"""Parse text lines into typed events. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
)

from trailhouse.functions.records import PARSING_STEPS
from trailhouse.functions.times import parse_event_time, classify_time_format


def parse_lines(lines: DataFrame, keep_malformed: bool = True) -> DataFrame:
    """Parse ``line`` and add the eight event fields, the full ``record`` and a ``malformed`` flag.

    Non-string fields are read as their JSON text, and ``attributes`` is null unless it is a JSON
    object. All fields of a malformed line are null.
    """
    for step in PARSING_STEPS:
        lines = lines.selectExpr(*step)
    return lines if keep_malformed else lines.filter("NOT malformed")


def explode_json_arrays(lines: DataFrame) -> DataFrame:
    """Explode JSON array lines, which some producers send, into one line per element."""
    elements = try_variant_get(try_parse_json("line"), "$", "array<variant>")
    json_strings = transform(elements, lambda element: to_json(element))
    return lines.withColumn("line", explode(coalesce(json_strings, array("line"))))


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, the timestamp parsed from ``event_time``; null if parsing fails."""
    return events.withColumn("event_ts", parse_event_time(col("event_time")))


def profile_time_formats(events: DataFrame) -> DataFrame:
    """Return the format, parsed timestamp and row count of each distinct ``event_time`` string."""
    raw_time = col("event_time")
    return (
        events.groupBy(raw_time)
        .agg(count("*").alias("n_rows"))
        .select(
            raw_time,
            classify_time_format(raw_time).alias("form"),
            parse_event_time(raw_time).alias("event_ts"),
            "n_rows",
        )
    )
